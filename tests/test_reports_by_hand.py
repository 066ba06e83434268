"""Jobs over one small data folder with rows worked out by hand. All assets, prices and files are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlake import jobs
from marketlake.schemas import LANDED_SCHEMA, WAREHOUSE_SCHEMAS
from marketlake.sources.tables import table_path

DAY = dt.date(2025, 1, 1)


def at(minute, second=0):
    return dt.datetime(2025, 1, 1, 0, minute, second)


def key(minute):
    return 202501010000 + minute


COINS = [(1, "alpha", "alp", "Alpha", None), (2, "beta", "bet", "Beta", None), (3, "gone", "alp", "Gone", None), (4, "unused", "ALP", "Unused", None)]
POLLED = {0: 5, 5: 4, 20: 3}  # minute: second of its poll
FACTS = [  # price_id, coin_key, minute, price, cap
    (10, 1, 0, 10, 100),
    (11, 3, 0, 5, None),
    (12, 1, 5, 20, 100),
    (13, 2, 5, 3, 100),
    (14, 1, 5, 30, 100),  # stored twice
    (15, 2, 20, 4, 50),
    (16, 1, 25, 40, 100),  # its minute has no row
    (17, 9, 25, 1, 1),  # no such asset
]
LANDED = [  # id, symbol, name, price, cap, poll time, file, landed in minute
    ("alpha", "alp", "Alpha", "1.5e1", "100.0", "2025-01-01 00:05:30", "f1", 10),
    ("alpha", "alp", "Alpha", "1.5e1", "100.0", "2025-01-01 00:05:30", "f1", 10),
    ("new", "nw", "New", "2", None, "2025-01-01 00:05:30", "f1", 10),
    ("alpha", "alp", "Alpha ", "16", "90", "2025-01-01 00:05:50", "f2", 31),
    ("beta", "bet", "Beta", "-", "90", "2025-01-01 00:05:50", "f2", 31),
    ("beta", "bet", "Beta", "7", "200", "2025-01-01 00:30:00", "f2", 31),
    ("new", "nw", None, "3", "", "junk", "f3", 40),
]

EXPECTED = {
    "latest_snapshot_rows": [("alpha", "Alpha", "alp", 40, 100, None, None, at(25))],
    "stale_coins": [("beta", "Beta", key(20), 5), ("gone", "Gone", key(0), 25)],
    "rank_history": [
        (key(0), 1, "alpha", 100), (key(0), 2, "gone", None),
        (key(5), 1, "alpha", 100), (key(5), 2, "alpha", 100), (key(5), 3, "beta", 100),
        (key(20), 1, "beta", 50), (key(25), 1, "alpha", 100),
    ],
    "symbol_collisions": [("alp", 2, ["alpha", "gone"])],
    "list_entries_exits": [(key(5), "beta", "enter"), (key(5), "gone", "exit"), (key(20), "alpha", "exit")],
    "poll_coverage_gaps": [(key(5), key(20), 15, 2)],
    "daily_average_price": [("alpha", "Alpha", "alp", DAY, 20, 3), ("beta", "Beta", "bet", DAY, 3.5, 2), ("gone", "Gone", "alp", DAY, 5, 1)],
    "daily_ohlc": [
        ("alpha", "Alpha", "alp", DAY, 10, 30, 10, 30, 3, at(0, 5), at(5, 4)),
        ("beta", "Beta", "bet", DAY, 3, 4, 3, 4, 2, at(5, 4), at(20, 3)),
        ("gone", "Gone", "alp", DAY, 5, 5, 5, 5, 1, at(0, 5), at(0, 5)),
    ],
    "enriched_price_facts": [
        (10, "alpha", "Alpha", "alp", key(0), at(0, 5), DAY, 0, 10, 100, None, None, DAY),
        (11, "gone", "Gone", "alp", key(0), at(0, 5), DAY, 0, 5, None, None, None, DAY),
        (12, "alpha", "Alpha", "alp", key(5), at(5, 4), DAY, 0, 20, 100, None, None, DAY),
        (13, "beta", "Beta", "bet", key(5), at(5, 4), DAY, 0, 3, 100, None, None, DAY),
        (14, "alpha", "Alpha", "alp", key(5), at(5, 4), DAY, 0, 30, 100, None, None, DAY),
        (15, "beta", "Beta", "bet", key(20), at(20, 3), DAY, 0, 4, 50, None, None, DAY),
    ],
    "typed_snapshot_rows": [
        ("alpha", "alp", "Alpha", 15, 100, None, None, None, at(5, 30), "f1", at(10)),
        ("alpha", "alp", "Alpha", 15, 100, None, None, None, at(5, 30), "f1", at(10)),
        ("new", "nw", "New", 2, None, None, None, None, at(5, 30), "f1", at(10)),
        ("alpha", "alp", "Alpha ", 16, 90, None, None, None, at(5, 50), "f2", at(31)),
        ("beta", "bet", "Beta", 7, 200, None, None, None, at(30), "f2", at(31)),
    ],
    "time_dimension_rows": [(key(5), at(5, 30), DAY, 0, 5, 1, 1, 2025), (key(30), at(30), DAY, 0, 30, 1, 1, 2025)],
    "poll_top50_universe": [
        (at(5, 30), 1, "alpha", 100, 15), (at(5, 30), 2, "new", None, 2), (at(5, 50), 1, "alpha", 90, 16), (at(30), 1, "beta", 200, 7),
    ],
    "late_file_report": [("f1", at(10), 3, at(5, 30), 270), ("f2", at(31), 3, at(30), 60), ("f3", at(40), 1, None, None)],
    "duplicate_landing_report": [("alpha", key(5), 3, 2, 1)],
    "coin_activity_span": [("alpha", at(5, 30), at(5, 50), 1, 3), ("beta", at(30), at(30), 1, 1), ("new", at(5, 30), at(5, 30), 1, 1)],
    "name_drift_report": [("alpha", "Alpha", "Alpha ", "alp", "alp", 1, at(5, 50))],
    "load_counts": [(1, 1, 2, 2)],
    "ignored_corrections": [("alpha", key(5), 12, 20, 15, 100, 100, None, None), ("alpha", key(5), 14, 30, 15, 100, 100, None, None)],
    "landing_profile": [
        (name, "timestamp" if name == "landed_at" else "string", i, 7, {"name": 1, "market_cap": 1}.get(name, 7 if name in ("total_volume", "price_change_percentage_24h", "last_updated") else 0))
        for i, name in enumerate(LANDED_SCHEMA.names, 1)
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("by-hand"))
    minutes = [(key(m), at(m, s), DAY, 0, m, 1, 1, 2025) for m, s in POLLED.items()]
    facts = [(i, coin, key(m), Decimal(price), cap and Decimal(cap), None, None, at(m, POLLED.get(m, 0)), DAY) for i, coin, m, price, cap in FACTS]
    landed = [(i, symbol, name, price, cap, None, None, None, polled, file, at(m)) for i, symbol, name, price, cap, polled, file, m in LANDED]
    tables = {"coins": COINS, "time_intervals": minutes, "crypto_prices": facts, "market_snapshots": landed}
    for name, rows in tables.items():
        spark.createDataFrame(rows, {**WAREHOUSE_SCHEMAS, "market_snapshots": LANDED_SCHEMA}[name]).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, data_dir, name):
    got = sorted(map(tuple, jobs.JOBS[name](spark, data_dir).collect()), key=str)
    assert len(got) == len(EXPECTED[name])
    for row in EXPECTED[name]:
        assert row in got
        got.remove(row)
