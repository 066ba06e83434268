"""Warehouse repair on a small broken warehouse, and the integrity checks that find what is broken. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlake.plans.repair import repair_warehouse
from marketlake.plans.reports import warehouse_integrity_report
from marketlake.schemas import WAREHOUSE_SCHEMAS
from marketlake.sources.warehouse import Warehouse


def at(minute, second=0):
    return dt.datetime(2025, 1, 1, 0, minute, second)


def minute_row(minute):
    t = at(minute, 5)
    return (202501010000 + minute, t, t.date(), 0, minute, 1, 1, 2025)


def fact(price_id, coin_key, minute, price, second=5):
    t = at(minute, second)
    return (price_id, coin_key, 202501010000 + minute, price, None, None, None, t, t.date())


def warehouse(spark, coins, minutes, facts):
    facts = [tuple(Decimal(v) if i == 3 and v is not None else v for i, v in enumerate(f)) for f in facts]
    rows = {"coins": coins, "time_intervals": minutes, "crypto_prices": facts}
    return Warehouse(*(spark.createDataFrame(rows[name], WAREHOUSE_SCHEMAS[name]) for name in rows))


COINS = [(1, "alpha", "alp", "Alpha", None), (7, "alpha", "ALP", "Alpha again", at(1)), (2, "beta", "bet", "Beta", None), (3, "Alpha", "alp", "Other case", None)]
FACTS = [
    fact(10, 1, 1, 100),
    fact(11, 7, 1, 101),  # the same asset and minute under its other key: written later, so it goes
    fact(12, 7, 2, 102),  # moves to key 1
    fact(13, 2, 1, 5),
    fact(9, 2, 1, 6),  # written first, so it stays
    fact(14, 2, 3, 7, second=40),  # its minute has no row
    fact(15, 3, 3, 8, second=20),
    fact(16, 99, 4, 1),  # no such asset: set aside, and minute 4 isn't restored
]


def broken(spark):
    return warehouse(spark, COINS, [minute_row(1), minute_row(2)], FACTS)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_repaired_rows(spark, scratch):
    repair = repair_warehouse(spark, broken(spark), f"{scratch}/wh")
    wh = repair.warehouse
    assert [(r.price_id, r.coin_key, int(r.price_usd)) for r in wh.crypto_prices.orderBy("price_id").collect()] == [
        (9, 2, 6), (10, 1, 100), (12, 1, 102), (14, 2, 7), (15, 3, 8)
    ]
    assert [(r.coin_key, r.coin_id, r.name) for r in wh.coins.orderBy("coin_key").collect()] == [(1, "alpha", "Alpha"), (2, "beta", "Beta"), (3, "Alpha", "Other case")]
    restored = wh.time_intervals.orderBy("time_key").collect()
    assert [r.time_key for r in restored] == [202501010001, 202501010002, 202501010003]
    assert (restored[2].timestamp, restored[2].date, restored[2].minute, restored[2].year) == (at(3, 20), dt.date(2025, 1, 1), 3, 2025)
    assert [r.price_id for r in repair.set_aside.collect()] == [16]
    assert warehouse_integrity_report(wh).count() == 0


def test_repairing_again_and_clean_warehouses_change_nothing(spark, scratch):
    first = repair_warehouse(spark, broken(spark), f"{scratch}/first").warehouse
    again = repair_warehouse(spark, first, f"{scratch}/again")
    for name in WAREHOUSE_SCHEMAS:
        assert rows_of(getattr(again.warehouse, name)) == rows_of(getattr(first, name))
    assert again.set_aside.count() == 0


def test_existing_warehouse_is_not_touched(spark, scratch):
    repair_warehouse(spark, broken(spark), f"{scratch}/wh")
    with pytest.raises(FileExistsError):
        repair_warehouse(spark, broken(spark), f"{scratch}/wh")


def test_rows_without_keys_and_one_key_for_two_assets(spark, scratch):
    coins = [(1, "b", "s", "B", None), (1, "a", "s", "A", None), (1, None, "s", "none", None), (None, "c", "s", "C", None), (4, "b", "s", "B", None)]
    no_minute = (5, 1, None, 1, None, None, None, at(1), at(1).date())
    wh = warehouse(spark, coins, [], [fact(1, 1, 1, 1), fact(2, 4, 1, 2), no_minute])
    repair = repair_warehouse(spark, wh, f"{scratch}/wh")
    assert [(r.coin_key, r.coin_id) for r in repair.warehouse.coins.orderBy("coin_key").collect()] == [(1, "a"), (4, "b")]
    assert [r.price_id for r in repair.set_aside.collect()] == [5]
    assert warehouse_integrity_report(repair.warehouse).count() == 0


def test_integrity_report_lists_every_violation(spark):
    coins = COINS + [(2, "gamma", None, "Gamma", None)]
    found = warehouse_integrity_report(warehouse(spark, coins, [minute_row(1), minute_row(2), minute_row(2)], FACTS + [fact(16, 1, 2, None)]))
    assert {tuple(r) for r in found.collect()} == {
        ("coins", "not_null", "symbol", None, 1),
        ("coins", "unique", "coin_id", "alpha", 2),
        ("coins", "unique", "coin_key", "2", 2),
        ("time_intervals", "unique", "time_key", "202501010002", 2),
        ("crypto_prices", "not_null", "price_usd", None, 1),
        ("crypto_prices", "unique", "price_id", "16", 2),
        ("crypto_prices", "unique", "coin_key,time_key", "2,202501010001", 2),
        ("crypto_prices", "foreign_key", "coin_key", "99", 1),
        ("crypto_prices", "foreign_key", "time_key", "202501010003", 2),
        ("crypto_prices", "foreign_key", "time_key", "202501010004", 1),
    }
