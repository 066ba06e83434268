"""The landing archive and the history of names, on landed rows that the tests make up."""

from __future__ import annotations

import datetime as dt
import random

from marketlake.plans.archive import read_archive, write_archive
from marketlake.plans.load import QUARANTINE, load_snapshots
from marketlake.schemas import LANDED_SCHEMA
from marketlake.sources.landing import read_landed_table
from marketlake.sources.warehouse import read_warehouse
from tests.conftest import data_root


def landed(coin_id, minute, symbol="s", name="N", price="1", cap=None, file="f", landed=0):
    polled = (dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M:%S") if isinstance(minute, int) else minute
    return (coin_id, symbol, name, price, cap, None, None, None, polled, file, dt.datetime(2025, 2, 1) + dt.timedelta(minutes=landed))


def text_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_archive_keeps_each_row_once(spark, scratch):
    rows = [
        landed("a", 1, landed=5, file="late"), landed("a", 1, landed=2, file="b"), landed("a", 1, landed=2, file="a"),
        landed("a", 1, cap=""), landed("a", 1, price="1.0"), landed("a", "N/A"), landed("a", ""), landed(None, 1500), landed("a", "2025-02-30 00:00:00"),
    ]
    archive = write_archive(spark, spark.createDataFrame(rows, LANDED_SCHEMA), f"{scratch}/archive")
    got = archive.collect()
    assert len(got) == 7
    first = [r for r in got if r.market_cap is None and r.current_price == "1" and r.collected_at == "2025-01-01 00:01:00"]
    assert [(r.source_file, r.landed_at.minute, r.archive_date) for r in first] == [("a", 2, dt.date(2025, 1, 1))]
    assert sorted((r.collected_at, r.archive_date) for r in got if r.archive_date is None) == [("", None), ("2025-02-30 00:00:00", None), ("N/A", None)]
    assert {r.archive_date for r in got if r.id is None} == {dt.date(2025, 1, 2)}
    assert sum(r.market_cap == "" for r in got) == 1
    again = write_archive(spark, read_archive(spark, f"{scratch}/archive"), f"{scratch}/again")
    assert text_rows(again) == text_rows(archive)


def test_load_from_archive_inserts_the_same_facts(spark, scratch):
    raw = read_landed_table(spark, str(data_root() / "sf0.001"))
    archive = write_archive(spark, raw.orderBy("current_price"), f"{scratch}/archive")
    facts = []
    for source, location in ((raw, f"{scratch}/direct"), (archive, f"{scratch}/archived")):
        load_snapshots(spark, source, location, on_invalid=QUARANTINE)
        wh = read_warehouse(spark, location)
        facts.append(text_rows(wh.crypto_prices.join(wh.coins, "coin_key").drop("created_at")))
    assert facts[0] == facts[1] and facts[0]


def history_directly(rows):
    polls = {}
    for coin_id, symbol, name, *_, polled, _, _ in rows:
        polls.setdefault(coin_id, {}).setdefault(polled, []).append((symbol.strip(" ").lower(), name.strip(" ")))
    periods = []
    for coin_id, by_time in polls.items():
        runs = []
        for polled in sorted(by_time):
            pair = min(by_time[polled])
            if not runs or runs[-1][:2] != pair:
                runs.append((*pair, polled))
        periods += [(coin_id, *run, following) for run, following in zip(runs, [*(r[2] for r in runs[1:]), None])]
    return sorted(periods, key=repr)
