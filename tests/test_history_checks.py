"""History-based checks against brute-force versions on a small made-up warehouse."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake.functions.parsing import minute_key
from marketlake.plans import analytics
from marketlake.schemas import COINS_SCHEMA, PRICES_SCHEMA, TIME_SCHEMA
from marketlake.sources.warehouse import Warehouse


def made_up_warehouse(spark, seed: int = 11):
    rng = random.Random(seed)
    coins = [(1, "a", "a", "A", None), (2, "b", "b", "B", None)]
    start = dt.datetime(2025, 1, 1, 0, 0, 7)
    minutes, facts = {}, []
    price_id = 0
    for coin_key in (1, 2):
        at = start
        for _ in range(160):
            at += dt.timedelta(minutes=rng.choice([5, 5, 30, 240, 24 * 60]))
            key = int(at.strftime("%Y%m%d%H%M"))
            minutes.setdefault(key, at.replace(second=7))
            price_id += 1
            price = Decimal(rng.randint(1, 10_000)) / 100
            change = None if rng.random() < 0.1 else Decimal(rng.randint(-500, 500)) / 100
            facts.append((price_id, coin_key, key, price, None, None, change, minutes[key], minutes[key].date()))
    times = [
        (k, t, t.date(), t.hour, t.minute, t.day, t.month, t.year) for k, t in sorted(minutes.items())
    ]
    wh = Warehouse(
        spark.createDataFrame(coins, COINS_SCHEMA),
        spark.createDataFrame(times, TIME_SCHEMA),
        spark.createDataFrame(facts, PRICES_SCHEMA),
    )
    return wh, facts, minutes


def test_change_vs_history_matches_brute_force(spark):
    wh, facts, minutes = made_up_warehouse(spark)
    got = {
        (r.coin_id, r.time_key): (r.base_timestamp, r.base_price_usd)
        for r in analytics.change_vs_history(wh).collect()
    }
    expected = {}
    for pid, coin, key, price, _, _, change, ts, _ in facts:
        earlier = [
            (f[7], f[0], f[3]) for f in facts if f[1] == coin and f[7] <= ts - dt.timedelta(hours=24)
        ]
        if earlier:
            best = max(earlier)
            expected[("a" if coin == 1 else "b", key)] = (best[0], best[2])
    assert got == expected
    assert len(got) > 100


def test_minute_key_matches_text_key(spark):
    _, _, minutes = made_up_warehouse(spark)
    df = spark.createDataFrame([(k, t) for k, t in minutes.items()], "k long, t timestamp")
    assert df.where(minute_key(F.col("t")) != F.col("k")).count() == 0


def test_cap_rankings_match_a_plain_sort(spark):
    rng = random.Random(4)
    coins, facts, times = [], [], []
    at = dt.datetime(2025, 1, 1, 0, 0, 5)
    times.append((202501010000, at, at.date(), 0, 0, 1, 1, 2025))
    caps = [None, Decimal(0), Decimal(-5), Decimal("0.000001"), Decimal("9999.99"), Decimal("10000")]
    caps += [Decimal(10 ** rng.uniform(-3, 13)).quantize(Decimal("0.01")) for _ in range(300)]
    caps += [Decimal("1000000")] * 5
    for i, cap in enumerate(caps):
        coins.append((i + 1, f"c{i:04d}", "s", f"N{i % 7}", None))
        price = Decimal(rng.randint(1, 100))
        facts.append((i + 1, i + 1, 202501010000, price, cap, None, None, at, at.date()))
    wh = Warehouse(
        spark.createDataFrame(coins, COINS_SCHEMA),
        spark.createDataFrame(times, TIME_SCHEMA),
        spark.createDataFrame(facts, PRICES_SCHEMA),
    )
    got = [(r.rank, r.coin_id) for r in analytics.market_cap_rankings(wh).collect()]

    def key(f):
        cap = f[4]
        return (0 if cap is None else 1, 0 if cap is None else -cap, f"c{f[1] - 1:04d}", f[3])

    expected = [(i + 1, f"c{f[1] - 1:04d}") for i, f in enumerate(sorted(facts, key=key))]
    assert got == expected
