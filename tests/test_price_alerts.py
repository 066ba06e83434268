"""Alerts for sharp price moves: equal to a direct computation whatever order files land in, also across midnight."""

from __future__ import annotations

import datetime as dt
import random
import time
from fractions import Fraction

from pyspark.sql import functions as F

from marketlake.schemas import LANDED_SCHEMA
from marketlake.streaming import price_alerts
from marketlake.streaming.warehouse_stream import landed_table_stream

START = dt.datetime(2025, 1, 1, 21, 0, 0)


def landed(coin: str, at: dt.datetime, price: str, cap: str | None = "1") -> tuple:
    return (coin, "s", "n", price, cap, None, None, None, f"{at:%Y-%m-%d %H:%M:%S}", "f.csv", START)


def alerts_directly(rows: list[tuple]) -> set:
    prices: dict = {}
    for coin, _, _, price, cap, _, _, _, at, *_ in rows:
        if price not in ("-", "NaN", "0", "-3") and cap != "junk":
            times = prices.setdefault(coin, {})
            at = dt.datetime.fromisoformat(at)
            times[at] = min(times.get(at, Fraction(price)), Fraction(price))
    found = set()
    for coin, times in prices.items():
        for direction in ("up", "down"):
            run: list = []
            for at in [*sorted(times), None]:
                before = [p for t, p in times.items() if at and dt.timedelta(0) < at - t <= dt.timedelta(hours=1)]
                change = Fraction(0)
                if before:
                    base = min(before) if direction == "up" else max(before)
                    change = (times[at] - base) / base * 100
                if change >= 5 if direction == "up" else change <= -5:
                    run.append((at, change))
                elif run:
                    found.add((coin, direction, run[0][0], run[-1][0], round(float(max((c for _, c in run), key=abs)), 6)))
                    run = []
    return found


def collected(frame) -> set:
    rows = [(r.coin_id, r.direction, r.started_at, r.ended_at, round(r.change_pct, 6)) for r in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def land(spark, rows: list[tuple], folder: str) -> None:
    spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(2).write.mode("append").parquet(folder)


def run(spark, folder: str, location: str) -> None:
    stream = landed_table_stream(spark, folder, max_files_per_trigger=1)
    price_alerts.start_alert_stream(stream, location, {"availableNow": True}).awaitTermination()


def test_alerts_equal_a_direct_computation_after_every_catch_up(spark, scratch):
    rng = random.Random(5)
    rows = []
    for coin in ("calm", "wild", "Wild"):
        price, at = 100.0, START
        while at < START + dt.timedelta(days=2, hours=8):
            price *= 1 + rng.gauss(0, 0.002 if coin == "calm" else 0.04)
            rows.append(landed(coin, at, f"{price:.4f}"))
            at += dt.timedelta(minutes=rng.choice([5, 10, 20, 60, 61]))
    # One alert over two midnights.
    rows += [landed("rising", START + dt.timedelta(hours=i), f"{1.06**i:.6f}") for i in range(30)]
    # Rows that must not count, made up for the test.
    rows += [landed("wild", START + dt.timedelta(minutes=i), bad) for i, bad in enumerate(["-", "NaN", "0", "-3"])]
    rows += [landed("wild", START + dt.timedelta(hours=4), "1", "junk")]
    rng.shuffle(rows)
    folder, location = f"{scratch}/landed", f"{scratch}/alerts"
    half = len(rows) // 2
    for seen in (rows[:half], rows[half:] + rows[:40]):
        land(spark, seen, folder)
        run(spark, folder, location)
        want = alerts_directly(rows[:half] if seen == rows[:half] else rows)
        assert collected(price_alerts.read_alerts(spark, location)) == want
    assert any(started.date() < ended.date() for _, _, started, ended, _ in want)


def test_bounds_and_runs_across_two_midnights(spark):
    def alerts(prices: list[tuple[int, str]]) -> list[tuple]:
        rows = [landed("a", START + dt.timedelta(minutes=m), p) for m, p in prices]
        frame = price_alerts.poll_prices(spark.createDataFrame(rows, LANDED_SCHEMA))
        got = collected(price_alerts.joined_alerts(price_alerts.alert_pieces(frame).repartition(3)))
        assert got == alerts_directly(rows)
        return sorted((d, (s - START).seconds // 60 + 1440 * (s - START).days, (e - START).seconds // 60 + 1440 * (e - START).days) for _, d, s, e, _ in got)

    assert alerts([(0, "100"), (60, "105")]) == [("up", 60, 60)]
    assert alerts([(0, "100"), (61, "105")]) == []
    assert alerts([(0, "100"), (5, "104.999999999999999999")]) == []
    assert alerts([(0, "100"), (5, "95")]) == [("down", 5, 5)]
    assert alerts([(0, "1e18"), (5, "1.05e18")]) == [("up", 5, 5)]
    # Midnight is 180 minutes after the start: equal to it, an hour before it and a run over two of them.
    assert alerts([(120, "100"), (180, "106")]) == [("up", 180, 180)]
    rising = [(60 * i, f"{100 * 1.06**i:.6f}") for i in range(30)]
    assert alerts(rising) == [("up", 60, 29 * 60)]
    assert alerts([*rising[:3], (170, "100"), *rising[3:]])[0][0] == "down"


def test_replayed_batch_and_empty_input_change_nothing(spark, scratch):
    assert price_alerts.read_alerts(spark, f"{scratch}/none").count() == 0
    location = f"{scratch}/alerts"
    empty = spark.createDataFrame([], LANDED_SCHEMA)
    price_alerts.alert_batch(empty, 0, location)
    assert price_alerts.read_alerts(spark, location).count() == 0
    rows = [landed("a", START, "100"), landed("a", START + dt.timedelta(minutes=5), "110")]
    batch = spark.createDataFrame(rows, LANDED_SCHEMA)
    for _ in range(2):
        price_alerts.alert_batch(batch, 1, location)
        assert collected(price_alerts.read_alerts(spark, location)) == alerts_directly(rows)
    # A late, lower price takes the alert back.
    late = [landed("a", START + dt.timedelta(minutes=5), "101")]
    price_alerts.alert_batch(spark.createDataFrame(late, LANDED_SCHEMA), 2, location)
    assert price_alerts.read_alerts(spark, location).count() == 0


def test_time_does_not_grow_with_the_polls_in_an_hour(spark):
    def seconds(apart: int) -> float:
        at = F.timestamp_seconds(F.lit(1735765200) + F.col("id") * apart)
        price = (F.col("id") % 7 + 100).cast("decimal(38,18)")
        prices = spark.range(30000).select(F.lit("a").alias("coin_id"), at.alias("collected_at"), price.alias("price"))
        begun = time.perf_counter()
        price_alerts.alert_pieces(prices).write.format("noop").mode("overwrite").save()
        return time.perf_counter() - begun

    sparse, dense = (min(seconds(apart) for _ in range(3)) for apart in (300, 1))
    assert dense < 3 * sparse + 1


def test_densely_polled_asset_equals_a_direct_computation(spark):
    rng = random.Random(7)
    price, rows = 100.0, []
    for second in sorted(rng.sample(range(4 * 3600), 1500)):
        price *= 1 + rng.gauss(0, 0.003)
        rows.append(landed("a", START + dt.timedelta(hours=1, seconds=second), f"{price:.6f}"))
    pieces = price_alerts.alert_pieces(price_alerts.poll_prices(spark.createDataFrame(rows, LANDED_SCHEMA)))
    want = alerts_directly(rows)
    assert len(want) > 4
    assert collected(price_alerts.joined_alerts(pieces)) == want
