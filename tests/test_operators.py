"""Operators against brute-force versions on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.functions.parsing import key_to_timestamp, minute_key
from marketlake.operators.keys import asset_bucket, assign_sequence
from marketlake.operators.sequence import previous_value


def test_assign_sequence_is_dense_ordered_and_stable(spark):
    rng = random.Random(1)
    rows = [(d, t, c) for d in range(3) for t in range(d * 10, d * 10 + rng.randint(1, 6)) for c in rng.sample(range(50), 7)]
    df = spark.createDataFrame(rows, "day int, minute int, coin int")
    keyed = assign_sequence(df, 100, "k", group="minute", order=["coin"], coarse="day")
    got = sorted((r.day, r.minute, r.coin, r.k) for r in keyed.collect())
    expected = [(d, t, c, 101 + i) for i, (d, t, c) in enumerate(sorted(rows))]
    assert got == expected
    again = sorted((r.day, r.minute, r.coin, r.k) for r in keyed.collect())
    assert again == got


def test_assign_sequence_by_bucket(spark):
    ids = [f"coin-{i}" for i in range(300)]
    df = spark.createDataFrame([(i,) for i in ids], "coin_id string").withColumn("b", asset_bucket("coin_id"))
    keys = [r.k for r in assign_sequence(df, 7, "k", group="b", order=["coin_id"]).collect()]
    assert sorted(keys) == list(range(8, 308))


def test_previous_value_matches_brute_force(spark):
    rng = random.Random(5)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for key in ("a", "b"):
        at = start
        for i in range(200):
            at += dt.timedelta(minutes=rng.choice([1, 5, 90, 600]))
            rows.append((key, at, rng.random() < 0.5))
    df = spark.createDataFrame(rows, "k string, at timestamp, ok boolean")
    out = previous_value(df, ["k"], F.to_date("at"), F.col("at"), F.col("at"), "prev", when=F.col("ok"))
    got = sorted((r.k, r.at, r.prev) for r in out.collect())
    expected = []
    for key in ("a", "b"):
        last = None
        for k, at, ok in sorted(r for r in rows if r[0] == key):
            expected.append((k, at, last))
            if ok:
                last = at
    assert got == sorted(expected)


def test_minute_key_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 31, 23, 59, 59),), (dt.datetime(2025, 1, 1, 0, 5, 9),)], "ts timestamp")
    rows = df.select(minute_key("ts").alias("k")).select("k", key_to_timestamp("k").alias("t")).collect()
    assert [r.k for r in rows] == [202412312359, 202501010005]
    assert [r.t for r in rows] == [dt.datetime(2024, 12, 31, 23, 59), dt.datetime(2025, 1, 1, 0, 5)]


def test_window_free_rank_helpers_agree_with_window(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(100)], "g int, v int")
    w = Window.partitionBy("g").orderBy("v")
    a = sorted((r.g, r.v, r.n) for r in df.withColumn("n", F.row_number().over(w) + 0).collect())
    b = sorted((r.g, r.v, r.n - 0) for r in assign_sequence(df, 0, "n", group="g", order=["v"]).collect())
    offsets = {}
    for g, v, n in b:
        offsets.setdefault(g, n)
    assert [(g, v, n - offsets[g] + 1) for g, v, n in b] == a


def test_set_aside_restores_every_copy(spark):
    from marketlake.plans.load import REPEAT_CHUNK, _set_aside

    staged = spark.createDataFrame(
        [
            (None, None, {"id": "x", "reasons": ["id"]}, 1),
            (None, None, {"id": "y", "reasons": ["id"]}, REPEAT_CHUNK * 2 + 3),
            ("ok", 1, None, 5),
        ],
        "id string, time_key long, invalid struct<id:string,reasons:array<string>>, rows long",
    )
    out = _set_aside(staged).groupBy("id").count().collect()
    assert sorted((r.id, r["count"]) for r in out) == [("x", 1), ("y", REPEAT_CHUNK * 2 + 3)]


def test_equal_values_spread_over_ranges(spark):
    from marketlake.operators.ranking import in_ranges, ranked

    rows = [(5, i) for i in range(900)] + [(None, -1), (7, -2), (1, -3)]
    df = spark.createDataFrame(rows, "cap int, id int").repartition(7)
    order = [F.desc_nulls_first("cap"), F.asc("id")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in in_ranges(df, order).groupBy("_range").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(sizes) == 4 and max(sizes) < 600
    want = sorted(rows, key=lambda r: (r[0] is not None, -(r[0] or 0), r[1]))
    assert [(r.cap, r.id) for r in ranked(df, order).orderBy("rank").collect()] == want
    assert sorted(r.rank for r in ranked(df, order).collect()) == list(range(1, 904))
