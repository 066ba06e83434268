"""Jobs whose result is open in part, checked by their laws on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlake import jobs
from tests.conftest import data_root


def usd(x):
    return None if x is None else f"${float(x):,.2f}"


def pct(x):
    return None if x is None else f"{float(x):.2f}%"


def compact(x):
    if x is None:
        return None
    v = float(x)
    for threshold, suffix in ((1e12, "T"), (1e9, "B"), (1e6, "M"), (1e3, "K")):
        if v >= threshold:
            return f"${v / threshold:.2f}{suffix}"
    return f"${v:.2f}"


def test_new_coin_keys_are_fresh_distinct_and_stable(spark):
    for folder in ("sf0.01", "odd"):
        data_dir = str(data_root() / folder)
        first = {r.coin_id: r.coin_key for r in jobs.new_coin_key_assignment(spark, data_dir).collect()}
        second = {r.coin_id: r.coin_key for r in jobs.new_coin_key_assignment(spark, data_dir).collect()}
        wanted = {r.coin_id for r in jobs.new_coin_rows(spark, data_dir).collect()}
        stored = spark.read.parquet(f"{data_dir}/coins.parquet").agg(F.max("coin_key")).first()[0]
        assert set(first) == wanted
        assert first == second
        assert len(set(first.values())) == len(first)
        assert all(k > stored for k in first.values())


def test_rankings_report_formats_the_rankings(spark):
    data_dir = str(data_root() / "sf0.01")
    ranked = jobs.market_cap_rankings(spark, data_dir).collect()
    report = jobs.rankings_report(spark, data_dir).collect()
    assert [r["Coin ID"] for r in report] == [r.coin_id for r in ranked]
    for raw, shown in zip(ranked, report):
        assert shown["Rank"] == raw.rank
        assert shown["Price (USD)"] == usd(raw.price_usd)
        assert shown["Market Cap"] == compact(raw.market_cap)
        assert shown["24h Change"] == pct(raw.price_change_pct_24h)


def test_summary_report_formats_the_summary(spark):
    data_dir = str(data_root() / "odd")
    summary = {r.coin_id: r for r in jobs.coin_summary(spark, data_dir).collect()}
    report = {r.coin_id: r for r in jobs.summary_report(spark, data_dir).collect()}
    assert set(summary) == set(report)
    for coin_id, raw in summary.items():
        shown = report[coin_id]
        assert shown["Current Price"] == usd(raw.price_usd)
        assert shown["24h Change"] == pct(raw.price_change_pct_24h)
        assert shown["Market Cap"] == compact(raw.market_cap)
        assert shown["Data Points"] == raw.data_points


def test_ad_hoc_sql_daily_summary_agrees_with_history(spark):
    data_dir = str(data_root() / "sf0.01")
    summary = jobs.ad_hoc_sql(spark, data_dir).collect()
    history = jobs.price_history(spark, data_dir).collect()
    assert sum(r.points for r in summary) == len(history)
    assert max(r.high_usd for r in summary) == max(r.price_usd for r in history)


def test_quarantine_keeps_every_invalid_row_with_repeats(spark, scratch):
    from marketlake.operators.snapshots import invalid_rows
    from marketlake.plans.load import load_snapshots
    from marketlake.sources.landing import read_landed_table
    from marketlake.sources.warehouse import copy_warehouse, read_warehouse
    from tests.conftest import normalized_rows

    data_dir = str(data_root() / "odd")
    location = f"{scratch}/wh"
    copy_warehouse(read_warehouse(spark, data_dir), location)
    raw = read_landed_table(spark, data_dir)
    result = load_snapshots(spark, raw, location, on_invalid="quarantine")
    quarantined = spark.read.parquet(f"{location}/quarantine").drop("quarantined_at")
    expected = invalid_rows(raw)
    assert result.invalid_rows == expected.count() > 0
    assert quarantined.columns == expected.columns
    assert normalized_rows(quarantined.collect()) == normalized_rows(expected.collect())
