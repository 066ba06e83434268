"""Plan shape: no Python in the query plans, pushed-down filters, top-k and partial aggregation."""

from __future__ import annotations

import pyarrow.parquet as pq

from marketlake import jobs
from marketlake.schemas import WAREHOUSE_SCHEMAS
from marketlake.sources.tables import stage
from marketlake.sources.warehouse import append_table
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_query_plan(spark):
    data_dir = str(data_root() / "sf0.001")
    for name in ("latest_prices", "movers_report", "history_report", "dedup_snapshot_facts", "coin_summary",
                 "payload_ingest", "collector_outages", "list_entries_exits", "warehouse_integrity_report"):
        text = plan(jobs.JOBS[name](spark, data_dir))
        assert not any(node in text for node in PYTHON_NODES), name


def test_movers_use_top_k_and_scalar_filter(spark):
    text = plan(jobs.top_gainers(spark, str(data_root() / "sf0.001")))
    assert "TakeOrderedAndProject" in text
    assert "Subquery" in text


def test_price_history_filter_reaches_the_scan(spark):
    df = jobs.price_history(spark, str(data_root() / "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(coin_id), EqualTo(coin_id,orvantis)" in text


def test_dedup_aggregates_before_the_shuffle(spark):
    text = plan(jobs.dedup_snapshot_facts(spark, str(data_root() / "sf0.001")))
    assert "partial_min" in text


def test_landed_scan_reads_only_needed_columns(spark):
    df = jobs.coin_activity_span(spark, str(data_root() / "sf0.001"))
    text = plan(df)
    assert "landed_at:timestamp" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_load_anti_join_prunes_stored_days(spark, scratch):
    import datetime as dt
    from pathlib import Path

    from marketlake.operators import snapshots
    from marketlake.plans.load import fact_delta, load_snapshots
    from marketlake.sources.landing import read_landing_csv
    from marketlake.sources.warehouse import read_warehouse
    from tests.fixtures import write_polls

    landing = write_polls(Path(scratch) / "landing")
    location = f"{scratch}/wh"
    raw = read_landing_csv(spark, str(landing))
    load_snapshots(spark, raw, location)
    candidates = snapshots.fact_candidates(snapshots.typed_rows(raw))
    delta = fact_delta(candidates, read_warehouse(spark, location), [dt.date(2024, 12, 31), dt.date(2025, 1, 1)])
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan(delta)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in text.split("\n") if "crypto_prices.parquet" in line][0]
    partition_filters = scan.split("PartitionFilters: [")[1].split("]")[0]
    assert "snapshot_date" in partition_filters and "2025-01-01" in partition_filters
    assert delta.count() == 0


def test_small_dimensions_are_broadcast_after_measuring(spark):
    df = jobs.latest_prices(spark, str(data_root() / "sf0.01"))
    df.collect()
    assert "BroadcastHashJoin" in plan(df)


def test_working_and_stored_tables_are_written_compactly(spark, tmp_path):
    stage(spark.range(10), f"{tmp_path}/staged")
    coins = spark.createDataFrame([(1, "a", "A", "Made-up coin", None)], WAREHOUSE_SCHEMAS["coins"])
    append_table(coins, str(tmp_path), "coins")
    files = [*tmp_path.glob("staged/*.parquet"), *tmp_path.glob("coins.parquet/*.parquet")]
    groups = [pq.ParquetFile(f).metadata.row_group(0) for f in files if pq.ParquetFile(f).metadata.num_row_groups]
    assert len(groups) > 1 and {g.column(0).compression for g in groups} == {"ZSTD"}
