"""Job entry points: each reads the tables below a data folder and returns the result.

Every job takes ``(spark, data_dir)``. ``data_dir`` holds the landed tables
(``market_snapshots``, ``market_payloads``) and/or the warehouse tables
(``coins``, ``time_intervals``, ``crypto_prices``) as ``<name>.parquet``.
Jobs pin the session to UTC and return a lazy DataFrame; nothing is collected.

Run one from the command line::

    python -m marketlake.jobs latest_prices /data/warehouse --show 20
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import analytics, landing_reports, markets, payload_jobs, reports
from marketlake.plans.archive import write_archive
from marketlake.plans.known_prices import prices_as_known as known_prices
from marketlake.plans.repair import repair_warehouse
from marketlake.plans.restatement import restate_facts
from marketlake.plans.sql import DAILY_ASSET_SUMMARY, run_sql
from marketlake.session import configure, fresh_work_dir
from marketlake.sources.landing import read_landed_table
from marketlake.sources.payloads import read_payloads, unparseable_replies
from marketlake.sources.tables import stage
from marketlake.sources.warehouse import Warehouse, read_warehouse

# Asset whose history the price-history job shows by default: the flagship asset.
DEFAULT_COIN = "orvantis"


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    configure(spark)
    return read_warehouse(spark, data_dir)


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_landed_table(spark, data_dir)


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_payloads(spark, data_dir)


# Warehouse analytics.
def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.latest_prices(_wh(spark, data_dir))


def top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_gainers(_wh(spark, data_dir))


def top_gainers_skip_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_gainers(_wh(spark, data_dir), skip_nulls=True)


def top_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_losers(_wh(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str, coin_id: str = DEFAULT_COIN) -> DataFrame:
    return analytics.price_history(_wh(spark, data_dir), coin_id)


def market_cap_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.market_cap_rankings(_wh(spark, data_dir))


def top_by_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_by_cap(_wh(spark, data_dir))


def hourly_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_average_price(_wh(spark, data_dir))


def daily_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_average_price(_wh(spark, data_dir))


def daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_ohlc(_wh(spark, data_dir))


def change_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.change_vs_history(_wh(spark, data_dir))


def coin_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.coin_directory(_wh(spark, data_dir))


def coin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.coin_summary(_wh(spark, data_dir))


def latest_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.latest_snapshot_rows(_wh(spark, data_dir))


def enriched_price_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.enriched_price_facts(_wh(spark, data_dir))


def stale_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.stale_coins(_wh(spark, data_dir))


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rank_history(_wh(spark, data_dir))


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.symbol_collisions(_wh(spark, data_dir))


def poll_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.poll_coverage_gaps(_wh(spark, data_dir))


def list_entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.list_entries_exits(_wh(spark, data_dir))


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.market_dominance(_wh(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.market_index(_wh(spark, data_dir))


def asset_risk_report(spark: SparkSession, data_dir: str, reference: str = DEFAULT_COIN) -> DataFrame:
    return markets.asset_risk_report(_wh(spark, data_dir), reference)


def warehouse_repair(spark: SparkSession, data_dir: str, repaired_dir: str | None = None) -> DataFrame:
    """Write a repaired copy of the warehouse (to a new folder below the checkpoint root by default) and return its facts."""
    repair = repair_warehouse(spark, _wh(spark, data_dir), repaired_dir or fresh_work_dir(spark, "repaired"))
    return repair.warehouse.crypto_prices


def warehouse_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.warehouse_integrity_report(_wh(spark, data_dir))


def ad_hoc_sql(spark: SparkSession, data_dir: str, text: str = DAILY_ASSET_SUMMARY, args: dict | None = None) -> DataFrame:
    """Run SQL with bound parameters against the warehouse (default: a daily summary of the flagship asset)."""
    return run_sql(spark, _wh(spark, data_dir), text, args if args is not None else {"coin_id": DEFAULT_COIN})


# Display reports.
def movers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.movers_report(_wh(spark, data_dir))


def history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.history_report(_wh(spark, data_dir))


def price_history_page(spark: SparkSession, data_dir: str, coin_id: str = DEFAULT_COIN) -> DataFrame:
    return reports.price_history_page(_wh(spark, data_dir), coin_id)


def rankings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rankings_report(_wh(spark, data_dir))


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.summary_report(_wh(spark, data_dir))


# Landed snapshot data.
def typed_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.typed_snapshot_rows(_landed(spark, data_dir))


def quarantine_invalid_snapshot_rows(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write the invalid landed rows to a new quarantine folder (below the checkpoint root by default) and return them."""
    invalid = landing_reports.quarantine_invalid_snapshot_rows(_landed(spark, data_dir))
    return stage(invalid, quarantine_dir or fresh_work_dir(spark, "quarantine"))


def dedup_snapshot_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.dedup_snapshot_facts(_landed(spark, data_dir))


def time_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.time_dimension_rows(_landed(spark, data_dir))


def new_coin_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.new_coin_rows(_landed(spark, data_dir), _wh(spark, data_dir))


def new_coin_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.new_coin_key_assignment(_landed(spark, data_dir), _wh(spark, data_dir))


def poll_top50_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.poll_top50_universe(_landed(spark, data_dir))


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.late_file_report(_landed(spark, data_dir))


def duplicate_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.duplicate_landing_report(_landed(spark, data_dir))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.ignored_corrections(_landed(spark, data_dir), _wh(spark, data_dir))


def prices_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    return known_prices(_landed(spark, data_dir))


def warehouse_restatement(spark: SparkSession, data_dir: str, restated_dir: str | None = None) -> DataFrame:
    """Write the facts with later corrections applied (to a new folder below the checkpoint root by default) and return them read back."""
    target = restated_dir or fresh_work_dir(spark, "restated")
    return restate_facts(spark, _landed(spark, data_dir), _wh(spark, data_dir), target).facts


def coin_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.coin_activity_span(_landed(spark, data_dir))


def coin_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.coin_attribute_history(_landed(spark, data_dir))


def landing_archive(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Write the landed rows as an archive (to a new folder below the checkpoint root by default) and return it read back."""
    return write_archive(spark, _landed(spark, data_dir), archive_dir or fresh_work_dir(spark, "archive"))


def name_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.name_drift_report(_landed(spark, data_dir), _wh(spark, data_dir))


def landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landed columns, and print a few landed rows to read beside the profile."""
    raw = _landed(spark, data_dir)
    landing_reports.landing_sample(raw).show(truncate=False)
    return landing_reports.landing_profile(raw)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reports.load_counts(_landed(spark, data_dir), _wh(spark, data_dir))


# Saved API replies.
def _set_replies_aside(spark: SparkSession, payloads: DataFrame, quarantine_dir: str | None) -> None:
    stage(unparseable_replies(payloads), quarantine_dir or fresh_work_dir(spark, "reply-quarantine"))


def payload_ingest(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Flatten the saved replies; those that can't be parsed are written to a new quarantine folder."""
    payloads = _payloads(spark, data_dir)
    _set_replies_aside(spark, payloads, quarantine_dir)
    return payload_jobs.payload_ingest(payloads)


def payload_field_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_jobs.payload_field_gaps(_payloads(spark, data_dir))


def collector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_jobs.collector_outages(_payloads(spark, data_dir))


def payload_landing_write(spark: SparkSession, data_dir: str, landing_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Write landed CSV files from the saved replies (to a fresh folder below the
    checkpoint root unless ``landing_dir`` is given) and return them read back. Replies that can't be parsed are set aside."""
    payloads = _payloads(spark, data_dir)
    _set_replies_aside(spark, payloads, quarantine_dir)
    return payload_jobs.payload_landing_write(spark, payloads, landing_dir or fresh_work_dir(spark, "landing"))


JOBS = {
    name: fn
    for name, fn in list(globals().items())
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == __name__
    and name not in {"main"}
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one marketlake job and show or save its result.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet to this folder instead of printing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    df = JOBS[args.job](spark, args.data_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
