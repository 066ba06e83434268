"""Insert-only load of landed rows into the star-schema warehouse.

The load inserts new assets, then new minutes, then new facts, and never
changes a stored row or key: a fact is new unless the warehouse already holds
one for the same asset and minute, so corrections to stored facts are ignored
and a rerun inserts nothing. Because dimensions are written before facts and
every step is an anti-join against what is stored, a rerun after a stop at any
point (even in the middle of a table's write) converges to the warehouse a
single uninterrupted load gives.

The landed rows are read once: validation, per-minute deduplication and the
set-aside of invalid rows happen in one aggregation, staged as a Parquet table
below the shared checkpoint folder. Each delta is then appended straight from
its plan in one job (the table's files are listed before the write commits),
and its count is taken from the key range observed during the write, never by
re-evaluating a plan against the grown table.

Rows are validated before anything is written. By default any invalid row
fails the load; with ``on_invalid="quarantine"`` invalid rows are written apart,
with their reasons, and the load proceeds on the rest.

The load assumes one writer at a time and gives readers no isolation: a
concurrent reader may see part of an append.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.validation import is_valid
from marketlake.operators import snapshots
from marketlake.operators.keys import asset_bucket, assign_sequence, largest_coin_key, stored_max
from marketlake.schemas import INSERTED_FACT_COLUMNS
from marketlake.session import configure, fresh_work_dir
from marketlake.sources.tables import path_exists, remove_staged, stage
from marketlake.sources.warehouse import Warehouse, append_table, create_warehouse, read_warehouse

FAIL = "fail"
QUARANTINE = "quarantine"

log = logging.getLogger(__name__)


class InvalidRowsError(ValueError):
    """Raised before any write when landed rows fail validation and quarantine was not asked for."""


@dataclass
class LoadResult:
    new_coins: int
    new_minutes: int
    new_facts: int
    invalid_rows: int
    inserted_facts: DataFrame
    days: list

    def counts(self) -> dict[str, int]:
        return {
            "new_coins": self.new_coins,
            "new_minutes": self.new_minutes,
            "new_facts": self.new_facts,
            "invalid_rows": self.invalid_rows,
        }

    def report(self) -> str:
        """The counts as a line for a person to read."""
        return (
            f"Inserted {self.new_coins} new coins, {self.new_minutes} new time intervals and "
            f"{self.new_facts} new price records; set aside {self.invalid_rows} invalid rows"
        )


def invalid_count() -> Column:
    """Aggregate: landed rows that fail validation, each repeat counted."""
    return F.count_if(~is_valid())


def coin_delta(candidates: DataFrame, wh: Warehouse, loaded_at: Column, start: Column | int | None = None) -> DataFrame:
    """New asset rows with fresh keys above ``start`` (default: the largest key in use);
    name and symbol from the earliest ``(collected_at, symbol, name)``."""
    firsts = candidates.groupBy(F.col("id").alias("coin_id")).agg(F.min("name_row").alias("first"))
    new = firsts.join(wh.coins.select("coin_id"), "coin_id", "left_anti").withColumn(
        "_bucket", asset_bucket("coin_id")
    )
    start = largest_coin_key(wh.coins, wh.crypto_prices) if start is None else start
    keyed = assign_sequence(new, start, "coin_key", group="_bucket", order=["coin_id"])
    return keyed.select(
        "coin_key",
        "coin_id",
        F.col("first.symbol").alias("symbol"),
        F.col("first.name").alias("name"),
        loaded_at.alias("created_at"),
    )


def minute_delta(candidates: DataFrame, wh: Warehouse) -> DataFrame:
    """New minute rows, each stamped with the earliest poll time of the minute
    (of its earliest landing, when candidates carry landing order)."""
    firsts = candidates.groupBy("time_key").agg(F.min("minute_first").alias("m")).select(
        "time_key", F.col("m.collected_at").alias("timestamp")
    )
    new = firsts.join(wh.time_intervals.select("time_key"), "time_key", "left_anti")
    return snapshots.minute_rows(new)


def fact_delta(candidates: DataFrame, wh: Warehouse, stored_dates: list | None = None) -> DataFrame:
    """Candidates the warehouse holds no fact for (same asset and minute).

    Candidates of assets the warehouse does not know yet are new by definition
    (their ``coin_key`` is NULL here). ``stored_dates`` limits the stored side
    of the anti-join to the candidates' days, so the scan prunes partitions.
    """
    keyed = candidates.join(
        wh.coins.select(F.col("coin_id").alias("id"), "coin_key"), "id", "left"
    )
    stored = wh.crypto_prices
    if stored_dates is not None:
        stored = stored.where(F.col("snapshot_date").isin(stored_dates))
    return keyed.join(stored.select("coin_key", "time_key"), ["coin_key", "time_key"], "left_anti")


def price_rows(new_facts: DataFrame, wh: Warehouse, start: Column | int | None = None) -> DataFrame:
    """Fact rows ready to append: fresh ``price_id`` values above ``start`` (default: the
    largest stored one), by minute, then asset, and ``snapshot_date``."""
    dated = new_facts.withColumn("snapshot_date", F.to_date("collected_at"))
    keyed = assign_sequence(
        dated,
        stored_max(wh.crypto_prices, "price_id") if start is None else start,
        "price_id",
        group="time_key",
        order=["coin_key"],
        coarse="snapshot_date",
    )
    return keyed.select(
        "price_id",
        "coin_key",
        "time_key",
        "price_usd",
        "market_cap",
        "volume_24h",
        "price_change_pct_24h",
        "collected_at",
        "snapshot_date",
    )


KEY_MARKS = "_key_marks"
MARKS_SCHEMA = "table_name string, reserved_through long, days array<date>"


def _marks_path(location: str) -> str:
    return f"{location.rstrip('/')}/{KEY_MARKS}"


def reserved_keys(spark: SparkSession, location: str) -> dict[str, int]:
    """The key high-water marks of a warehouse: every key ever handed out lies at or below them.

    Kept in a small table beside the warehouse, two rows per load, so a load never
    scans a whole fact table for its largest key. Without marks (a new warehouse,
    one written by other means, or a first write cut short) the largest keys in use
    are read from the tables once, which is always safe.
    """
    marks = {}
    if path_exists(spark, _marks_path(location)):
        stored = spark.read.schema(MARKS_SCHEMA).parquet(_marks_path(location))
        rows = stored.groupBy("table_name").agg(F.max("reserved_through").alias("mark")).collect()
        marks = {r["table_name"]: int(r["mark"]) for r in rows}
    if "coins" not in marks or "crypto_prices" not in marks:
        wh = read_warehouse(spark, location)
        facts = wh.crypto_prices.agg(F.max("coin_key"), F.max("price_id")).first()
        coins = wh.coins.agg(F.max("coin_key")).first()
        marks = {"coins": max(int(facts[0] or 0), int(coins[0] or 0)), "crypto_prices": int(facts[1] or 0)}
    return marks


def loaded_days(spark: SparkSession, location: str, price_id: int) -> list | None:
    """The days that facts with a higher key than ``price_id`` fall on, or None if they were not recorded.

    May name days on which nothing was inserted.
    """
    if not path_exists(spark, _marks_path(location)):
        return None
    later = spark.read.schema(MARKS_SCHEMA).parquet(_marks_path(location)).where((F.col("table_name") == "crypto_prices") & (F.col("reserved_through") > price_id))
    unknown, days = later.agg(F.count_if(F.col("days").isNull()), F.array_distinct(F.flatten(F.collect_list("days")))).first()
    return None if unknown else sorted(days)


def reserve_keys(spark: SparkSession, location: str, marks: dict[str, int], days: list) -> None:
    """Record new high-water marks, and the days of the new facts, before any row using the reserved keys is written.

    Reserving first keeps keys unique even if a write that follows dies
    half-way: its partial rows hold keys at or below the new marks, and the
    next load starts above them. Unused reserved keys become gaps. Marks are
    appended, never replaced, so a write cut short leaves the earlier ones.
    """
    frame = spark.createDataFrame([(name, mark, sorted(days)) for name, mark in sorted(marks.items())], MARKS_SCHEMA)
    frame.coalesce(1).write.mode("append").parquet(_marks_path(location))


# Copies of one invalid row are restored in chunks of this many rows.
REPEAT_CHUNK = 4096


def _set_aside(staged: DataFrame) -> DataFrame | None:
    """Invalid landed rows kept in the staged candidates, one row per landed row again.

    Copies are restored in fixed-size chunks that are spread over tasks first, so
    even a row landed millions of times never becomes one huge array or one
    overloaded task.
    """
    if "invalid" not in staged.columns:
        return None
    groups = staged.where(F.col("id").isNull() & F.col("invalid").isNotNull())
    last_chunk = F.floor((F.col("rows") - 1) / REPEAT_CHUNK).cast("long")
    chunks = groups.select("invalid", "rows", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)).alias("chunk"))
    size = F.least(F.lit(REPEAT_CHUNK).cast("long"), F.col("rows") - F.col("chunk") * REPEAT_CHUNK)
    copies = chunks.hint("rebalance").select("invalid", F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_n"))
    return copies.select("invalid.*")


def _append_observed(df: DataFrame, location: str, name: str, key: str) -> tuple[int, int | None, int | None]:
    """Append ``df`` to a warehouse table; returns how many rows it added.

    The delta's plan reads the table it appends to. That is safe within one
    job: the files to read are listed before the write commits, and the new
    files become visible only at commit. New keys are dense (``first`` to
    ``last``), so the count follows from the smallest and largest key observed
    during the write; minimum and maximum stay exact even if a lost executor
    makes Spark run part of the write again. Returns the count and the range.
    """
    observation = Observation(f"append_{name}")
    observed = df.observe(observation, F.min(key).alias("first"), F.max(key).alias("last"))
    append_table(observed, location, name)
    keys = observation.get
    if keys["first"] is None:
        return 0, None, None
    first, last = int(keys["first"]), int(keys["last"])
    return last - first + 1, first, last


def load_typed(
    spark: SparkSession,
    typed: DataFrame,
    location: str,
    loaded_at: Column | None = None,
    first_by_landing: bool = False,
    before_write=None,
) -> LoadResult:
    """Load typed snapshot rows into the warehouse at ``location``.

    ``typed`` has the snapshot columns parsed (``id``, ``symbol``, ``name``, the
    four measures, ``last_updated``, ``collected_at`` and, for
    ``first_by_landing``, ``landed_at``); rows with a NULL ``id`` are invalid
    and are only counted. The fact candidates are staged once as a Parquet
    table below the checkpoint root (they feed all three deltas); each delta
    is then appended straight from its plan. ``before_write(invalid_rows,
    set_aside)`` is called once the candidates are staged and before the first
    warehouse write (the snapshot load checks validation there); ``set_aside``
    holds the invalid rows' original text when ``typed`` carries it. Returns
    the insert counts and the inserted facts (with ``coin_id``). The staged
    table is removed when the load ends, also when it fails.
    """
    configure(spark)
    work = fresh_work_dir(spark, "load")
    try:
        return _load_staged(spark, typed, location, work, loaded_at, first_by_landing, before_write)
    finally:
        remove_staged(spark, work)


def _load_staged(spark, typed, location, work, loaded_at, first_by_landing, before_write) -> LoadResult:
    loaded_at = F.current_timestamp() if loaded_at is None else loaded_at
    create_warehouse(spark, location)

    staged = stage(
        snapshots.fact_candidates(typed, first_by_landing=first_by_landing, with_dimensions=True),
        f"{work}/candidates",
    )
    summary = staged.agg(
        F.sum(F.when(F.col("id").isNull(), F.col("rows"))).alias("invalid_rows"),
        F.count(F.col("id")).alias("candidates"),
        F.count_distinct(F.col("id")).alias("assets"),
        F.collect_set(F.when(F.col("id").isNotNull(), F.to_date("collected_at"))).alias("days"),
    ).first()
    invalid_rows = int(summary["invalid_rows"] or 0)
    days = list(summary["days"])
    candidates = staged.where(F.col("id").isNotNull())
    if before_write is not None:
        before_write(invalid_rows, _set_aside(staged))

    marks = reserved_keys(spark, location)
    reserve_keys(
        spark,
        location,
        {
            "coins": marks["coins"] + int(summary["assets"]),
            "crypto_prices": marks["crypto_prices"] + int(summary["candidates"]),
        },
        days,
    )
    coins = coin_delta(candidates, read_warehouse(spark, location), loaded_at, start=marks["coins"])
    new_coins = 0 if coins.isEmpty() else _append_observed(coins, location, "coins", "coin_key")[0]
    minutes = minute_delta(candidates, read_warehouse(spark, location))
    new_minutes = minutes.count()
    if new_minutes:
        append_table(minutes, location, "time_intervals")
    wh = read_warehouse(spark, location)
    new_facts, first_id, last_id = _append_observed(
        price_rows(fact_delta(candidates, wh, days), wh, start=marks["crypto_prices"]),
        location,
        "crypto_prices",
        "price_id",
    )

    after = read_warehouse(spark, location)
    inserted = (
        after.crypto_prices.where(F.col("price_id").between(first_id, last_id))
        if new_facts
        else after.crypto_prices.limit(0)
    )
    inserted = inserted.join(after.coins.select("coin_key", "coin_id"), "coin_key").select(*INSERTED_FACT_COLUMNS)
    log.info(
        "Inserted %d new coins, %d new time intervals, %d new price records into %s",
        new_coins, new_minutes, new_facts, location,
    )
    return LoadResult(new_coins, new_minutes, new_facts, invalid_rows, inserted, days)


def quarantine_rows(invalid: DataFrame, quarantine_location: str) -> None:
    """Append invalid rows, with their reasons and the time they were set aside, apart from the warehouse.

    Rows of a stream's batch (with ``batch_id``) replace what the same batch set
    aside before, so a replayed batch leaves them once.
    """
    writer = invalid.withColumn("quarantined_at", F.current_timestamp()).write
    if "batch_id" in invalid.columns:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine_location)
    else:
        writer.mode("append").parquet(quarantine_location)


def load_snapshots(
    spark: SparkSession,
    raw: DataFrame,
    location: str,
    on_invalid: str = FAIL,
    quarantine_location: str | None = None,
    loaded_at: Column | None = None,
    first_by_landing: bool = False,
) -> LoadResult:
    """Validate landed text rows and load the valid ones into the warehouse at ``location``.

    Invalid rows are counted in the same pass that builds the fact candidates.
    Nothing is written to the warehouse when a row is invalid and
    ``on_invalid`` is ``"fail"``. With ``"quarantine"`` invalid rows are
    appended, with their reasons, to ``quarantine_location`` (default:
    ``<location>/quarantine``) and the rest is loaded.
    """
    if on_invalid not in (FAIL, QUARANTINE):
        raise ValueError(f"on_invalid must be {FAIL!r} or {QUARANTINE!r}")
    configure(spark)

    def check_validation(invalid_rows: int, set_aside: DataFrame | None) -> None:
        if invalid_rows and on_invalid == FAIL:
            raise InvalidRowsError(f"{invalid_rows} landed rows fail validation; nothing was written")
        if invalid_rows:
            target = quarantine_location or f"{location.rstrip('/')}/quarantine"
            quarantine_rows(set_aside, target)
            log.warning("Set aside %d invalid landed rows", invalid_rows)

    return load_typed(
        spark,
        snapshots.marked_rows(raw),
        location,
        loaded_at=loaded_at,
        first_by_landing=first_by_landing,
        before_write=check_validation,
    )


def main(argv: list[str] | None = None) -> None:
    """Load a folder of landed snapshot CSV files into a warehouse and print the counts."""
    import argparse

    from marketlake.sources.landing import read_landing_csv

    parser = argparse.ArgumentParser(description="Insert-only load of landed snapshot CSV files into the warehouse.")
    parser.add_argument("landing_dir")
    parser.add_argument("warehouse_dir")
    parser.add_argument("--quarantine", action="store_true", help="set invalid rows aside instead of failing")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.getOrCreate())
    result = load_snapshots(
        spark,
        read_landing_csv(spark, args.landing_dir, keep_short_lines=args.quarantine),
        args.warehouse_dir,
        on_invalid=QUARANTINE if args.quarantine else FAIL,
    )
    print(result.report())


if __name__ == "__main__":
    main()
