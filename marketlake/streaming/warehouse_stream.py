"""Continuous load of landed snapshot rows into the warehouse.

Landed rows stream in as files arrive (CSV files in a landing folder, or
Parquet files of an append-only table of landed rows). Each micro-batch is
loaded with the batch load's insert-if-absent rules, against the warehouse
left by earlier batches:

* the first file to land for an asset and minute wins (landing time comes
  first in the per-minute order), and a later file never replaces a stored
  fact, so late files and backfills of any age load without a watermark;
* the warehouse is the only state; progress is tracked by the stream's
  checkpoint, and replaying a batch after a failure inserts nothing because
  every write is an anti-join against what is stored.

After each batch two derived tables are brought up to date from the facts
the batch inserted: each asset's newest facts, and per-asset hourly price
sums and counts (an hour's average changes when late facts for it arrive; no
hour is ever closed).
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.plans.load import QUARANTINE, load_snapshots, loaded_days
from marketlake.schemas import LANDED_SCHEMA, SNAPSHOT_CSV_COLUMNS
from marketlake.session import configure, fresh_work_dir
from marketlake.sources.tables import path_exists, remove_staged, stage
from marketlake.sources.landing import CSV_OPTIONS
from marketlake.sources.warehouse import read_warehouse

LATEST_TABLE = "derived/latest_facts"
HOURLY_TABLE = "derived/hourly_versions"
COMMITS_TABLE = "derived/_refreshes"
HOURLY_SCHEMA = "coin_key long, hour timestamp, price_sum double, points long, day date"
COMMITS_SCHEMA = "version long, watermark long, folded long, days array<date>"


def landed_table_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream new Parquet files of an append-only table of landed rows (oldest files first)."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def landing_csv_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream snapshot CSV files as collectors land them.

    ``source_file`` and ``landed_at`` come from each file's path and
    modification time. A file whose header names the columns in another order
    stops the stream rather than loading silently; a line with missing fields
    loads as text with NULLs, fails validation and is quarantined. Producers
    should write elsewhere and rename into the folder, since the file source
    expects files to appear whole.
    """
    text_schema = LANDED_SCHEMA[: len(SNAPSHOT_CSV_COLUMNS)]
    reader = (
        spark.readStream.schema(text_schema)
        .options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(landing_dir).select(
        *SNAPSHOT_CSV_COLUMNS,
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def _table(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}"


def committed_watermark(spark: SparkSession, location: str) -> int | None:
    """The largest ``price_id`` folded into the derived tables by the last completed refresh."""
    path = _table(location, COMMITS_TABLE)
    if not path_exists(spark, path):
        return None
    value = spark.read.parquet(path).agg(F.max("watermark")).first()[0]
    return None if value is None else int(value)


def _hourly_rows(facts: DataFrame, times: DataFrame) -> DataFrame:
    joined = facts.select("coin_key", "time_key", "price_usd").join(times.select("time_key", "timestamp"), "time_key")
    return joined.groupBy("coin_key", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.sum(F.col("price_usd").cast("double")).alias("price_sum"), F.count(F.lit(1)).alias("points")
    ).withColumn("day", F.to_date("hour"))


def refresh_derived(spark: SparkSession, location: str, days: list | None = None) -> int:
    """Bring the derived tables up to date with every fact not folded in yet.

    Facts newer than the committed watermark (``price_id`` grows with load
    order) are looked up on the days that loads have recorded since, and folded
    into a new version of the newest-facts table. The hours of those days are
    computed anew from the stored facts, also into a new version; the commit lists
    the days it holds, and a day counts as its last commit left it. The commit is
    written last, so a refresh cut short is simply redone: a version without a
    commit is ignored. ``days`` names further days whose hours may have changed, as
    when a minute row arrives for a fact stored before. Older versions stay, so
    frames read from them keep working; whoever runs the warehouse decides how
    long to keep them. Returns the number of facts folded in.
    """
    wh = read_warehouse(spark, location)
    mark = committed_watermark(spark, location)
    work = fresh_work_dir(spark, "derived-refresh")
    try:
        return _refresh(spark, location, wh, mark, work, days or [])
    finally:
        remove_staged(spark, work)


def _on_days(facts: DataFrame, days: list | None) -> DataFrame:
    return facts if days is None else facts.where(F.col("snapshot_date").isin(days))


def _refresh(spark: SparkSession, location: str, wh, mark: int | None, work: str, touched: list) -> int:
    if mark is None:
        # First refresh: aggregate straight from the whole table, nothing staged.
        new = wh.crypto_prices
    else:
        # Later refreshes: only the facts loaded since, a small table.
        new = stage(_on_days(wh.crypto_prices, loaded_days(spark, location, mark)).where(F.col("price_id") > mark), work)
    summary = new.agg(F.max("price_id"), F.count(F.lit(1))).first()
    if summary[0] is None and (mark is None or not touched):
        return 0
    top, folded = int(summary[0] or mark), int(summary[1])

    latest_root = _table(location, LATEST_TABLE)
    base = new if mark is None else spark.read.parquet(f"{latest_root}/v={mark}").unionByName(new)
    newest = base.groupBy("coin_key").agg(F.max("time_key").alias("time_key"))
    latest = base.join(newest, ["coin_key", "time_key"], "left_semi").dropDuplicates(["price_id"])
    if folded:
        latest.write.mode("overwrite").parquet(f"{latest_root}/v={top}")

    version = 0 if mark is None else spark.read.parquet(_table(location, COMMITS_TABLE)).agg(F.max("version")).first()[0] + 1
    changed = None if mark is None else sorted({r[0] for r in new.select("snapshot_date").distinct().collect()} | set(touched))
    hourly = f"{_table(location, HOURLY_TABLE)}/version={version}"
    _hourly_rows(_on_days(wh.crypto_prices, changed), wh.time_intervals).write.mode("overwrite").partitionBy("day").parquet(hourly)
    if changed is None:
        changed = [r[0] for r in spark.read.schema(HOURLY_SCHEMA).parquet(hourly).select("day").distinct().collect()]
    commit = spark.createDataFrame([(version, top, folded, changed)], COMMITS_SCHEMA).withColumn("committed_at", F.current_timestamp())
    commit.write.mode("append").parquet(_table(location, COMMITS_TABLE))
    return folded


def read_latest_facts(spark: SparkSession, location: str) -> DataFrame:
    """Each asset's newest facts, as of the last completed refresh."""
    mark = committed_watermark(spark, location)
    if mark is None:
        raise FileNotFoundError(f"no derived tables below {location}")
    return spark.read.parquet(f"{_table(location, LATEST_TABLE)}/v={mark}")


def newest_versions(versions: DataFrame, commits: DataFrame) -> DataFrame:
    """The rows of ``versions`` (day, version, ...) that hold: of each day, those of the last commit (version, days) that names it."""
    valid = commits.select("version", F.explode("days").alias("day")).groupBy("day").agg(F.max("version").alias("version"))
    # A frame is worked out when it is used, so the list is read here: one row per day.
    valid = versions.sparkSession.createDataFrame(valid.collect(), "day date, version long")
    return versions.join(valid, ["day", "version"], "left_semi")


def read_hourly(spark: SparkSession, location: str) -> DataFrame:
    """Per-asset hourly price sums and counts, as of the last completed refresh.

    The frame keeps reading the versions that are valid now, whatever is refreshed later.
    """
    commits = spark.read.parquet(_table(location, COMMITS_TABLE))
    versions = spark.read.schema(f"{HOURLY_SCHEMA}, version long").parquet(_table(location, HOURLY_TABLE))
    return newest_versions(versions, commits).drop("version")


def load_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    location: str,
    on_invalid: str = QUARANTINE,
    quarantine_location: str | None = None,
    derived: bool = True,
) -> dict[str, int]:
    """Load one micro-batch of landed rows (the body of the stream's ``foreachBatch``)."""
    # A batch belongs to the stream's own session, whose time zone decides how its text is read.
    spark = configure(batch.sparkSession)
    target = quarantine_location or f"{location.rstrip('/')}/stream_quarantine"
    batch = batch.withColumn("batch_id", F.lit(batch_id))
    result = load_snapshots(
        spark, batch, location, on_invalid=on_invalid, quarantine_location=target, first_by_landing=True
    )
    if derived:
        refresh_derived(spark, location, result.days)
    return result.counts()


def own_quarantine(base: str, checkpoint_dir: str) -> str:
    """The quarantine below ``base`` of one checkpoint, since batches are numbered per checkpoint."""
    return f"{base.rstrip('/')}/stream={sha256(checkpoint_dir.encode()).hexdigest()[:16]}"


def start_warehouse_stream(
    landed: DataFrame,
    location: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    on_invalid: str = QUARANTINE,
    quarantine_location: str | None = None,
    derived: bool = True,
) -> StreamingQuery:
    """Start the continuous load of a stream of landed rows into the warehouse at ``location``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: every five
    minutes, the collectors' poll interval; ``{"availableNow": True}`` for a
    catch-up run that stops when the landed files are consumed).
    """
    spark = configure(landed.sparkSession)
    quarantine = own_quarantine(quarantine_location or f"{location.rstrip('/')}/stream_quarantine", checkpoint_dir)

    def body(batch: DataFrame, batch_id: int) -> None:
        load_batch(spark, batch, batch_id, location, on_invalid, quarantine, derived)

    writer = landed.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(**(trigger or {"processingTime": "5 minutes"}))
    return writer.start()


def streamed_latest_prices(spark: SparkSession, location: str) -> DataFrame:
    """Latest prices served from the stream's newest-facts table (same rows and order as the batch query)."""
    wh = read_warehouse(spark, location)
    latest = read_latest_facts(spark, location)
    rows = latest.join(wh.coins.select("coin_key", "coin_id", "name", "symbol"), "coin_key").join(
        wh.time_intervals.select("time_key", "timestamp"), "time_key"
    )
    return rows.select(
        "coin_id",
        "name",
        "symbol",
        "price_usd",
        "market_cap",
        "price_change_pct_24h",
        F.col("timestamp").alias("last_updated"),
    ).orderBy("name", "coin_id", "price_usd")


def streamed_hourly_average(spark: SparkSession, location: str) -> DataFrame:
    """Hourly average prices served from the stream's hourly sums and counts."""
    wh = read_warehouse(spark, location)
    hourly = read_hourly(spark, location)
    avg = (F.col("price_sum") / F.col("points")).alias("avg_price_usd")
    return (
        hourly.join(wh.coins.select("coin_key", "coin_id", "name", "symbol"), "coin_key")
        .select("coin_id", "name", "symbol", "hour", avg)
        .orderBy("name", "coin_id", "hour")
    )


def main(argv: list[str] | None = None) -> None:
    """Run the continuous load of a landing folder into a warehouse."""
    import argparse

    parser = argparse.ArgumentParser(description="Continuously load landed snapshot CSV files into the warehouse.")
    parser.add_argument("landing_dir")
    parser.add_argument("warehouse_dir")
    parser.add_argument("checkpoint_dir", help="stream checkpoint folder every executor can reach")
    parser.add_argument("--once", action="store_true", help="load what has landed, then stop")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.getOrCreate())
    trigger = {"availableNow": True} if args.once else None
    query = start_warehouse_stream(landing_csv_stream(spark, args.landing_dir), args.warehouse_dir, args.checkpoint_dir, trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
