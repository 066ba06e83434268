"""Continuous alerts for sharp price moves.

An asset's price is compared with its prices of the hour before. The direction
'up' holds while it is at least 5% above the lowest of them, 'down' while it is
at least 5% below the highest. An alert is one unbroken run of poll times at which
a direction holds.

The stream keeps two tables below its folder: the lowest price per asset and poll
time, and the alerts as day-long pieces. Each micro-batch adds its prices and
works out anew only the days that they can change, so late files revise old
alerts and neither landing order nor repeats matter. Pieces that meet at midnight
are joined when the alerts are read.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from marketlake.operators.snapshots import typed_rows
from marketlake.session import configure
from marketlake.sources.tables import path_exists
from marketlake.streaming.warehouse_stream import newest_versions

LOOK_BACK_SECONDS = 3600
PRICES_TABLE = "prices"
PIECES_TABLE = "pieces"
COMMITS_TABLE = "_commits"
CHECKPOINT = "_checkpoint"
PRICE_SCHEMA = "coin_id string, collected_at timestamp, price decimal(38,18), day date, batch long"
PIECE_SCHEMA = (
    "coin_id string, direction string, started_at timestamp, ended_at timestamp, previous_at timestamp, "
    "change_pct double, ends_day boolean, version long, day date"
)


def poll_prices(raw: DataFrame) -> DataFrame:
    """The lowest valid price above 0 per asset and poll time, from landed text rows."""
    rows = typed_rows(raw).where("current_price > 0")
    return rows.groupBy(F.col("id").alias("coin_id"), "collected_at").agg(F.min("current_price").alias("price"))


def _reaches(larger: Column, times: int, smaller: Column, other_times: int) -> Column:
    """Whether ``larger * times >= smaller * other_times``, exactly (from 1e17 USD on, to 14 digits after the point)."""

    def compared(kind: str) -> Column:
        return larger.try_cast(kind) * F.lit(Decimal(times)) >= smaller.try_cast(kind) * F.lit(Decimal(other_times))

    return F.coalesce(compared("decimal(35,18)"), compared("decimal(35,14)"))


def _with_hour_before(rows: DataFrame) -> DataFrame:
    """Adds ``low`` and ``high``: the asset's lowest and highest price in the hour before each row, NULL without any.

    A sliding window would go through the whole hour again for every row. Here the
    hour before a poll is cut at the full hour: it is the end of the clock hour
    before, from the same offset on, and the beginning of the poll's own. Running
    extremes give both parts, so a row costs the same however densely an asset is polled.
    """
    price, asks, second = F.col("price"), F.col("asks"), F.unix_timestamp("collected_at")
    offset = F.pmod(second, F.lit(LOOK_BACK_SECONDS))
    # Each row gives its price to its own clock hour and asks the one before for that hour's end.
    both = rows.select("coin_id", "day", "price", offset.alias("offset"), (second - offset).alias("hour"), F.explode(F.array(F.lit(False), F.lit(True))).alias("asks"))
    both = both.withColumn("hour", F.col("hour") - F.when(asks, LOOK_BACK_SECONDS).otherwise(0))
    hour_end = Window.partitionBy("coin_id", "day", "hour").orderBy(F.desc("offset"))
    given = F.when(~asks, price)
    asking = both.select("*", F.min(given).over(hour_end).alias("end_low"), F.max(given).over(hour_end).alias("end_high")).where(asks)
    begun = Window.partitionBy("coin_id", "day", "hour").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return asking.select(
        "coin_id",
        "day",
        "hour",
        "offset",
        F.timestamp_seconds(F.col("hour") + LOOK_BACK_SECONDS + F.col("offset")).alias("collected_at"),
        "price",
        F.least("end_low", F.min(price).over(begun)).alias("low"),
        F.greatest("end_high", F.max(price).over(begun)).alias("high"),
    )


def alert_pieces(prices: DataFrame) -> DataFrame:
    """Runs of sharp moves within each day of ``prices`` (coin_id, collected_at, price; of repeated times the lowest price counts).

    ``previous_at`` is the asset's poll time just before the run, always less than
    an hour back or exactly so. ``ends_day`` marks runs that last until the asset's
    last poll of the day. The first hour of a day needs the last hour of the day
    before, whose rows therefore go to both days.
    """
    at = F.col("collected_at")
    own_day = F.to_date(at)
    days = F.array_distinct(F.array(own_day, F.to_date(at + F.expr(f"interval {LOOK_BACK_SECONDS} seconds"))))
    rows = prices.select("coin_id", "collected_at", "price", F.explode(days).alias("day"))
    # All steps below work within an asset's day, so the rows are shuffled once.
    rows = rows.repartition("coin_id", "day").groupBy("coin_id", "day", "collected_at").agg(F.min("price").alias("price"))
    price, low, high = F.col("price"), F.col("low"), F.col("high")
    seen = _with_hour_before(rows).select(
        "*",
        F.coalesce(_reaches(price, 20, low, 21), F.lit(False)).alias("up"),
        F.coalesce(_reaches(high, 19, price, 20), F.lit(False)).alias("down"),
    )
    in_day = Window.partitionBy("coin_id", "day").orderBy("hour", "offset")
    until_now = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def move(direction: str, base: Column) -> Column:
        change = (price.cast("double") - base.cast("double")) / base.cast("double") * 100
        return F.struct(F.lit(direction).alias("direction"), F.col(direction).alias("holds"), F.col(f"{direction}_run").alias("run"), change.alias("change"))

    runs = [F.count_if(~F.col(d)).over(until_now).alias(f"{d}_run") for d in ("up", "down")]
    neighbours = [
        F.lag("collected_at").over(in_day).alias("previous_at"),
        # The next day's share of an hour ends with it, so only rows of the day itself can follow.
        F.lead("collected_at").over(in_day).isNull().alias("ends_day"),
    ]
    moves = seen.select("*", *neighbours, *runs).where((own_day == F.col("day")) & (F.col("up") | F.col("down")))
    moves = moves.select("coin_id", "day", "collected_at", "previous_at", "ends_day", F.inline(F.array(move("up", low), move("down", high))))
    return (
        moves.where("holds")
        .groupBy("coin_id", "day", "direction", "run")
        .agg(
            F.min("collected_at").alias("started_at"),
            F.max("collected_at").alias("ended_at"),
            F.min("previous_at").alias("previous_at"),
            F.max_by("change", F.abs("change")).alias("change_pct"),
            F.max("ends_day").alias("ends_day"),
        )
        .drop("run")
    )


def joined_alerts(pieces: DataFrame) -> DataFrame:
    """Alerts (coin_id, direction, started_at, ended_at, change_pct) from day-long pieces.

    Only pieces at the edge of a day can belong together, at most two a day for
    an asset and direction; the others pass through as they are.
    """
    columns = ["coin_id", "direction", "started_at", "ended_at", "change_pct"]
    at_edge = F.col("ends_day") | (F.to_date("previous_at") < F.col("day"))
    in_order = Window.partitionBy("coin_id", "direction").orderBy("started_at")
    continues = F.coalesce(F.lag("ended_at").over(in_order) == F.col("previous_at"), F.lit(False))
    edges = pieces.where(at_edge).withColumn("continues", continues)
    edges = edges.withColumn("alert", F.count_if(~F.col("continues")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    joined = edges.groupBy("coin_id", "direction", "alert").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.max_by("change_pct", F.abs("change_pct")).alias("change_pct")
    )
    return pieces.where(~at_edge).select(*columns).unionByName(joined.select(*columns))


def alert_batch(batch: DataFrame, batch_id: int, location: str) -> None:
    """Take in one micro-batch of landed rows (the body of the stream's ``foreachBatch``).

    Prices are written by day and batch and pieces by batch, so a batch that is
    replayed after a failure replaces what it wrote. The commit comes last and
    names the days that the new pieces hold.
    """
    spark = configure(batch.sparkSession)
    prices_path = f"{location}/{PRICES_TABLE}"
    new = poll_prices(batch).select("*", F.to_date("collected_at").alias("day"), F.lit(batch_id).cast("long").alias("batch"))
    writer = new.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day", "batch").parquet(prices_path)
    if not path_exists(spark, prices_path):
        return
    stored = spark.read.schema(PRICE_SCHEMA).parquet(prices_path)
    reach = F.col("collected_at") + F.expr(f"interval {LOOK_BACK_SECONDS} seconds")
    touched = stored.where(F.col("batch") == batch_id).select(F.explode(F.array("day", F.to_date(reach))).alias("day")).distinct()
    days = sorted(r.day for r in touched.collect())
    if not days:
        return
    needed = stored.where(F.col("day").isin(days) | F.date_add("day", 1).isin(days))
    pieces = alert_pieces(needed).where(F.col("day").isin(days))
    pieces.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{location}/{PIECES_TABLE}/version={batch_id}")
    commit = spark.createDataFrame([(batch_id, days)], "version long, days array<date>")
    commit.coalesce(1).write.mode("overwrite").parquet(f"{location}/{COMMITS_TABLE}/batch={batch_id}")


def start_alert_stream(landed: DataFrame, location: str, trigger: dict | None = None) -> StreamingQuery:
    """Start raising alerts from a stream of landed rows, kept below ``location`` together with the stream's checkpoint.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: every five
    minutes, the collectors' poll interval).
    """
    configure(landed.sparkSession)
    location = location.rstrip("/")
    writer = landed.writeStream.foreachBatch(lambda batch, batch_id: alert_batch(batch, batch_id, location))
    writer = writer.option("checkpointLocation", f"{location}/{CHECKPOINT}")
    return writer.trigger(**(trigger or {"processingTime": "5 minutes"})).start()


def read_alerts(spark: SparkSession, location: str) -> DataFrame:
    """All alerts as of the last completed micro-batch; none if no price has arrived yet."""
    location = location.rstrip("/")
    if not path_exists(spark, f"{location}/{COMMITS_TABLE}"):
        return joined_alerts(spark.createDataFrame([], PIECE_SCHEMA))
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(f"{location}/{PIECES_TABLE}")
    return joined_alerts(newest_versions(pieces, spark.read.parquet(f"{location}/{COMMITS_TABLE}")))
