"""Prices as they were known at the end of each day, for backtests without hindsight.

Files land hours or days late, so a price of Monday may have been unknown until
Wednesday. A landed row counts from the later one of its poll day and its landing day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.snapshots import typed_rows
from marketlake.session import fresh_work_dir
from marketlake.sources.tables import stage


def _newest(point: str) -> Column:
    return F.max(point).alias(point)


def prices_as_known(raw: DataFrame) -> DataFrame:
    """Per day and asset: the newest price known by then, and the newest one of that day with all files in.

    Days run from the first to the last landing, also those without files; an asset
    appears from its first poll on. Of several prices at one poll time the lowest counts.
    A price that had not landed yet leaves the known columns NULL. Rows are reduced to
    one per asset, poll day and landing day first, so no later group grows with the number of polls.
    """
    rows = typed_rows(raw).withColumns({"polled": F.to_date("collected_at"), "landed": F.to_date("landed_at")})
    # The largest point is the newest price, and the lowest of one poll time.
    point = F.struct("collected_at", (-F.col("current_price")).alias("minus_price"))
    daily = stage(rows.groupBy("id", "polled", "landed").agg(F.max(point).alias("point")), fresh_work_dir(raw.sparkSession, "daily-prices"))

    first, last = (daily.agg(f("landed")).scalar() for f in (F.min, F.max))
    nothing = F.lit(None).cast(daily.schema["point"].dataType)
    polled = F.greatest("polled", first)
    final = daily.select("id", polled.alias("day"), F.col("point").alias("final"), nothing.alias("known"))
    known = daily.where("landed is not null").select("id", F.greatest("polled", "landed").alias("day"), nothing.alias("final"), F.col("point").alias("known"))
    begins = daily.groupBy("id").agg(F.min("polled").alias("polled")).where(F.col("polled") <= last)
    days = begins.select("id", F.explode(F.sequence(polled, last)).alias("day"), nothing.alias("final"), nothing.alias("known"))

    so_far = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_day = days.unionByName(final).unionByName(known).where(F.col("day") <= last).groupBy("id", "day").agg(_newest("final"), _newest("known"))
    return per_day.select("day", "id", *(F.max(c).over(so_far).alias(c) for c in ("final", "known"))).select(
        "day",
        F.col("id").alias("coin_id"),
        (-F.col("known.minus_price")).alias("known_price_usd"),
        F.col("known.collected_at").alias("known_collected_at"),
        (-F.col("final.minus_price")).alias("final_price_usd"),
    )
