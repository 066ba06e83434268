"""Global ranks without sorting a table in one task.

Rows are dealt to sampled ranges of the whole sort order, so no range holds much more
than another, however many rows share a value of the leading column. Each row's rank
is its place within its range plus the row counts of all earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import fresh_work_dir
from marketlake.sources.tables import stage


def in_ranges(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` written with ``_range``, which rises with the sort order.

    The ranges are sampled anew whenever they are worked out, so they are written once
    and both the counts and the places read the same ones.
    """
    return stage(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), fresh_work_dir(rows.sparkSession, "ranges"))


def ranked(rows: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order``, which should tell all rows apart."""
    ranges = in_ranges(rows, order)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy("_range").agg(F.count("*").alias("_rows"))
    offsets = counts.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn("_place", place).join(offsets, "_range").select((F.col("_offset") + F.col("_place")).alias(name), *rows.columns)
