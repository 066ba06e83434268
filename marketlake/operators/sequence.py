"""Ordered-neighbour lookups without one global sort.

"The previous row" over a whole table would put every row into one task. Here
rows are first compared inside a day (a bounded group), and the first row of
each day takes its predecessor from a one-row-per-day table, which is the only
part ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(
    df: DataFrame,
    keys: list[str],
    day: Column,
    order: Column,
    value: Column,
    out: str,
    when: Column | None = None,
) -> DataFrame:
    """Adds ``out``: ``value`` of the latest earlier row in ``order`` within ``keys``.

    Only rows satisfying ``when`` (all rows by default) count as predecessors.
    ``value`` must grow with ``order`` (it is usually the order key itself), so
    the latest predecessor of a day is also its largest value.
    """
    cond = F.lit(True) if when is None else when
    tagged = df.withColumn("_day", day).withColumn("_order", order).withColumn(
        "_cand", F.when(cond, value)
    )
    local_w = (
        Window.partitionBy(*keys, "_day")
        .orderBy("_order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = tagged.withColumn("_local", F.max("_cand").over(local_w))
    per_day = tagged.groupBy(*keys, "_day").agg(F.max("_cand").alias("_day_last"))
    carry_w = Window.orderBy("_day") if not keys else Window.partitionBy(*keys).orderBy("_day")
    carried = per_day.select(
        *keys,
        "_day",
        F.max("_day_last").over(carry_w.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    joined = local.join(carried, [*keys, "_day"])
    return joined.withColumn(out, F.coalesce("_local", "_carry")).drop(
        "_day", "_order", "_cand", "_local", "_carry"
    )
