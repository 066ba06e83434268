"""Surrogate keys for new dimension and fact rows.

Keys must be unique, larger than every stored key, and the same for the same
input. ``monotonically_increasing_id`` depends on partitioning and a hash can
collide, so keys are dense positions in a fixed order, computed without a
global window: rows are grouped (by minute for facts, by a hash bucket for
assets), each group's offset is a running sum over the small table of group
sizes, and rows are numbered inside their group. No task ever sees more than
one group's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of hash buckets that spread new assets over tasks when numbering them.
ASSET_BUCKETS = 256


def _running_offset(sizes: DataFrame, order: list[str], partition: list[str] | None = None) -> Column:
    w = Window.orderBy(*order) if not partition else Window.partitionBy(*partition).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("size").over(before), F.lit(0))


def assign_sequence(
    df: DataFrame,
    start: Column | int,
    name: str,
    group: str,
    order: list[str | Column],
    coarse: str | None = None,
) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` by ``(coarse, group, order)``.

    ``group`` rows are numbered by ``order`` inside the group; groups follow
    each other in ``group`` order, within ``coarse`` groups when given (for
    instance minutes within days), so the only table ever ordered as a whole is
    the one row per ``coarse`` group (or per ``group`` without ``coarse``).
    ``start`` may be a one-row aggregate column such as the stored maximum.
    """
    start = F.lit(start) if isinstance(start, int) else start
    if coarse is None:
        sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("size"))
        offsets = sizes.select(group, _running_offset(sizes, [group]).alias("_offset"))
    else:
        sizes = df.groupBy(coarse, group).agg(F.count(F.lit(1)).alias("size"))
        inner = sizes.select(coarse, group, _running_offset(sizes, [group], [coarse]).alias("_inner"))
        totals = sizes.groupBy(coarse).agg(F.sum("size").alias("size"))
        outer = totals.select(coarse, _running_offset(totals, [coarse]).alias("_outer"))
        offsets = inner.join(outer, coarse).select(
            group, (F.col("_inner") + F.col("_outer")).alias("_offset")
        )
    within = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    keyed = df.join(offsets, group).withColumn(name, (start + F.col("_offset") + within).cast("long"))
    return keyed.drop("_offset")


def asset_bucket(coin_id: Column | str) -> Column:
    """Stable hash bucket of an asset id, used to spread key assignment over tasks."""
    c = F.col(coin_id) if isinstance(coin_id, str) else coin_id
    return F.pmod(F.xxhash64(c), F.lit(ASSET_BUCKETS))


def stored_max(df: DataFrame, column: str) -> Column:
    """The largest stored key as a scalar column (0 for an empty table)."""
    return F.coalesce(df.agg(F.max(column)).scalar(), F.lit(0)).cast("long")


def largest_coin_key(coins: DataFrame, facts: DataFrame) -> Column:
    """The largest asset key in use, in the asset table or referenced by a fact.

    New keys start above both, so a fact that points at a missing asset row can
    never be attached to a newly loaded asset.
    """
    return F.greatest(stored_max(coins, "coin_key"), stored_max(facts, "coin_key"))
