"""Mix sources to target weights: random keys, range sums and an exact cut per source.

Every document gets a random but repeatable key. Word counts are summed by
source and key range, prefix sums over the ranges find the one range in which a
source's budget ends, and only the documents of that range are sorted to find
the cut. No source is ever sorted or held as a whole, and texts are not
shuffled. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import fresh_work_dir
from marketlake.sources.tables import stage

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
SOURCE_WEIGHTS = (5, 2, 1)
KEY_RANGES = 4_096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Words to take from each source: (source, source_size, target) from (source, source_size).

    Sources in code-point order, null last, get the weights in turn and share the
    total by them. No target exceeds ``MAX_EPOCHS`` times its source; what is above
    goes to the other sources by weight. The table has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    limit = F.col("source_size") * float(MAX_EPOCHS)
    # Raising a common level fills the sources with the lowest limit per weight first.
    filling = Window.orderBy("level", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = (
        sizes.withColumn("weight", weight)
        .withColumn("level", limit / F.col("weight"))
        .withColumn("filled", F.coalesce(F.sum(limit).over(filling), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0)))
        .withColumn("share", (F.sum("source_size").over(everything) - F.col("filled")) / F.col("open_weight"))
    )
    # The common level is the share at the first source that it leaves below its limit; later shares are lower.
    level = F.max(F.when(F.col("share") <= F.col("level"), F.col("share"))).over(everything)
    return ranked.select("source", "source_size", F.least(limit, F.coalesce(level, F.col("level")) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """Add size, source_size, target and taken to ``docs`` (doc_id, text, source, ...).

    size counts the words of the text (null: 0) and taken the words that the mix
    takes from the document: whole repeats of the text and, for the document at
    its source's cut, a leading part. The words taken from a source sum to its
    target, rounded down (rows repeated in full share the cut evenly), and no
    document gives more than three times its size. The same rows always give the
    same mix. Sources without words take nothing. Columns of ``docs`` with one of
    the new names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "source_size", "target", "taken")
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    key_range = F.shiftright("mix_key", 64 - KEY_RANGES.bit_length())
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stage(
        docs.select("source", key.alias("mix_key"), size.alias("size"))
        .withColumn("key_range", key_range)
        .groupBy("source", "key_range", "mix_key", "size")
        .agg(F.count("*").alias("copies")),
        fresh_work_dir(spark, "mix") + "/sizes",
    )

    ranges = sizes.groupBy("source", "key_range").agg(F.sum(F.col("size") * F.col("copies")).alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")))
    budget = F.floor("target")
    plans = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)).withColumn(
        "rest", budget - F.col("epochs") * F.col("source_size")
    )

    before = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    cut_ranges = (
        _with_source(ranges.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))), plans)
        .where("before <= rest and rest < before + words")
        .select("source", "key_range", F.col("rest") - F.col("before"))
        .toDF("source", "key_range", "left")
    )
    own = Window.partitionBy("source").orderBy("mix_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    words = F.col("size") * F.col("copies")
    cuts = (
        _with_source(sizes, cut_ranges, "key_range")
        .withColumn("left", F.col("left") - F.coalesce(F.sum(words).over(own), F.lit(0)))
        .where((F.col("left") >= 0) & (F.col("left") < words))
        .select("source", F.col("mix_key").alias("cut_key"), F.floor(F.col("left") / F.col("copies")).alias("cut_words"))
    )
    plans = stage(_with_source(plans, cuts, how="left"), fresh_work_dir(spark, "mix") + "/plans")

    # Helpers travel in one struct each, so that columns of docs can have any other name.
    own = docs.withColumn("__own", F.struct(key.alias("key"), size.alias("size")))
    plans = plans.select("source", F.struct(*(c for c in plans.columns if c != "source")).alias("__plan"))
    mix_key, cut_key, words = F.col("__own.key"), F.col("__plan.cut_key"), F.col("__own.size")
    last = F.when(mix_key < cut_key, words).when(mix_key == cut_key, F.col("__plan.cut_words")).otherwise(0)
    return _with_source(own, plans).select(
        *docs.columns,
        words.alias("size"),
        F.col("__plan.source_size").alias("source_size"),
        F.col("__plan.target").alias("target"),
        (F.col("__plan.epochs") * words + last).alias("taken"),
    )


def _with_source(rows: DataFrame, other: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on source, null equal to null, and on further keys."""
    other = other.withColumnsRenamed({name: f"__other_{name}" for name in ("source", *keys)})
    match = rows["source"].eqNullSafe(other["__other_source"])
    for name in keys:
        match &= rows[name] == other[f"__other_{name}"]
    return rows.join(other, match, how).drop(*(f"__other_{name}" for name in ("source", *keys)))
