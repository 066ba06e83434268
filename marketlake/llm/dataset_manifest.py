"""Merkle manifest of a dataset: one root digest for all rows and a proof for each.

The rows of a group, in order, are the leaves of a tree in which up to sixteen
neighbours share a parent; the groups' roots are the leaves of a tree over all
groups. A row's place, written with base-16 digits, says where it hangs. Rows are
gathered in blocks of three digits, and grouping by one digit less at a time nests
each node below its parent. Blocks are then treated like rows, until one is left.
On the way back every node is unpacked from its parent together with its siblings,
so a proof is read off the nesting; only whole blocks are joined, to the few
digests above them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import fresh_work_dir
from marketlake.sources.tables import stage

ARITY = 16
DIGITS = ("high", "middle", "low")
BLOCK_NODES = ARITY ** len(DIGITS)
PATH_TYPE = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each value preceded by its length in bytes and a colon, a null as a hyphen."""
    texts = [field.cast("string") for field in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along its path; the right one only for the original leaf."""
    return F.aggregate(path, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def siblings(path: Column) -> Column:
    """All digests of a path as one text, from the leaf's own siblings upwards."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _numbered(rows: DataFrame, order: Column) -> DataFrame:
    """Add place (from 0) and size within ``tree``. Ranges of rows are numbered apart, so no tree is sorted in one task."""
    rows = rows.withColumn("order", order)
    ranges = stage(
        rows.repartitionByRange("tree", "order").withColumn("range", F.spark_partition_id()),
        fresh_work_dir(rows.sparkSession, "manifest-order"),
    )
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy("tree", "range").agg(F.count("*").alias("n"))
    offsets = counts.select("tree", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"), F.sum("n").over(tree).alias("size"))
    own = F.row_number().over(Window.partitionBy("tree", "range").orderBy("order"))
    return ranges.withColumn("own", own).join(offsets, ["tree", "range"]).withColumn("place", F.col("first") + F.col("own") - 1)


def _nested(nodes: DataFrame) -> DataFrame:
    """Blocks (tree, size, block, node) of nodes (tree, place, size, digest, item)."""
    digits = {name: F.shiftright("place", 4 * (len(DIGITS) - 1 - i)).bitwiseAND(ARITY - 1).cast("int") for i, name in enumerate(DIGITS)}
    nested = (
        nodes.withColumns(digits | {"block": F.shiftright("place", 4 * len(DIGITS))})
        .select("tree", "size", "block", *DIGITS, F.struct("digest", "item").alias("node"))
        .repartition("tree", "block")
    )
    for height in range(len(DIGITS)):
        *kept, own = DIGITS[: len(DIGITS) - height]
        children = F.sort_array(F.collect_list(F.struct(own, "node")))
        nested = nested.groupBy("tree", "block", "size", *kept).agg(children.alias("children"))
        below = F.col("children.node.digest")
        # A tree that is down to one node has its root and gets no more parents.
        own_digest = F.when(_joins(height), digest(F.array_join(below, ""))).otherwise(below[0])
        nested = nested.select("tree", "size", "block", *kept, F.struct(own_digest.alias("digest"), F.col("children.node").alias("children")).alias("node"))
    return nested


def _joins(height: int) -> Column:
    return F.col("size") > ARITY**height


def _unpacked(nodes: DataFrame, height: int) -> DataFrame:
    """Replace each node by its children, whose paths begin with their siblings."""
    digests = F.col("node.children.digest")

    def with_siblings(child: Column, at: Column) -> Column:
        before = F.array_join(F.slice(digests, F.lit(1), at), "")
        after = F.array_join(F.slice(digests, at + 2, F.lit(ARITY)), "")
        return F.struct(child.alias("node"), before.alias("before"), after.alias("after"))

    children = nodes.withColumn("child", F.explode(F.transform("node.children", with_siblings)))
    step = F.when(_joins(height), F.array(F.struct("child.before", "child.after"))).otherwise(F.array().cast(PATH_TYPE))
    return children.select("size", F.col("child.node").alias("node"), F.concat(step, "path").alias("path"), "subroot", "root")


def _proved(nodes: DataFrame, beyond: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Nodes as (node, path, subroot, root); ``beyond`` gives the same for the roots of all trees."""
    blocks = stage(_nested(nodes), fresh_work_dir(nodes.sparkSession, "manifest-blocks"))
    tops = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK_NODES).alias("size"), "node.digest", F.struct("tree", "block").alias("item"))
    if blocks.where(F.col("size") > BLOCK_NODES).isEmpty():
        above = beyond(tops)
    else:
        above = _proved(tops, beyond)
    found = blocks.join(above.select("node.item.*", "path", "subroot", "root"), ["tree", "block"])
    for height in reversed(range(len(DIGITS))):
        found = _unpacked(found, height)
    return found


def _whole_root(tops: DataFrame) -> DataFrame:
    return tops.select(F.struct("digest", "item").alias("node"), F.array().cast(PATH_TYPE).alias("path"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))


def _over_groups(tops: DataFrame) -> DataFrame:
    """Paths of the groups' roots in the tree over all groups."""
    groups = _numbered(tops.select(F.lit("").alias("tree"), "digest", "item"), F.col("item.tree"))
    return _proved(groups, _whole_root).withColumn("subroot", F.col("node.digest"))


def prove_rows(leaves: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Add path, subroot and root to ``leaves``, which has a digest in column ``leaf``.

    The rows of each ``group`` ascend by ``order`` (nulls first, ties by digest);
    groups ascend by their text in UTF-8 bytes, null first. subroot is the root of
    the row's group, root that of all rows. path lists, from the leaf up, the digests
    of the siblings before and after; a lone row's path is empty. Repeated rows are
    leaves of their own. Other columns stay; existing ones with a new name are
    replaced. An empty table has no root and gives no rows.
    """
    leaves = leaves.drop("path", "subroot", "root")
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    nodes = leaves.select(tree.alias("tree"), F.col(leaf).alias("digest"), F.struct(*leaves.columns).alias("item"))
    proved = _proved(_numbered(nodes, F.struct(F.col(f"item.{order}"), "digest")), _over_groups)
    return proved.select("node.item.*", "path", "subroot", "root")
