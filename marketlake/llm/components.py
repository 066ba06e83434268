"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import fresh_work_dir
from marketlake.sources.tables import stage


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Link each node's neighbours (``small``: the lower ones and itself; else the higher ones) to its lowest neighbour."""
    if not small:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    linked = edges.join(lowest, "a")
    if small:
        linked = linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    else:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return linked.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (a, b: bigint), component being the lowest node reachable.

    Every round moves links towards the lowest node of their component and ends
    in a written table, so a lost executor costs at most one round. Links to the
    node itself, repeated links and links in both directions are fine; nodes
    without a link to another node do not appear.
    """
    spark = links.sparkSession
    work = fresh_work_dir(spark, "components")
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, turn = stage(edges, f"{work}/0"), None, 0
    while True:
        turn += 1
        edges = stage(_star(_star(edges, small=False), small=True), f"{work}/{turn}")
        # Stars only: no node is both the low end of one link and the high end of another.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    low = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(low)
