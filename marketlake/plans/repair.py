"""Repair a warehouse whose tables break the keys and references of their schema.

Two loads that ran at once, a restored backup or a merge of two warehouses can leave
assets with two keys, facts stored twice and facts without an asset or minute row.
The repair writes a new warehouse and leaves the damaged one as it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.snapshots import minute_rows
from marketlake.schemas import WAREHOUSE_SCHEMAS
from marketlake.session import configure
from marketlake.sources.tables import path_exists, table_path
from marketlake.sources.warehouse import TABLES, Warehouse, append_table, read_table, read_warehouse

SET_ASIDE = "facts_without_asset"


@dataclass(frozen=True)
class Repair:
    """The repaired warehouse, and the facts that no asset row explains."""

    warehouse: Warehouse
    set_aside: DataFrame


def _first_of(rows: DataFrame, key: str, table: str) -> DataFrame:
    """One row per non-null ``key``: the smallest by the table's columns in order."""
    columns = [field.name for field in WAREHOUSE_SCHEMAS[table].fields]
    first = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min(F.struct(*columns)).alias("first"))
    return first.select("first.*")


def _by_key(coins: DataFrame) -> DataFrame:
    """One asset per key. Of different assets under one key, the one with the lowest id keeps it."""
    return _first_of(coins.where(F.col("coin_id").isNotNull()), "coin_key", "coins")


def merged_coins(coins: DataFrame) -> DataFrame:
    """One row per asset id, with its lowest key."""
    return _first_of(_by_key(coins), "coin_id", "coins")


def rekeyed_facts(wh: Warehouse, coins: DataFrame) -> DataFrame:
    """Facts moved to the keys of ``coins``; the first write wins where two then share asset and minute."""
    moved = _by_key(wh.coins).select("coin_key", "coin_id").join(coins.select("coin_id", F.col("coin_key").alias("kept_key")), "coin_id").select("coin_key", "kept_key")
    facts = wh.crypto_prices.where(F.col("time_key").isNotNull()).join(moved, "coin_key").withColumn("coin_key", F.col("kept_key"))
    columns = [field.name for field in WAREHOUSE_SCHEMAS["crypto_prices"].fields]
    values = F.struct("price_id", *(c for c in columns if c not in ("price_id", "coin_key", "time_key")))
    first = facts.groupBy("coin_key", "time_key").agg(F.min(values).alias("first"))
    return first.select("coin_key", "time_key", "first.*").select(*columns)


def missing_minutes(facts: DataFrame, minutes: DataFrame) -> DataFrame:
    """Minute rows for facts that point at none, stamped with the earliest poll time of the minute."""
    firsts = facts.groupBy("time_key").agg(F.min("collected_at").alias("timestamp"))
    return minute_rows(firsts.join(minutes.select("time_key"), "time_key", "left_anti"))


def repair_warehouse(spark: SparkSession, wh: Warehouse, location: str) -> Repair:
    """Write a repaired copy of ``wh`` to ``location``, which must not hold a warehouse yet.

    Assets stored twice become one and their facts move to its key; of facts that
    share asset and minute the lowest ``price_id`` stays; minutes that facts point at
    are restored. Facts whose asset is unknown, or without a minute, are written to
    a table of their own beside the warehouse. No stored value changes but
    ``coin_key``, so a clean warehouse is copied as it is.
    """
    configure(spark)
    if any(path_exists(spark, table_path(location, name)) for name in (*TABLES, SET_ASIDE)):
        raise FileExistsError(f"{location} already holds warehouse tables")
    append_table(merged_coins(wh.coins), location, "coins")
    coins = read_table(spark, location, "coins")
    append_table(rekeyed_facts(wh, coins), location, "crypto_prices")
    # Minutes are restored only for facts that stay, so the written ones are asked.
    facts = read_table(spark, location, "crypto_prices")
    minutes = _first_of(wh.time_intervals, "time_key", "time_intervals")
    append_table(minutes.unionByName(missing_minutes(facts, minutes)), location, "time_intervals")

    known = _by_key(wh.coins).select("coin_key")
    unknown = wh.crypto_prices.join(known, "coin_key", "left_anti")
    undated = wh.crypto_prices.where(F.col("time_key").isNull()).join(known, "coin_key", "left_semi")
    unknown.unionByName(undated).write.parquet(table_path(location, SET_ASIDE))
    return Repair(read_warehouse(spark, location), spark.read.parquet(table_path(location, SET_ASIDE)))
