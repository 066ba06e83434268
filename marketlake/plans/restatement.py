"""Restatement: apply later corrections from landed files to the stored facts.

A load never changes a stored fact, so a corrected file that lands afterwards has no
effect. A restatement is the deliberate step that takes the landed values over. It
writes a new fact table and keeps the old version of every changed row beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.snapshots import fact_candidates, typed_rows
from marketlake.session import configure, fresh_work_dir
from marketlake.sources.tables import path_exists, stage, table_path
from marketlake.sources.warehouse import Warehouse, append_table, read_table

REPLACED = "replaced_facts"
MEASURES = ["price_usd", "market_cap", "volume_24h", "price_change_pct_24h"]


@dataclass(frozen=True)
class Restatement:
    """The restated fact table, and the rows it replaces as they were stored."""

    facts: DataFrame
    replaced: DataFrame


def landed_values(raw: DataFrame, coins: DataFrame) -> DataFrame:
    """The landed measures of every known asset and minute, as a struct ``landed`` per (coin_key, time_key).

    If a damaged warehouse has several ids under one key, the lowest id counts.
    """
    candidates = fact_candidates(typed_rows(raw)).select("id", "time_key", F.struct(*MEASURES).alias("landed"))
    keyed = candidates.join(coins.select(F.col("coin_id").alias("id"), "coin_key").distinct(), "id")
    return keyed.groupBy("coin_key", "time_key").agg(F.min_by("landed", "id").alias("landed"))


def _differs() -> Column:
    return ~F.struct(*MEASURES).eqNullSafe(F.col("landed"))


def restate_facts(spark: SparkSession, raw: DataFrame, wh: Warehouse, location: str) -> Restatement:
    """Write the facts of ``wh`` to ``location`` with the measures that landed for them.

    All four measures change together, NULLs included; facts without a landed row stay,
    and none is added or dropped. ``location`` must not hold a fact table yet, so the
    stored one survives a run that stops half-way.
    """
    configure(spark)
    if any(path_exists(spark, table_path(location, name)) for name in ("crypto_prices", REPLACED)):
        raise FileExistsError(f"{location} already holds restated facts")
    landed = stage(landed_values(raw, wh.coins), fresh_work_dir(spark, "landed-values"))
    keys = ["coin_key", "time_key"]
    replaced = wh.crypto_prices.join(landed, keys).where(_differs()).select(*wh.crypto_prices.columns)
    replaced.write.parquet(table_path(location, REPLACED))

    both = wh.crypto_prices.join(landed, keys, "left")
    current = {m: F.when(F.col("landed").isNull(), F.col(m)).otherwise(F.col(f"landed.{m}")) for m in MEASURES}
    append_table(both.withColumns(current), location, "crypto_prices")
    return Restatement(read_table(spark, location, "crypto_prices"), spark.read.parquet(table_path(location, REPLACED)))
