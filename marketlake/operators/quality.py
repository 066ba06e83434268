"""Integrity checks a relational database would enforce on insert.

Parquet enforces none of them, so they run as queries that return the
offending rows: required values, unique keys and foreign keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["table_name", "check_name", "columns", "key_value", "rows"]


def check_not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per required column holding NULLs, with how many rows do (one pass over the table)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("columns"), F.col(c).alias("rows")) for c in columns])
        ).alias("v")
    )
    return stacked.select(
        F.lit(table).alias("table_name"),
        F.lit("not_null").alias("check_name"),
        F.col("v.columns").alias("columns"),
        F.lit(None).cast("string").alias("key_value"),
        F.col("v.rows").cast("long").alias("rows"),
    ).where(F.col("rows") > 0)


def _key_text(keys: list[str]):
    return F.concat_ws(",", *[F.col(k).cast("string") for k in keys])


def check_unique(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """One row per key value held by more than one row (NULL keys are not compared, as in SQL)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    present = df.where(cond)
    repeated = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    return repeated.select(
        F.lit(table).alias("table_name"),
        F.lit("unique").alias("check_name"),
        F.lit(",".join(keys)).alias("columns"),
        _key_text(keys).alias("key_value"),
        F.col("rows").cast("long"),
    )


def check_foreign_key(df: DataFrame, table: str, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row per referenced value missing from the parent table, with how many rows carry it."""
    missing = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(parent.select(F.col(parent_key).alias(key)), key, "left_anti")
    )
    return missing.select(
        F.lit(table).alias("table_name"),
        F.lit("foreign_key").alias("check_name"),
        F.lit(key).alias("columns"),
        F.col(key).cast("string").alias("key_value"),
        F.col("rows").cast("long"),
    )
