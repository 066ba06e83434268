"""Schemas of batches that get further columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def schema_with(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` with further columns, given as DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])
