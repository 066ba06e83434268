"""Landed snapshot data: the table of landed rows and the CSV landing folder.

Collectors land each poll as one CSV file with a header. The loads read the
rows as text (``LANDED_SCHEMA``) and parse them themselves, so junk is caught by
validation instead of being silently turned into NULL by type inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.parsing import POLL_TIME_FORMAT
from marketlake.schemas import LANDED_SCHEMA, SNAPSHOT_CSV_COLUMNS, TYPED_SCHEMA
from marketlake.sources.tables import table_path

# CSV dialect of landed files: header line, RFC 4180 quoting (a quote inside a
# quoted field is doubled), values kept exactly as written.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}

PROVIDER_TIME_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def read_landed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of landed rows (``market_snapshots``): CSV text plus file metadata."""
    return spark.read.schema(LANDED_SCHEMA).parquet(table_path(data_dir, "market_snapshots"))


def read_landing_csv(spark: SparkSession, landing_dir: str, typed: bool = False, infer: bool = False, keep_short_lines: bool = False) -> DataFrame:
    """Read every snapshot CSV below a landing folder.

    Columns are checked against the header (``enforceSchema`` off), so a file
    with swapped columns fails the read instead of loading silently. With
    ``typed=False`` the nine columns come back as text, with ``source_file`` and
    ``landed_at`` from the file's path and modification time, ready for
    validation. With ``typed=True`` the columns are parsed into the snapshot
    types (for reading back files this library wrote). ``infer=True`` lets
    Spark infer the column types from the data instead, for a quick look at
    unfamiliar files; it costs an extra pass and may turn junk into NULL.
    A line with missing fields stops the read, unless ``keep_short_lines``
    keeps it with NULLs, for a load that sets invalid rows aside.
    """
    if infer:
        return (
            spark.read.options(**CSV_OPTIONS)
            .option("inferSchema", "true")
            .option("pathGlobFilter", "*.csv")
            .csv(landing_dir)
        )
    text_schema = LANDED_SCHEMA[: len(SNAPSHOT_CSV_COLUMNS)]
    reader = (
        spark.read.options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE" if keep_short_lines else "FAILFAST")
        .option("recursiveFileLookup", "false")
        .option("pathGlobFilter", "*.csv")
    )
    df = reader.schema(text_schema).csv(landing_dir)
    if typed:
        from marketlake.functions.parsing import parse_amount, parse_poll_time, parse_provider_time

        return df.select(
            "id",
            "symbol",
            "name",
            *[parse_amount(c).alias(c) for c in ("current_price", "market_cap", "total_volume", "price_change_percentage_24h")],
            parse_provider_time("last_updated").alias("last_updated"),
            parse_poll_time("collected_at").alias("collected_at"),
        )
    return df.select(
        *SNAPSHOT_CSV_COLUMNS,
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def snapshot_text_columns(typed: DataFrame) -> list:
    """Typed snapshot columns rendered back as the CSV text a collector writes."""
    def amount_text(c: str):
        # Plain notation without trailing zeros: 0.000012300000000000 -> 0.0000123.
        plain = F.col(c).cast("string")
        trimmed = F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1")
        return F.regexp_replace(trimmed, r"\.$", "").alias(c)

    return [
        F.col("id"),
        F.col("symbol"),
        F.col("name"),
        *[amount_text(c) for c in ("current_price", "market_cap", "total_volume", "price_change_percentage_24h")],
        F.date_format("last_updated", PROVIDER_TIME_TEXT).alias("last_updated"),
        F.date_format("collected_at", POLL_TIME_FORMAT).alias("collected_at"),
    ]


__all__ = [
    "CSV_OPTIONS",
    "TYPED_SCHEMA",
    "read_landed_table",
    "read_landing_csv",
    "snapshot_text_columns",
]
