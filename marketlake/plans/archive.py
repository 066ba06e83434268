"""Compact the landing folder: every landed row once, in a few files per poll day.

Collectors land a small file every few minutes, restarts repeat rows, and whole
files land twice. The archive can replace those files: it keeps each distinct row as
the text it was, also where it is invalid, so a later load decides on it anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from marketlake.functions.parsing import parse_poll_time
from marketlake.schemas import LANDED_SCHEMA, SNAPSHOT_CSV_COLUMNS

ARCHIVE_DAY = "archive_date"
ARCHIVE_SCHEMA = StructType([*LANDED_SCHEMA.fields, StructField(ARCHIVE_DAY, DateType())])
MAX_RECORDS_PER_FILE = 5_000_000


def archived_rows(raw: DataFrame) -> DataFrame:
    """Landed rows without repeats, with the UTC day of their poll (NULL if that is no real time).

    Rows repeat when all nine text columns are the same, NULL and empty text being
    different. The first landing gives the file and time; of files that landed
    together, the first by name. Repeats collapse before the shuffle, so a row that
    landed millions of times is no burden.
    """
    first = F.min(F.struct("landed_at", "source_file")).alias("first")
    return (
        raw.groupBy(*SNAPSHOT_CSV_COLUMNS)
        .agg(first)
        .select(*SNAPSHOT_CSV_COLUMNS, "first.source_file", "first.landed_at", F.to_date(parse_poll_time("collected_at")).alias(ARCHIVE_DAY))
    )


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """An archive's rows, which loads take like those of a landing folder."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(location)


def write_archive(spark: SparkSession, raw: DataFrame, location: str) -> DataFrame:
    """Archive landed rows in a new folder, divided by day, and return them read back.

    To add newer files to an archive, write a new one from both: reading an archive
    gives landed rows again.
    """
    rows = archived_rows(raw).hint("rebalance", ARCHIVE_DAY).sortWithinPartitions(ARCHIVE_DAY, "id", "collected_at")
    rows.write.partitionBy(ARCHIVE_DAY).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(location)
    return read_archive(spark, location)
