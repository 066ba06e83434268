"""The star-schema warehouse: ``coins``, ``time_intervals`` and ``crypto_prices``.

Tables are Parquet folders named ``<table>.parquet`` below one location; the
fact table is partitioned by ``snapshot_date`` so loads and date-bounded
queries prune whole days. Layout invariant: a fact's ``snapshot_date`` is the
UTC date of its poll time, the same minute as its ``time_key``. Every row this
library appends is written that way, and the load relies on it when it prunes
the stored facts it compares against to the days of the landed rows. Queries take a :class:`Warehouse` of three DataFrames,
so they run alike on Parquet, on an external database read over JDBC, or on
in-memory frames built by a test.

Writes are insert-only appends. They are safe for one writer at a time; a
concurrent reader may see part of an append (there is no transaction).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.schemas import WAREHOUSE_SCHEMAS
from marketlake.sources.tables import table_path

TABLES = ("coins", "time_intervals", "crypto_prices")
FACT_PARTITION = "snapshot_date"
MAX_RECORDS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class Warehouse:
    coins: DataFrame
    time_intervals: DataFrame
    crypto_prices: DataFrame

    def register(self, prefix: str = "") -> None:
        """Register the three tables as temporary views for SQL."""
        self.coins.createOrReplaceTempView(f"{prefix}coins")
        self.time_intervals.createOrReplaceTempView(f"{prefix}time_intervals")
        self.crypto_prices.createOrReplaceTempView(f"{prefix}crypto_prices")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One warehouse table from Parquet, with its declared schema."""
    return spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(table_path(location, name))


def read_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """The three warehouse tables stored below ``location``."""
    return Warehouse(*(read_table(spark, location, name) for name in TABLES))


def create_warehouse(spark: SparkSession, location: str) -> None:
    """Create empty warehouse tables below ``location`` where they do not exist yet."""
    for name in TABLES:
        writer = spark.createDataFrame([], WAREHOUSE_SCHEMAS[name]).write.mode("ignore")
        if name == "crypto_prices":
            writer = writer.partitionBy(FACT_PARTITION)
        writer.parquet(table_path(location, name))


def append_table(df: DataFrame, location: str, name: str) -> None:
    """Append rows to a warehouse table.

    Fact rows are rebalanced by ``snapshot_date`` (AQE splits a heavy day and
    merges light ones) and sorted by ``coin_key, time_key`` inside each file, so
    Parquet statistics let a one-coin history read skip most row groups.
    """
    columns = [f.name for f in WAREHOUSE_SCHEMAS[name].fields]
    df = df.select(*columns)
    if name == "crypto_prices":
        df = df.hint("rebalance", FACT_PARTITION).sortWithinPartitions(FACT_PARTITION, "coin_key", "time_key")
        (
            df.write.mode("append")
            .options(maxRecordsPerFile=MAX_RECORDS_PER_FILE, compression="zstd")
            .partitionBy(FACT_PARTITION)
            .parquet(table_path(location, name))
        )
    else:
        df.hint("rebalance").write.mode("append").options(maxRecordsPerFile=MAX_RECORDS_PER_FILE, compression="zstd").parquet(
            table_path(location, name)
        )


def copy_warehouse(source: Warehouse, location: str) -> None:
    """Write a warehouse's three tables to a new location in this library's layout."""
    for name in TABLES:
        df = getattr(source, name)
        if name == "crypto_prices":
            df = df.withColumn(FACT_PARTITION, F.coalesce(F.col(FACT_PARTITION), F.to_date("collected_at")))
        append_table(df, location, name)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a warehouse table from an external relational database.

    Give ``partition_column`` with its bounds to read in parallel, one range per
    task; without it the whole table comes through a single connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def read_jdbc_warehouse(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> Warehouse:
    """The three warehouse tables from an external database, each cast to the warehouse schema."""
    tables = []
    for name in TABLES:
        df = read_jdbc_table(spark, url, name, properties)
        schema = WAREHOUSE_SCHEMAS[name]
        if name == "crypto_prices" and FACT_PARTITION not in df.columns:
            df = df.withColumn(FACT_PARTITION, F.to_date("collected_at"))
        tables.append(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]))
    return Warehouse(*tables)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Append rows to a table of an external database (insert-only)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()
