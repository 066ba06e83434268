"""Continuous turning of saved API replies into landed snapshot files.

Replies stream in as they are saved (the collector loop saves one every five
minutes). Each micro-batch is flattened, cut to the 50 largest assets per poll
and written as one CSV per poll minute; a later poll in the same minute
replaces the file, as the collector's own write would. Unparseable replies are
set aside. Replies are expected in fetch order, as a collector produces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.plans.payload_jobs import landing_snapshots, write_landing_files
from marketlake.schemas import PAYLOAD_SCHEMA
from marketlake.session import configure, fresh_work_dir
from marketlake.sources.tables import remove_staged, stage
from marketlake.sources.payloads import unparseable_replies
from marketlake.streaming.warehouse_stream import own_quarantine


def payload_table_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream new Parquet files of an append-only table of saved replies (oldest files first)."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def land_batch(spark: SparkSession, batch: DataFrame, batch_id: int, landing_dir: str, quarantine_dir: str) -> None:
    """Write one micro-batch of replies as landed files (the stream's ``foreachBatch`` body).

    Rewriting a minute's file is idempotent, so replaying a batch after a
    failure lands the same files again. Broken replies are set aside by batch, so a
    replay replaces them too.
    """
    spark = configure(batch.sparkSession)
    work = fresh_work_dir(spark, "payload-batch")
    batch = stage(batch, work)
    broken = unparseable_replies(batch)
    if broken.limit(1).count():
        writer = broken.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id").parquet(quarantine_dir)
    write_landing_files(landing_snapshots(batch), landing_dir)
    remove_staged(spark, work)


def start_landing_stream(
    payloads: DataFrame,
    landing_dir: str,
    checkpoint_dir: str,
    quarantine_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start writing landed files from a stream of saved replies (default trigger: every five minutes)."""
    spark = configure(payloads.sparkSession)
    quarantine_dir = own_quarantine(quarantine_dir, checkpoint_dir)

    def body(batch: DataFrame, batch_id: int) -> None:
        land_batch(spark, batch, batch_id, landing_dir, quarantine_dir)

    writer = payloads.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"processingTime": "5 minutes"})).start()
