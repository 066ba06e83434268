"""Where tables live inside a data folder."""

from __future__ import annotations


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a data folder: ``<data_dir>/<name>.parquet`` (file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stage(df, folder: str):
    """Write ``df`` as a Parquet table to ``folder`` and return it read back.

    Cuts the lineage: later steps read the written rows instead of
    re-evaluating a plan over tables that may have grown in the meantime.
    ``folder`` should lie below the cluster's shared checkpoint folder.
    """
    df.write.mode("errorifexists").option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _filesystem(spark, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark, folder: str) -> bool:
    """Whether a file or folder exists (on any file system Spark can reach)."""
    try:
        path, fs = _filesystem(spark, folder)
    except Exception:
        try:
            spark.read.parquet(folder).schema
            return True
        except Exception:
            return False
    return bool(fs.exists(path))


def remove_staged(spark, folder: str) -> None:
    """Delete a staging folder this run created (below the checkpoint root).

    Best effort: a folder left behind is only wasted space.
    """
    try:
        path, fs = _filesystem(spark, folder)
    except Exception:
        return
    if fs.exists(path):
        fs.delete(path, True)
