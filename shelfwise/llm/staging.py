"""Cutting long jobs into written steps that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import new_run_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    The folder is new for every call.  Later steps read the files, so a lost
    executor costs only the tasks it was running.  The shuffle files of the
    step are removed as soon as it is written, not when the driver next
    collects garbage.
    """
    path, conf = new_run_dir(df.sparkSession, label), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``root/name.parquet``, one file or a folder of files."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
