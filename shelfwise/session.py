"""Session settings the jobs are tuned for, and the shared work folder.

The jobs only rely on stock Spark features.  The settings below make the
runtime re-planning (AQE) explicit, because several jobs depend on it:
skewed join partitions are split at runtime, small shuffle partitions are
coalesced, and a join side whose *measured* size is below the broadcast
threshold is broadcast.  None of the jobs hard-code a broadcast hint on a
table that grows with the data.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings applied by ``tune`` when they are not already set by the cluster.
# The sales tables take only about 4 bytes a row in Parquet and 16 in a shuffle,
# so a task gets few megabytes: it holds some 2 million rows however large the
# table is, and groups them in memory.  Shuffles are merged to that size but never
# split, so they begin with many more partitions than small tables need.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    "spark.sql.files.maxPartitionBytes": "8MB",
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply ``RECOMMENDED_CONF`` for every key the session leaves unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, snapshots, streaming progress and written tables live
    under it, so that they survive the loss of any executor.  The setting
    is read from the session; it is an error to run a job that needs it
    without one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write state"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh sub-folder of the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Set ``spark.checkpoint.dir`` to ``fallback`` only when it is unset.

    Meant for tests and local runs; on a cluster the setting comes from the
    cluster configuration and is left alone.
    """
    if not spark.conf.get("spark.checkpoint.dir", None):
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
