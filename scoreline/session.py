"""Session settings the jobs are tuned for, and shared-storage locations.

Nothing in the library requires these settings for correctness; they are the
recommended configuration for large runs (adaptive execution, skew splitting,
UTC session time). Jobs read locations such as the checkpoint folder from the
session instead of inventing machine-local paths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Parquet nested-field pruning keeps wide report structs from being read in full.
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
    # Input splits and post-shuffle partitions of about 256 MB keep tasks short
    # and within executor memory; adaptive execution merges smaller ones.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}


PARTITION_BYTES = 256 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 100_000


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """Shuffle partitions so that each holds about ``partition_bytes`` of the input.

    Adaptive execution merges partitions that turn out smaller, so sizing for
    the full input keeps every reducer within memory without many tiny tasks.
    The count is capped: beyond it the number of shuffle blocks (map tasks
    times partitions) costs more than the larger, spillable partitions do.
    """
    return min(MAX_SHUFFLE_PARTITIONS, max(1, -(-int(input_bytes) // partition_bytes)))


def apply_recommended_conf(spark: SparkSession, input_bytes: int | None = None) -> SparkSession:
    """Set the recommended runtime options on an existing session.

    With ``input_bytes`` (the size of the tables a run reads), the initial
    number of shuffle partitions is sized from it as well.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if input_bytes is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none, a folder under ``output_root`` (shared
    storage on a cluster) is registered instead; a machine-local temporary
    folder is never used.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        if not sc.master.startswith("local") and not spark.conf.get("spark.scoreline.output.dir", None):
            raise ValueError("set spark.checkpoint.dir, or spark.scoreline.output.dir, to a folder that all executors share")
        directory = output_root(spark) + "/checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(directory)
        directory = sc.getCheckpointDir() or directory
    return directory.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Default root for job outputs when the caller gives none.

    ``spark.scoreline.output.dir`` if set, else a folder under the session's
    warehouse directory, which on a cluster is shared storage.
    """
    configured = spark.conf.get("spark.scoreline.output.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/scoreline"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run's intermediate table."""
    return f"{checkpoint_dir(spark)}/scoreline-{purpose}-{uuid.uuid4().hex}"
