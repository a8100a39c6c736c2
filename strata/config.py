"""Session settings and run parameters shared by every job."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import SparkSession

# Load time used when a run does not pass its own; fixed so that reruns and
# comparisons see one clock.
DEFAULT_AS_OF = datetime(2025, 1, 1, 12, 0, 0)

# Settings the jobs are written for: ANSI arithmetic (overflow and bad casts
# raise instead of wrapping), UTC wall clock, and adaptive execution so that
# join strategy, partition counts and skewed partitions are decided from
# runtime statistics rather than guesses.  A task's share of a shuffle is 64 MiB, so
# that what it sorts or aggregates fits its memory, and lookups against tables of small
# partitions hash those instead of sorting the facts.  A task that writes to a few partition
# folders keeps a file open in each instead of sorting all its rows by folder.  Tables are
# stored with zstd, which moves a quarter less data than snappy.  A task reads 32 MiB of a
# table, which bounds what it gathers when it combines rows before a shuffle.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Target bytes per shuffle partition before adaptive coalescing.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, minimum: int = 8) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for ``input_bytes`` of input.

    Adaptive execution coalesces small partitions at run time but never splits
    a large one except for skewed joins, so the starting count must be large
    enough for the biggest shuffle: about one partition per 256 MiB (100 TB of
    sales gives some 400,000).
    """
    return max(minimum, -(-input_bytes // SHUFFLE_PARTITION_BYTES))


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings above, except those that the cluster or application set itself."""
    given = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if not given.contains(key):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Lineage cuts and scratch tables go there because every executor can read it.
    The setting must be present; no machine-local fallback is invented.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable by registering the shared folder."""
    checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
