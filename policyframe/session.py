"""Session settings and the shared storage folder.

Jobs that store tables or keep streaming state write below one *workspace*
folder.  On a cluster that folder must be shared by every executor, so it is
taken from the session's ``spark.checkpoint.dir`` (the folder the cluster
names for reliable checkpoints), never from a machine-local default.
"""

from __future__ import annotations

import posixpath
import tempfile

from pyspark.sql import SparkSession

# Settings worth having on a large cluster; all are runtime SQL settings.
RECOMMENDED_SQL_CONF = {
    # Re-plan at runtime from measured shuffle sizes: small join sides become
    # broadcasts only after their real size is known, and skewed partitions
    # of a join are split into several tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Timestamps in the book carry no zone; keep session arithmetic in UTC.
    "spark.sql.session.timeZone": "UTC",
    # When a union's inputs share a hash partitioning, Spark may plan an
    # aggregation over the union without a shuffle; adaptive execution can then
    # coalesce the inputs to different partition counts, and rows of one key
    # end up in different tasks.  Keep a union's partitioning unknown.
    "spark.sql.unionOutputPartitioning": "false",
}


# Target size of one shuffle partition once adaptive execution has coalesced them.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of Parquet on ``total_cores`` cores.

    Scans read about 256 MB per task.  The initial shuffle partition count
    allows about 128 MB per partition of the input and at least four waves of
    tasks; adaptive execution then coalesces small partitions towards the
    advisory size, so the count is an upper bound, not a fixed cost.
    """
    shuffle_partitions = max(4 * total_cores, -(-input_bytes // (128 * 1024 * 1024)))
    return {
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * ADVISORY_PARTITION_BYTES),
    }


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set ``RECOMMENDED_SQL_CONF`` on a session."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, or None when it names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds a per-application sub-folder; its parent is the shared root.
        return posixpath.dirname(current.rstrip("/"))
    return None


def is_local(spark: SparkSession) -> bool:
    """True when the session runs in local mode (driver and executors on one machine)."""
    return spark.sparkContext.master.startswith("local")


def workspace(spark: SparkSession, name: str = "policyframe") -> str:
    """Folder below the shared checkpoint root where jobs store their tables and state.

    When the session names no checkpoint folder, a local-mode session gets a
    fresh folder of its own; a cluster session must name a shared one.
    """
    root = checkpoint_root(spark)
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "No shared folder: set spark.checkpoint.dir (or call setCheckpointDir) on the session"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="policyframe-"))
        root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}"
