"""Session-level helpers: table loading and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Session settings the jobs are designed for: adaptive execution re-plans joins and partition counts from runtime
# sizes, splits skewed join partitions, and only broadcasts a side measured under the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended settings on a session (runtime SQL settings only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write staging tables, stream checkpoints and default outputs below it, because it is reachable by every
    executor and survives the loss of any one of them. It must be configured on a cluster session; a local session
    without one gets a private folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a private folder serves the same purpose.
        root = tempfile.mkdtemp(prefix="funnelkit-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job outputs and state")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(table: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """The table, checkpointed and counted; with a hint to broadcast it if it has at most ``rows`` rows (of a few bytes)."""
    checkpoint_root(table.sparkSession)
    kept = table.checkpoint()
    return F.broadcast(kept) if kept.count() <= rows else kept
