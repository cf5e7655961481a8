"""Session helpers: sensible defaults for the jobs and the shared working folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Adaptive execution coalesces the many small shuffle partitions
# of the aggregates and splits skewed join partitions (one district holds a tenth of all rows).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Streaming aggregation state lives in RocksDB (off the JVM heap, spilled to local disk,
    # snapshotted to the checkpoint) rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "crashlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts live below it, so every executor
    sees them.  When the session names no checkpoint folder, a folder inside the
    session's warehouse (``spark.sql.warehouse.dir``, also cluster-wide storage) is used
    and registered as the checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_crashlake_shared")
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder name below the shared folder (not created here)."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")
