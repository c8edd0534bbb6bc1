"""Session settings the library relies on, and where it puts materialized data."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

#: Settings that suit the workloads in this library on any cluster size: adaptive
#: execution coalesces small shuffle partitions and splits skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

#: Upper bound, in bytes, for a dimension side that may be broadcast. Read from the
#: session under this key so operators can tune it per cluster.
BROADCAST_MAX_BYTES_KEY = "starloom.join.broadcastMaxBytes"
DEFAULT_BROADCAST_MAX_BYTES = 64 * 1024 * 1024

#: Folder for tables the jobs write. Falls back to spark.sql.warehouse.dir.
WAREHOUSE_DIR_KEY = "starloom.warehouse.dir"


def configure(spark: SparkSession, **overrides: str) -> SparkSession:
    """Apply RECOMMENDED_CONF (and overrides) to a running session."""
    for key, value in {**RECOMMENDED_CONF, **overrides}.items():
        spark.conf.set(key, value)
    return spark


def broadcast_max_bytes(spark: SparkSession) -> int:
    value = spark.conf.get(BROADCAST_MAX_BYTES_KEY, None)
    return int(value) if value is not None else DEFAULT_BROADCAST_MAX_BYTES


def checkpoint_dir(spark: SparkSession) -> str:
    """Reliable checkpoint folder named by the cluster in spark.checkpoint.dir.

    When the session names none (a laptop or a test), a folder under the warehouse is
    used, so materialized data always lands in the storage the session already writes to.
    On a cluster whose warehouse is a local path that is an error: executors would each
    write to a disk of their own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not named:
        named = os.path.join(warehouse_dir(spark), "_checkpoints")
        if not sc.master.startswith("local") and "://" not in named:
            raise ValueError(f"{named} is local to one machine: set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def warehouse_dir(spark: SparkSession) -> str:
    path = spark.conf.get(WAREHOUSE_DIR_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder, unique to this call."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
