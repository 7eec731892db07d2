"""Spark session settings the jobs rely on."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC clock, adaptive execution (coalescing and
# skew-join splitting), Arrow for pandas exchange, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "emberwatch",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``, or else the warehouse folder.

    Jobs that cut lineage or keep streaming state write below this folder, so
    that the work survives the loss of an executor. The setting must point at
    storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint_path(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), *parts)


def materialize(df):
    """Compute ``df`` once for jobs that run several actions over it.

    With a shared ``spark.checkpoint.dir`` the rows are checkpointed there,
    which also cuts the lineage, so a lost executor never recomputes the
    upstream joins. Without one the rows are persisted to memory and disk;
    lost blocks are then recomputed from lineage.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def state_root(spark: SparkSession, name: str) -> str:
    """A fresh folder on shared storage for a job's tables, files and stream checkpoints.

    It lies below ``spark.checkpoint.dir``, or below the warehouse folder
    where that is not set; executors must reach either.
    """
    return "/".join([checkpoint_root(spark), name, uuid.uuid4().hex])


def store_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Where jobs keep tables and models made from the tables in ``data_dir``.

    The place is the same in every session with the same storage, and another
    one for another data folder.
    """
    folder = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return "/".join([checkpoint_root(spark), "store", folder, *parts])
