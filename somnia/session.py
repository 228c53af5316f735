"""Session settings that suit the study's jobs, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def create_session(app_name: str = "somnia", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or get) a session with adaptive execution on and the UI off."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    This is ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir);
    when neither is set, the streaming checkpoint location, and failing that
    a ``_checkpoints`` folder in the SQL warehouse, which a cluster keeps on
    shared storage.  Jobs write intermediate tables and streaming state only
    below this folder, never to machine-local temporary space: on a cluster
    without any of these settings, a warehouse on a local disk is an error.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    )
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"executors may not share {warehouse}: set spark.checkpoint.dir to a folder on shared storage")
    return f"{warehouse}/_checkpoints"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's intermediate table."""
    return f"{checkpoint_root(spark)}/somnia-{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the configured shared checkpoint folder the SparkContext's checkpoint dir."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return root


def materialize(df, spark: SparkSession | None = None):
    """Checkpoint a DataFrame into the shared checkpoint folder, cutting its lineage.

    Used before a table is read many times (for example by each fit of a
    cross-validation); a lost executor then re-reads the checkpoint instead
    of recomputing the whole plan.
    """
    ensure_checkpoint_dir(spark or df.sparkSession)
    return df.checkpoint(eager=True)
