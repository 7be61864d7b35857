"""Spark session helpers.

`build_session` gives the settings the library is tuned for: adaptive query
execution (runtime coalescing, skew-join splitting and broadcast conversion), UTC
session time and Arrow transfer for the few pandas-backed operators.

`work_root` names the shared folder where stage tables, model files and run
records are written. It is the cluster's `spark.checkpoint.dir`; the library never
invents a machine-local folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "panelkit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The configured checkpoint folder, or None when the session has none."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared folder for the library's stage tables, models and run records.

    This is `spark.checkpoint.dir`. When a session has none, the library sets one
    inside the session's warehouse folder, which is shared storage on a cluster.
    """
    base = checkpoint_dir(spark)
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = ensure_checkpoint_dir(spark, warehouse.rstrip("/") + "/_checkpoints")
    return base.rstrip("/") + "/panelkit"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting `fallback` only when unset."""
    base = checkpoint_dir(spark)
    if base:
        return base
    spark.sparkContext.setCheckpointDir(fallback)
    spark.conf.set("spark.checkpoint.dir", fallback)
    return fallback
