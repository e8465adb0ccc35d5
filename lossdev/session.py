"""Session helpers: a local session for tests and the shared folders a job writes to."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every session of this library relies on: UTC dates and adaptive
# execution, which re-plans joins from runtime sizes and splits skewed
# partitions (one account or claim may hold a large share of the rows), even
# where an aggregate by the same key follows and then needs a small shuffle.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.ansi.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "lossdev",
                  warehouse: str | None = None) -> SparkSession:
    """A local session for tests and single-machine runs (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if warehouse is not None:
        builder = builder.config("spark.sql.warehouse.dir", warehouse)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    """The shared folder tables are written to: the session's warehouse setting."""
    return spark.conf.get("spark.sql.warehouse.dir")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder.

    The cluster names its shared folder in ``spark.checkpoint.dir``; that is
    used when set. A local session without it uses a folder under its
    warehouse; on a cluster that folder may exist on one machine only, so the
    setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = os.path.join(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()
