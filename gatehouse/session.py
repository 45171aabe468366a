"""Spark session set-up and the shared folder that jobs write through.

Jobs cut lineage and keep streaming state under the folder the cluster names
in ``spark.checkpoint.dir``. That setting is read from the session; a caller
that runs locally (tests, a laptop) passes its own folder to
:func:`build_session`, which only applies it when the setting is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "gatehouse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """Return a session configured for these jobs.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits skewed partitions: one scanner carries a tenth of all
    scans, so a shuffle on ``sn`` is skewed by design.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        # Only takes effect when this call starts the JVM (local runs).
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.conf.set(CHECKPOINT_KEY, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder for checkpoints and intermediate tables."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; jobs need a shared folder to write through")
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/gatehouse/{name}/{uuid.uuid4().hex}"
