"""The devices table kept current from the heartbeat stream.

``stream_apply_heartbeats`` upserts each micro-batch into a versioned devices
table: batch ``n`` reads the newest committed version before ``n``, applies
its heartbeats and writes version ``n``. The table carries, per serial, the
highest ``request_id`` applied so far, so a heartbeat that arrives in a later
batch with a lower id changes nothing, a landed copy counts once, and a
serial registered in one batch is updated in later ones. A replayed batch
rewrites its own version, so restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.presence import (
    APPLY_HEARTBEATS_SQL, DEVICE_COLUMNS, heartbeat_events, latest_per_serial, upsert_devices,
)
from gatehouse.streaming.sources import run_until_drained, table_stream

LAST_APPLIED = "last_request_id"


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the committed versions (folders ``v=<id>`` with ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def version_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/v={batch_id}"


def _heartbeat_posts(requests: DataFrame) -> DataFrame:
    return requests.filter((F.col("method") == "POST") & (F.col("path") == "/v1/connect"))


def apply_event_batch(current: DataFrame, events: DataFrame) -> DataFrame:
    """One micro-batch upsert guarded by the last applied ``request_id`` per serial."""
    latest = latest_per_serial(events)
    seen = current.select("sn", F.col(LAST_APPLIED).alias("_seen"))
    fresh = latest.join(seen, "sn", "left").filter(F.col("_seen").isNull() | (F.col("request_id") > F.col("_seen")))
    fresh = fresh.drop("_seen")
    updated = upsert_devices(current.select(*DEVICE_COLUMNS), fresh).select(*DEVICE_COLUMNS)
    applied = seen.join(fresh.select("sn", "request_id"), "sn", "full_outer").select(
        "sn", F.greatest("_seen", "request_id").alias(LAST_APPLIED))
    return updated.join(applied, "sn", "left")


def stream_apply_heartbeats(devices: DataFrame, requests: DataFrame, table_path: str, checkpoint: str) -> None:
    spark = devices.sparkSession
    if not committed_versions(spark, table_path):
        devices.select(*DEVICE_COLUMNS).withColumn(LAST_APPLIED, F.lit(None).cast("bigint")).write.mode(
            "overwrite").parquet(version_path(table_path, -1))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        before = [v for v in committed_versions(spark, table_path) if v < batch_id]
        current = spark.read.parquet(version_path(table_path, max(before)))
        apply_event_batch(current, heartbeat_events(batch)).write.mode("overwrite").parquet(version_path(table_path, batch_id))

    run_until_drained(_heartbeat_posts(requests), upsert, checkpoint)


def current_devices(spark: SparkSession, table_path: str) -> DataFrame:
    newest = max(committed_versions(spark, table_path))
    return spark.read.parquet(version_path(table_path, newest)).select(*DEVICE_COLUMNS)


# ---------------------------------------------------------------- jobs

def stream_apply_heartbeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gatehouse.session import run_folder
    from gatehouse.sources.tables import Tables

    folder = run_folder(spark, "stream_heartbeats")
    stream_apply_heartbeats(Tables(spark, tables_dir).devices, table_stream(spark, tables_dir, "api_requests"),
                            f"{folder}/devices", f"{folder}/checkpoint")
    return current_devices(spark, f"{folder}/devices")


# Drained, the heartbeat stream must equal the batch heartbeat fold.
STREAM_APPLY_HEARTBEATS_SQL = APPLY_HEARTBEATS_SQL
