"""Continuous scan ingestion over the request log read as a stream.

The stream is the batch ingest applied per micro-batch. A record landed
twice is dropped by ``request_id`` with streaming de-duplication state, so
copies in different batches count once; scans are never dropped for
lateness (no watermark). Each batch writes accepted scans to the access log
(partitioned by scan date) and rejected posts to quarantine, in folders
keyed by the batch id, which makes a replayed batch overwrite itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.sources.ingest import INGEST_SCANS_SQL, accepted_log_rows, scan_outcomes
from gatehouse.streaming.sources import batch_folder, run_until_drained, table_stream


def scan_stream(requests: DataFrame) -> DataFrame:
    """Outcomes of a stream of landed requests, one per ``request_id``."""
    posts = requests.filter((F.col("method") == "POST") & (F.col("path") == "/v1/pass_list"))
    return scan_outcomes(posts.dropDuplicates(["request_id"]))


def stream_scans(requests: DataFrame, log_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Run ingestion until the stream is drained; resumable from ``checkpoint``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        (accepted_log_rows(batch, keep_request_id=True).withColumn("scan_date", F.to_date("device_date_time"))
         .write.mode("overwrite").partitionBy("scan_date").parquet(batch_folder(log_path, batch_id)))
        (batch.filter(F.col("code") != 0).select("request_id", "code", "body")
         .write.mode("overwrite").parquet(batch_folder(quarantine_path, batch_id)))
        batch.unpersist()

    run_until_drained(scan_stream(requests), write, checkpoint)


def read_stream_outcomes(spark: SparkSession, log_path: str, quarantine_path: str) -> DataFrame:
    """The drained stream's result in the batch ingest's shape."""
    log = spark.read.parquet(log_path).select(
        "request_id", F.lit(0).alias("code"), "sn", "name", "user_id", "palm_type", "device_date_time", "created_at")
    bad = spark.read.parquet(quarantine_path).select(
        "request_id", "code", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("sn", "string"), ("name", "string"), ("user_id", "string"), ("palm_type", "string"),
            ("device_date_time", "timestamp_ntz"), ("created_at", "timestamp_ntz")]])
    return log.unionByName(bad)


def stream_scans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the landed request log through the scan stream and read the result back."""
    from gatehouse.session import run_folder

    folder = run_folder(spark, "stream_scans")
    stream_scans(table_stream(spark, tables_dir, "api_requests"), f"{folder}/log", f"{folder}/quarantine",
                 f"{folder}/checkpoint")
    return read_stream_outcomes(spark, f"{folder}/log", f"{folder}/quarantine")


# Drained, the stream must equal the batch ingest over the whole log.
STREAM_SCANS_SQL = INGEST_SCANS_SQL
