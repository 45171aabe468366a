"""Per-day scan counts maintained from the access log as a stream.

No day is ever closed, so a scan that arrives days late still counts for its
device-time day: the aggregation keeps one state row per day (a few hundred
rows a year) without a watermark, and each micro-batch replaces the count
table with the complete, updated counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.streaming.sources import run_until_drained, table_stream


def daily_counts(logs: DataFrame) -> DataFrame:
    return logs.groupBy(F.to_date("device_date_time").alias("day")).agg(F.count(F.lit(1)).alias("today_granted"))


def stream_dashboard_counts(logs: DataFrame, table_path: str, checkpoint: str) -> None:
    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    run_until_drained(daily_counts(logs), replace, checkpoint, output_mode="complete")


def stream_dashboard_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gatehouse.session import run_folder

    folder = run_folder(spark, "stream_counts")
    stream_dashboard_counts(table_stream(spark, tables_dir, "device_access_logs"), f"{folder}/counts",
                            f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/counts").select("day", "today_granted")


STREAM_DASHBOARD_COUNTS_SQL = """
SELECT CAST(device_date_time AS DATE) AS day, count(*) AS today_granted FROM device_access_logs GROUP BY 1
"""
