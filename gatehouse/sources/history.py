"""A clean scan history from the raw access log, kept up as new deliveries land.

Scans are delivered at least once, each time with a new id. Rows that agree in
everything the scanner sent are one scan, whichever load brought them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.session import run_folder
from gatehouse.sources.tables import Tables

SENT = ["sn", "name", "user_id", "palm_type", "device_date_time"]
COLUMNS = ["id", *SENT, "created_at", "deliveries", "known_device", "enrolled", "clock_ok"]


def merge_deliveries(rows: DataFrame) -> DataFrame:
    """One row per scan of ``rows (id, sent fields, created_at, deliveries)``; NULL equals NULL.

    Id and arrival are those of the earliest delivery. Adding up what was
    merged before with new deliveries gives the same as merging all at once.
    """
    first = F.min(F.struct(F.col("created_at").isNull().alias("late"), "created_at", "id"))
    return rows.groupBy(*SENT).agg(first.alias("f"), F.sum("deliveries").alias("deliveries")).select(
        "f.id", *SENT, "f.created_at", "deliveries")


def build_scan_history(logs: DataFrame, devices: DataFrame, users: DataFrame, max_drift_days: int = 30, history: DataFrame | None = None) -> DataFrame:
    """Each scan once, checked against devices and enrolments.

    ``clock_ok`` is false where the scanner's time and the arrival lie more than
    ``max_drift_days`` apart. ``history`` takes an earlier result, quarantined
    scans included, which ``logs`` then adds to.
    """
    rows = logs.select("id", *SENT, "created_at", F.lit(1).cast("bigint").alias("deliveries"))
    if history is not None:
        rows = rows.unionByName(history.select(rows.columns))
    known = devices.select("sn").distinct().withColumn("_known", F.lit(True))
    enrolled = users.filter("sn IS NOT NULL AND user_id IS NOT NULL").select("sn", "user_id").distinct().withColumn("_enrolled", F.lit(True))
    drift = F.abs(F.expr("timestampdiff(MICROSECOND, created_at, device_date_time)"))
    return merge_deliveries(rows).join(known, "sn", "left").join(enrolled, ["sn", "user_id"], "left").select(
        "id", *SENT, "created_at", "deliveries", F.coalesce("_known", F.lit(False)).alias("known_device"),
        F.coalesce("_enrolled", F.lit(False)).alias("enrolled"),
        F.coalesce(drift <= max_drift_days * 86_400 * 1_000_000, F.lit(True)).alias("clock_ok"))


def write_scan_history(history: DataFrame, folder: str) -> None:
    """The history by scan date, and scans with wrong clocks in a quarantine beside it."""
    history.filter("clock_ok").withColumn("scan_date", F.to_date("device_date_time")).write.partitionBy("scan_date").parquet(f"{folder}/history")
    history.filter("NOT clock_ok").write.parquet(f"{folder}/quarantine")


def read_scan_history(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/history").select(COLUMNS).unionByName(spark.read.parquet(f"{folder}/quarantine").select(COLUMNS))


def build_scan_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of the whole access log and return it with the quarantined scans."""
    t = Tables(spark, tables_dir)
    folder = run_folder(spark, "scan_history")
    build_scan_history(t.device_access_logs, t.devices, t.users).write.parquet(f"{folder}/merged")
    write_scan_history(spark.read.parquet(f"{folder}/merged"), folder)
    return read_scan_history(spark, folder)


BUILD_SCAN_HISTORY_SQL = """
WITH r AS (SELECT *, row_number() OVER same AS n, count(*) OVER (PARTITION BY sn, name, user_id, palm_type, device_date_time) AS deliveries
           FROM device_access_logs
           WINDOW same AS (PARTITION BY sn, name, user_id, palm_type, device_date_time ORDER BY created_at NULLS LAST, id))
SELECT id, sn, name, user_id, palm_type, device_date_time, created_at, deliveries,
       EXISTS (SELECT 1 FROM devices d WHERE d.sn = r.sn) AS known_device,
       EXISTS (SELECT 1 FROM users u WHERE u.sn = r.sn AND u.user_id = r.user_id) AS enrolled,
       coalesce(device_date_time BETWEEN created_at - INTERVAL 720 HOUR AND created_at + INTERVAL 720 HOUR, true) AS clock_ok
FROM r WHERE n = 1
"""
