"""The daily attendance run: drain the scans received so far, then alert.

The access log arrives as a stream. Once a day the stream is drained
(``availableNow``) into the log table, the active work start time is read
from the schedule, and the missed punch-in outbox for that day replaces its
own partition. Scans arriving after the run retract nothing; running the
same day again over the same input gives the same rows.

``stream_missed_punch_ins`` keeps every day's list instead. Each batch of scans adds
the badges that punched in before their day's cut-off and how far the log has
come; who is missing is read from these at any time, without the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.times import day_plus_time
from gatehouse.operators.attendance import (
    OUTBOX_COLUMNS, absent_days, active_settings, daily_attendance_alerts, read_outbox_day, write_outbox,
)
from gatehouse.sources.tables import SCHEMAS, Tables
from gatehouse.streaming.sources import batch_folder, run_until_drained, table_stream

ALERT_DAY = "2026-10-15"


def drain_logs(logs_stream: DataFrame, log_path: str, checkpoint: str) -> None:
    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(log_path, batch_id))

    run_until_drained(logs_stream, land, checkpoint)


def run_daily_alerts(spark: SparkSession, settings: DataFrame, users: DataFrame, logs_stream: DataFrame, day,
                     log_path: str, outbox_path: str, checkpoint: str) -> DataFrame:
    """Drain, check, replace the day's outbox; return that day's rows.

    Without an active schedule nothing is written.
    """
    drain_logs(logs_stream, log_path, checkpoint)
    fields = [f.name for f in SCHEMAS["device_access_logs"].fields]
    logs = spark.read.schema(SCHEMAS["device_access_logs"]).parquet(log_path).select(*fields)
    alerts = daily_attendance_alerts(settings, users, logs, day)
    if active_settings(settings).isEmpty():
        return alerts.select(*OUTBOX_COLUMNS)
    write_outbox(alerts, outbox_path, day)
    return read_outbox_day(spark, outbox_path, day).select(*OUTBOX_COLUMNS)


def stream_missed_punch_ins(settings: DataFrame, logs_stream: DataFrame, path: str, checkpoint: str) -> None:
    """Note who punched in, and from when to when scans arrived, until the stream is drained.

    A scan counts when it was made from its day's midnight to the work start
    time and arrived by then, too; an unknown arrival counts as in time. Each
    batch writes its own folders, which it replaces when it is run again.
    """
    start = active_settings(settings).select("work_start_time").first()
    starts_at = F.lit(start[0] if start else None).cast("string")

    def note(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date("device_date_time")
        cut_off = day_plus_time(day, starts_at)
        in_time = (F.col("device_date_time") <= cut_off) & (F.col("created_at").isNull() | (F.col("created_at") <= cut_off))
        batch.filter(in_time & F.col("user_id").isNotNull()).select("user_id", day.alias("day")).distinct().write.mode(
            "overwrite").parquet(batch_folder(f"{path}/present", batch_id))
        batch.agg(F.min("created_at").alias("first"), F.max("created_at").alias("last")).write.mode("overwrite").parquet(
            batch_folder(f"{path}/clock", batch_id))

    run_until_drained(logs_stream, note, checkpoint)


def missed_so_far(settings: DataFrame, users: DataFrame, path: str) -> DataFrame:
    """``(day, id, name, email, closed)`` for every day since the first arrival; readable while the stream runs.

    A day is closed, and its list final, once a scan arrived after its cut-off.
    """
    spark = users.sparkSession
    clock = spark.read.schema("first timestamp_ntz, last timestamp_ntz, batch bigint").parquet(f"{path}/clock")
    first, last = (clock.select(f).scalar() for f in (F.min("first"), F.max("last")))
    present = spark.read.schema("user_id string, day date, batch bigint").parquet(f"{path}/present").select("user_id", "day").distinct()
    start = active_settings(settings).select("work_start_time").scalar()
    missed = absent_days(users, present, F.sequence(F.to_date(first), F.to_date(last))).filter(start.isNotNull())
    return missed.withColumn("closed", last > day_plus_time(F.col("day"), start))


def stream_missed_punch_ins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the access log and list every day's missed punch-ins."""
    from gatehouse.session import run_folder

    t = Tables(spark, tables_dir)
    folder = run_folder(spark, "missed_punch_ins")
    stream_missed_punch_ins(t.attendance_settings, table_stream(spark, tables_dir, "device_access_logs"), f"{folder}/days", f"{folder}/checkpoint")
    return missed_so_far(t.attendance_settings, t.users, f"{folder}/days")


def daily_attendance_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gatehouse.session import run_folder

    t = Tables(spark, tables_dir)
    folder = run_folder(spark, "daily_alerts")
    return run_daily_alerts(spark, t.attendance_settings, t.users, table_stream(spark, tables_dir, "device_access_logs"),
                            ALERT_DAY, f"{folder}/log", f"{folder}/outbox", f"{folder}/checkpoint")


DAILY_ATTENDANCE_ALERTS_SQL = """
WITH s AS (SELECT work_start_time FROM attendance_settings WHERE is_active ORDER BY id LIMIT 1),
m AS (
  SELECT u.id, u.name, u.email FROM users u, s
  WHERE u.email IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM device_access_logs l
    WHERE l.user_id = u.user_id
      AND l.device_date_time BETWEEN TIMESTAMP '2026-10-15 00:00:00'
                                 AND CAST('2026-10-15 ' || s.work_start_time AS TIMESTAMP))),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY name NULLS LAST, id) AS INTEGER) AS position FROM m)
SELECT DATE '2026-10-15' AS day, position, id AS user_id, email AS recipient, 'Missed Punch-In Alert' AS subject,
       '<p>Hi ' || coalesce(name, '') || ',</p><p>You missed today’s punch-in.</p><small>Attendance System</small>' AS body,
       position || '. ' || coalesce(name, 'null') || ' (' || coalesce(email, 'null') || ')' AS digest_line
FROM r
"""

STREAM_MISSED_PUNCH_INS_SQL = """
WITH s AS (SELECT CAST(work_start_time AS INTERVAL) AS opens FROM attendance_settings WHERE is_active ORDER BY id LIMIT 1),
c AS (SELECT min(created_at) AS first, max(created_at) AS last FROM device_access_logs),
days AS (SELECT CAST(d AS DATE) AS day, d + opens AS cut_off, last > d + opens AS closed
         FROM (SELECT unnest(generate_series(date_trunc('day', first), date_trunc('day', last), INTERVAL 1 DAY)) AS d, last FROM c), s),
p AS (SELECT DISTINCT l.user_id, days.day FROM device_access_logs l JOIN days ON CAST(l.device_date_time AS DATE) = days.day
      WHERE l.device_date_time <= cut_off AND (l.created_at IS NULL OR l.created_at <= cut_off))
SELECT days.day, u.id, u.name, u.email, closed FROM days CROSS JOIN users u
WHERE u.email IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = u.user_id AND p.day = days.day)
"""
