"""Attendance: missed punch-ins, their alert outbox, holidays and schedules.

A users row with an email "missed" a day when no scan carries its badge
between that day's midnight and the work start time, both inclusive. The
check is an anti-join against the distinct badges scanned in that window:
the scan side is cut to one row per badge before it is shuffled, and the
day's bounds reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.times import date_literal, day_plus_time, ts_literal
from gatehouse.plans.paging import rank_all
from gatehouse.sources.tables import Tables

SUBJECT = "Missed Punch-In Alert"
OUTBOX_COLUMNS = ["day", "position", "user_id", "recipient", "subject", "body", "digest_line"]


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _missed(users: DataFrame, logs: DataFrame, day: dt.date, upper: Column) -> DataFrame:
    lo = ts_literal(day)
    hi = ts_literal(day + dt.timedelta(days=1))
    badges = (
        logs.select("user_id", "device_date_time")
        .filter((F.col("device_date_time") >= lo) & (F.col("device_date_time") < hi) & (F.col("device_date_time") <= upper))
        .select("user_id").dropDuplicates(["user_id"])
    )
    return absent_days(users, badges.withColumn("day", date_literal(day)), F.array(date_literal(day))).drop("day")


def absent_days(users: DataFrame, present: DataFrame, days: Column) -> DataFrame:
    """``(day, id, name, email)`` of rows with an email for each of ``days`` without their badge in ``present (user_id, day)``.

    Badges meet their users once, with the days they were seen on; only then
    are the other days written out. A NULL badge equals no scanned badge, so
    its rows are always listed and never shuffled.
    """
    seen = present.filter("user_id IS NOT NULL").groupBy("user_id").agg(F.collect_set("day").alias("_seen"))
    with_email = users.select("id", "name", "email", "user_id").filter("email IS NOT NULL")
    badged = with_email.filter("user_id IS NOT NULL").join(seen, "user_id", "left").withColumn(
        "_days", F.when(F.col("_seen").isNull(), days).otherwise(F.array_except(days, "_seen")))
    unbadged = with_email.filter("user_id IS NULL").withColumn("_days", days)
    return badged.drop("_seen").unionByName(unbadged).select(F.explode("_days").alias("day"), "id", "name", "email")


def missed_punch_ins(users: DataFrame, logs: DataFrame, day, start_time: str) -> DataFrame:
    """Users rows with an email and no scan by their badge on ``day`` up to ``start_time``."""
    d = _day(day)
    return _missed(users, logs, d, ts_literal(f"{d.isoformat()} {start_time}"))


def backfill_missed_punch_ins(users: DataFrame, logs: DataFrame, from_day, to_day, start_time: str) -> DataFrame:
    """The missed punch-in check for every day of a range in one pass.

    The result has one row per day and users row that missed it, so its size
    is days times users with an email; each users row is expanded to its
    days by a generator, and the scan side is one row per (day, badge).
    """
    lo, hi = _day(from_day), _day(to_day)
    days = F.sequence(date_literal(lo), date_literal(hi))
    scans = logs.select("user_id", "device_date_time").filter(
        (F.col("device_date_time") >= ts_literal(lo)) & (F.col("device_date_time") < ts_literal(hi + dt.timedelta(days=1)))
    ).withColumn("day", F.to_date("device_date_time"))
    present = scans.filter(F.col("device_date_time") <= day_plus_time(F.col("day"), F.lit(start_time))).select(
        "day", "user_id"
    ).dropDuplicates(["day", "user_id"])
    return absent_days(users, present, days)


def missed_punch_outbox(missed: DataFrame, day) -> DataFrame:
    """One alert message per missed row, numbered by name then id.

    The numbered ``n. name (email)`` digest line is kept on each row so the
    digest can be assembled in order by whoever delivers it.
    """
    d = _day(day)
    ranked = rank_all(missed, [F.col("name").asc_nulls_last(), F.col("id").asc()])
    return ranked.select(
        date_literal(d).alias("day"),
        F.col("position").cast("int").alias("position"),
        F.col("id").alias("user_id"),
        F.col("email").alias("recipient"),
        F.lit(SUBJECT).alias("subject"),
        F.concat(F.lit("<p>Hi "), F.coalesce(F.col("name"), F.lit("")),
                 F.lit(",</p><p>You missed today’s punch-in.</p><small>Attendance System</small>")).alias("body"),
        F.format_string("%d. %s (%s)", F.col("position"), F.col("name"), F.col("email")).alias("digest_line"),
    )


def write_outbox(outbox: DataFrame, path: str, day) -> None:
    """Replace the day's rows, if only by none; other days stay as they are."""
    outbox.drop("day").write.mode("overwrite").parquet(f"{path.rstrip('/')}/day={_day(day)}")


def active_settings(settings: DataFrame) -> DataFrame:
    """The active schedule: ``is_active`` true, lowest id on ties; maybe none."""
    return settings.filter(F.col("is_active")).orderBy(F.col("id").asc()).limit(1)


def daily_attendance_alerts(settings: DataFrame, users: DataFrame, logs: DataFrame, day) -> DataFrame:
    """The day's outbox at the active start time; nothing without an active schedule."""
    d = _day(day)
    start = active_settings(settings).select("work_start_time").scalar()
    upper = day_plus_time(date_literal(d), start)
    missed = _missed(users, logs, d, upper).filter(start.isNotNull())
    return missed_punch_outbox(missed, d)


ATTENDANCE_COUNTS = ["present_days", "late_days", "absent_days", "extra_days"]


def attendance_summary(users: DataFrame, logs: DataFrame, settings: DataFrame, holidays: DataFrame, from_day, to_day) -> DataFrame:
    """Per badge: days present, late, absent and worked off schedule, and seconds between each day's first and last scan.

    Working days are those of the range that are neither a holiday nor one of
    the active schedule's weekly holidays (0 Sunday to 6 Saturday). Without an
    active schedule there are no rows.
    """
    lo, hi = _day(from_day), _day(to_day)
    schedule = active_settings(settings)
    start = schedule.select("work_start_time").scalar()
    calendar = schedule.select("weekly_holidays", F.explode(F.sequence(date_literal(lo), date_literal(hi))).alias("day")).filter(
        ~F.coalesce(F.array_contains("weekly_holidays", F.dayofweek("day") - 1), F.lit(False)))
    calendar = calendar.join(holidays.select(F.col("holiday_date").alias("day")), "day", "left_anti")
    working_days = calendar.select(F.collect_set("day")).scalar()
    scans = logs.select("user_id", "device_date_time").filter(
        F.col("user_id").isNotNull() & (F.col("device_date_time") >= ts_literal(lo)) & (F.col("device_date_time") < ts_literal(hi + dt.timedelta(days=1))))
    daily = scans.groupBy("user_id", F.to_date("device_date_time").alias("day")).agg(
        F.min("device_date_time").alias("first"), F.max("device_date_time").alias("last")).withColumn("works", F.array_contains(working_days, F.col("day")))
    late = F.col("first") > day_plus_time(F.col("day"), start)
    sums = daily.groupBy("user_id").agg(
        F.count_if("works").alias("present_days"), F.count_if(F.col("works") & late).alias("late_days"), F.count_if(~F.col("works")).alias("extra_days"),
        (F.sum(F.expr("timestampdiff(MICROSECOND, first, last)")) / 1e6).alias("seconds_on_site"))
    people = users.select("user_id").filter(F.col("user_id").isNotNull() & start.isNotNull()).distinct().join(sums, "user_id", "left")
    present = F.coalesce("present_days", F.lit(0))
    return people.withColumn("absent_days", F.size(working_days) - present).select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ATTENDANCE_COUNTS],
        F.coalesce("seconds_on_site", F.lit(0.0)).alias("seconds_on_site"))


def list_holidays(holidays: DataFrame) -> DataFrame:
    """All holidays in date order. The calendar is a fixed, tiny table."""
    w = Window.orderBy(F.col("holiday_date").asc())
    return holidays.select(F.row_number().over(w).cast("int").alias("position"), "id", "holiday_date", "reason", "created_at")


def settings_history(settings: DataFrame, active_only: bool = False) -> DataFrame:
    """Schedule versions newest first, or only the active one."""
    cols = ["id", "work_start_time", "work_end_time", "weekly_holidays", "is_active", "updated_at"]
    if active_only:
        return active_settings(settings).select(F.lit(1).alias("position"), *cols, F.lit(1).cast("bigint").alias("total"))
    # A short version history: one ordered window is bounded by the table.
    w = Window.orderBy(F.col("updated_at").desc_nulls_first(), F.col("id").asc())
    total = settings.select(F.count(F.lit(1))).scalar()
    return settings.select(F.row_number().over(w).cast("int").alias("position"), *cols, total.alias("total"))


def lookup_holidays(holidays: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Each distinct integer key with ``found`` and the holiday's columns."""
    from gatehouse.operators.people import lookup_by_keys

    return lookup_by_keys(holidays, keys, "id", ["holiday_date", "reason", "created_at"])


# ---------------------------------------------------------------- jobs

CHECK_DAY = "2026-10-15"
CHECK_START = "09:00:00"
BACKFILL_FROM, BACKFILL_TO = "2026-10-01", "2026-10-31"


def missed_punch_ins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return missed_punch_ins(t.users, t.device_access_logs, CHECK_DAY, CHECK_START)


def backfill_missed_punch_ins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return backfill_missed_punch_ins(t.users, t.device_access_logs, BACKFILL_FROM, BACKFILL_TO, CHECK_START)


def attendance_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance of every badge in October."""
    t = Tables(spark, tables_dir)
    return attendance_summary(t.users, t.device_access_logs, t.attendance_settings, t.attendance_holidays, BACKFILL_FROM, BACKFILL_TO)


def missed_punch_outbox_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the day's outbox, replace its partition, and read the partition back."""
    from gatehouse.session import run_folder

    t = Tables(spark, tables_dir)
    outbox = missed_punch_outbox(missed_punch_ins(t.users, t.device_access_logs, CHECK_DAY, CHECK_START), CHECK_DAY)
    path = run_folder(spark, "outbox")
    write_outbox(outbox, path, CHECK_DAY)
    return read_outbox_day(spark, path, CHECK_DAY)


def read_outbox_day(spark: SparkSession, path: str, day) -> DataFrame:
    schema = "position int, user_id string, recipient string, subject string, body string, digest_line string, day date"
    df = spark.read.schema(schema).parquet(path).filter(F.col("day") == date_literal(_day(day)))
    return df.select(*OUTBOX_COLUMNS)


def list_holidays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_holidays(Tables(spark, tables_dir).attendance_holidays)


def settings_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settings_history(Tables(spark, tables_dir).attendance_settings, active_only=False)


def lookup_holidays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored holiday id and its neighbours, so gaps in the ids miss."""
    hol = Tables(spark, tables_dir).attendance_holidays
    keys = hol.select(F.explode(F.array(F.col("id"), F.col("id") + 1)).alias("key"))
    return lookup_holidays(hol, keys)


# ------------------------------------------------- reference SQL (DuckDB)

MISSED_PUNCH_INS_SQL = """
SELECT u.id, u.name, u.email FROM users u
WHERE u.email IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM device_access_logs l
  WHERE l.user_id = u.user_id
    AND l.device_date_time BETWEEN TIMESTAMP '2026-10-15 00:00:00' AND TIMESTAMP '2026-10-15 09:00:00')
"""

BACKFILL_MISSED_PUNCH_INS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-10-01', DATE '2026-11-01', INTERVAL 1 DAY) r(d))
SELECT days.day, u.id, u.name, u.email FROM days, users u
WHERE u.email IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM device_access_logs l
  WHERE l.user_id = u.user_id
    AND l.device_date_time BETWEEN CAST(days.day AS TIMESTAMP) AND CAST(days.day AS TIMESTAMP) + INTERVAL '09:00:00')
"""

MISSED_PUNCH_OUTBOX_SQL = """
WITH m AS (
  SELECT u.id, u.name, u.email FROM users u
  WHERE u.email IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM device_access_logs l
    WHERE l.user_id = u.user_id
      AND l.device_date_time BETWEEN TIMESTAMP '2026-10-15 00:00:00' AND TIMESTAMP '2026-10-15 09:00:00')),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY name NULLS LAST, id) AS INTEGER) AS position FROM m)
SELECT DATE '2026-10-15' AS day, position, id AS user_id, email AS recipient, 'Missed Punch-In Alert' AS subject,
       '<p>Hi ' || coalesce(name, '') || ',</p><p>You missed today’s punch-in.</p><small>Attendance System</small>' AS body,
       position || '. ' || coalesce(name, 'null') || ' (' || coalesce(email, 'null') || ')' AS digest_line
FROM r
"""

LIST_HOLIDAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY holiday_date) AS INTEGER) AS position, id, holiday_date, reason, created_at
FROM attendance_holidays
"""

SETTINGS_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC NULLS FIRST, id) AS INTEGER) AS position,
       id, work_start_time, work_end_time, weekly_holidays, is_active, updated_at, count(*) OVER () AS total
FROM attendance_settings
"""

LOOKUP_HOLIDAYS_SQL = """
WITH k AS (SELECT DISTINCT key FROM (SELECT id AS key FROM attendance_holidays UNION ALL
                                     SELECT id + 1 FROM attendance_holidays))
SELECT k.key, h.id IS NOT NULL AS found, h.holiday_date, h.reason, h.created_at
FROM k LEFT JOIN attendance_holidays h ON h.id = k.key
"""

ATTENDANCE_SUMMARY_SQL = """
WITH s AS (SELECT * FROM attendance_settings WHERE is_active ORDER BY id LIMIT 1),
days AS (SELECT CAST(d AS DATE) AS day, NOT list_contains(s.weekly_holidays, CAST(dayofweek(d) AS INTEGER))
                AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM attendance_holidays) AS works, s.work_start_time AS opens
         FROM range(DATE '2026-10-01', DATE '2026-11-01', INTERVAL 1 DAY) r(d), s),
b AS (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL),
f AS (SELECT user_id, CAST(device_date_time AS DATE) AS day, min(device_date_time) AS a, max(device_date_time) AS z
      FROM device_access_logs GROUP BY ALL)
SELECT b.user_id, count(*) FILTER (works AND a IS NOT NULL) AS present_days,
       count(*) FILTER (works AND a > CAST(days.day AS TIMESTAMP) + CAST(opens AS INTERVAL)) AS late_days,
       count(*) FILTER (works AND a IS NULL) AS absent_days, count(*) FILTER (NOT works AND a IS NOT NULL) AS extra_days,
       coalesce(sum(epoch_us(z) - epoch_us(a)), 0) / 1e6 AS seconds_on_site
FROM b CROSS JOIN days LEFT JOIN f ON f.user_id = b.user_id AND f.day = days.day GROUP BY ALL
"""
