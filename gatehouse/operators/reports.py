"""Access-log reports and dashboard counts.

The access log is the fact table: it grows with every scan, one scanner
carries about a tenth of it, and scanner clocks can be years off. Every
report here filters it first (date bounds reach the Parquet scan as pushed
filters), attaches device names by a size-checked broadcast of ``devices``,
and never moves the whole log through one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.text import contains_ci, equals_if_given, where
from gatehouse.functions.times import date_literal, ts_literal
from gatehouse.plans.paging import Page, clamp_page, order_by, rank_all, ranked_page
from gatehouse.sources.tables import Tables

REPORT_COLUMNS = ["id", "sn", "device_name", "name", "user_id", "palm_type", "device_date_time", "created_at"]
EXPORT_COLUMNS = ["id", "sn", "name", "device_name", "user_id", "palm_type", "device_date_time", "created_at"]
LOG_COLUMNS = ["id", "sn", "name", "user_id", "palm_type", "device_date_time", "created_at"]
REPORT_TIME_FORMAT = "dd-MM-yyyy HH:mm:ss"


def _bound(value) -> str | None:
    if value is None or value == "":
        return None
    return str(value)


def access_report_rows(logs: DataFrame, devices: DataFrame, sn=None, name=None, user_id=None, palm_type=None,
                       start=None, end=None) -> DataFrame:
    """Matching scans with their device name, unformatted and unranked.

    ``sn`` and ``name`` are untrimmed case-insensitive containment; the
    device-time range applies only when both bounds are given.
    """
    conds = [
        contains_ci("sn", sn) if sn else None,
        contains_ci("name", name) if name else None,
        equals_if_given("user_id", user_id),
        equals_if_given("palm_type", palm_type),
    ]
    lo, hi = _bound(start), _bound(end)
    if lo is not None and hi is not None:
        conds.append(F.col("device_date_time").between(ts_literal(lo), ts_literal(hi)))
    matched = where(logs.select(*LOG_COLUMNS), conds)
    names = devices.select("sn", "device_name")
    return matched.join(names, "sn", "left")


def _format_times(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "device_date_time": F.date_format("device_date_time", REPORT_TIME_FORMAT),
        "created_at": F.date_format("created_at", REPORT_TIME_FORMAT),
    })


def access_report(logs: DataFrame, devices: DataFrame, sn=None, name=None, user_id=None, palm_type=None,
                  start=None, end=None, page=None, limit=None, sort_by=None, order=None) -> DataFrame:
    """The admin access report: filtered, sorted, ranked and optionally paged.

    Paged only when both ``page`` and ``limit`` are given, and then uncapped;
    otherwise every match is ranked. Times are formatted after sorting.
    """
    rows = access_report_rows(logs, devices, sn, name, user_id, palm_type, start, end)
    keys = order_by(sort_by, order, REPORT_COLUMNS, "created_at")
    pg = clamp_page(page, limit, 10, None) if page is not None and limit is not None else None
    ranked = ranked_page(rows, keys, pg)
    return _format_times(ranked).select("position", *REPORT_COLUMNS, "total")


def export_rows(logs: DataFrame, devices: DataFrame, **filters) -> DataFrame:
    """The report's rows in export column order, all text, globally sorted."""
    sort_by, order = filters.pop("sort_by", None), filters.pop("order", None)
    rows = access_report_rows(logs, devices, **filters)
    keys = order_by(sort_by, order, REPORT_COLUMNS, "created_at")
    return _format_times(rows.orderBy(*keys)).select(*EXPORT_COLUMNS)


def export_access_report(rows: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write report rows as one CSV dataset with a header, every field quoted.

    Embedded quotes are doubled and values keep their spaces. An empty report
    writes an empty dataset. ``fmt="json"`` writes the same rows as JSON lines.
    """
    writer = rows.write.mode("errorifexists")
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
        return
    (writer.option("header", "true").option("quoteAll", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    return (spark.read.schema(schema).option("header", "true").option("escape", '"').option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def recent_access_logs(logs: DataFrame, page=None, limit=None) -> DataFrame:
    """The dashboard's newest scans across all devices, one page, with the total."""
    pg = clamp_page(page, limit, 10, None)
    keys = [F.col("device_date_time").desc_nulls_first(), F.col("id").asc()]
    return ranked_page(logs.select(*LOG_COLUMNS), keys, pg).select("position", *LOG_COLUMNS, "total")


def device_pass_records(logs: DataFrame, sns: DataFrame) -> DataFrame:
    """Every scan of each requested serial, newest device time first, with its count.

    The per-serial ranking is range-partitioned, so the busiest scanner's scans
    are sorted by several tasks instead of one.
    """
    wanted = sns.select("sn").dropDuplicates(["sn"])
    scans = logs.select(*LOG_COLUMNS).join(wanted, "sn", "left_semi")
    ranked = rank_all(scans, [F.col("device_date_time").desc_nulls_first(), F.col("id").asc()], key="sn")
    counts = scans.groupBy("sn").agg(F.count(F.lit(1)).alias("count"))
    return ranked.join(counts, "sn").select(
        "sn", "position", "id", "name", "user_id", "palm_type", "device_date_time", "created_at", "count"
    )


def _on_day(df: DataFrame, day) -> DataFrame:
    d = dt.date.fromisoformat(str(day))
    return df.filter((F.col("device_date_time") >= ts_literal(d)) & (F.col("device_date_time") < ts_literal(d + dt.timedelta(days=1))))


def people_key() -> F.Column:
    """A person: the master id, or the row id for rows without one."""
    return F.coalesce(F.col("master_user_id"), F.col("id"))


def dashboard_kpis(users: DataFrame, devices: DataFrame, logs: DataFrame, day) -> DataFrame:
    """One row of headline counts; each is its own aggregate, joined as scalars."""
    spark = users.sparkSession
    people = users.select(F.count_distinct(people_key()).alias("n")).scalar()
    online = devices.select(F.count_if(F.col("online_status") == 1).alias("n")).scalar()
    today = _on_day(logs.select("device_date_time"), day).select(F.count(F.lit(1))).scalar()
    total = logs.select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        people.alias("total_users"), online.alias("active_devices"), today.alias("today_granted"),
        F.lit(0).cast("bigint").alias("denied"), total.alias("total_logs"),
    )


def daily_dashboard_series(logs: DataFrame, from_day, to_day) -> DataFrame:
    """Scans per device-time day for every day of a range, zero-filled."""
    spark = logs.sparkSession
    lo = dt.date.fromisoformat(str(from_day))
    hi = dt.date.fromisoformat(str(to_day))
    in_range = logs.select("device_date_time").filter(
        (F.col("device_date_time") >= ts_literal(lo)) & (F.col("device_date_time") < ts_literal(hi + dt.timedelta(days=1)))
    )
    counts = in_range.groupBy(F.to_date("device_date_time").alias("day")).agg(F.count(F.lit(1)).alias("today_granted"))
    days = spark.range(1).select(F.explode(F.sequence(date_literal(lo), date_literal(hi))).alias("day"))
    return days.join(counts, "day", "left").select("day", F.coalesce("today_granted", F.lit(0)).alias("today_granted"))


def approx_dashboard_people(users: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the distinct-people count.

    A relative standard deviation of 0.5% puts the 2% bound at four standard
    deviations; the sketch hashes values, so one input always gives one
    estimate, and partial sketches merge map-side before a tiny shuffle.
    """
    return users.select(F.approx_count_distinct(people_key(), rsd).cast("double").alias("approx_users"))


# ---------------------------------------------------------------- jobs

REPORT_PALM = "left"
REPORT_START = "2026-10-05"
REPORT_END = "2026-10-11 23:59:59"
DASHBOARD_DAY = "2026-10-15"
SERIES_FROM, SERIES_TO = "2026-08-25", "2026-12-05"


def access_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left-palm scans of one week, every match ranked by arrival, newest first."""
    t = Tables(spark, tables_dir)
    return access_report(t.device_access_logs, t.devices, palm_type=REPORT_PALM, start=REPORT_START, end=REPORT_END)


def export_access_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the week's report as CSV under the shared folder and read it back."""
    from gatehouse.session import run_folder

    t = Tables(spark, tables_dir)
    rows = export_rows(t.device_access_logs, t.devices, palm_type=REPORT_PALM, start=REPORT_START, end=REPORT_END)
    path = run_folder(spark, "access_report_csv")
    export_access_report(rows, path)
    return read_export(spark, path)


def recent_access_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_access_logs(Tables(spark, tables_dir).device_access_logs, page=2, limit=25)


def device_pass_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered scanner's scans, each ranked within its scanner."""
    t = Tables(spark, tables_dir)
    return device_pass_records(t.device_access_logs, t.devices.select("sn"))


def dashboard_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dashboard_kpis(t.users, t.devices, t.device_access_logs, DASHBOARD_DAY)


def daily_dashboard_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_dashboard_series(Tables(spark, tables_dir).device_access_logs, SERIES_FROM, SERIES_TO)


def approx_dashboard_people_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_dashboard_people(Tables(spark, tables_dir).users)


# ------------------------------------------------- reference SQL (DuckDB)

ACCESS_REPORT_SQL = """
WITH m AS (
  SELECT l.id, l.sn, d.device_name, l.name, l.user_id, l.palm_type, l.device_date_time, l.created_at
  FROM device_access_logs l LEFT JOIN devices d ON d.sn = l.sn
  WHERE l.palm_type = 'left'
    AND l.device_date_time BETWEEN TIMESTAMP '2026-10-05 00:00:00' AND TIMESTAMP '2026-10-11 23:59:59'
)
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position,
       id, sn, device_name, name, user_id, palm_type,
       strftime(device_date_time, '%d-%m-%Y %H:%M:%S') AS device_date_time,
       strftime(created_at, '%d-%m-%Y %H:%M:%S') AS created_at,
       count(*) OVER () AS total
FROM m
"""

EXPORT_ACCESS_REPORT_SQL = """
SELECT l.id, l.sn, l.name, d.device_name, l.user_id, l.palm_type,
       strftime(l.device_date_time, '%d-%m-%Y %H:%M:%S') AS device_date_time,
       strftime(l.created_at, '%d-%m-%Y %H:%M:%S') AS created_at
FROM device_access_logs l LEFT JOIN devices d ON d.sn = l.sn
WHERE l.palm_type = 'left'
  AND l.device_date_time BETWEEN TIMESTAMP '2026-10-05 00:00:00' AND TIMESTAMP '2026-10-11 23:59:59'
"""

RECENT_ACCESS_LOGS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY device_date_time DESC NULLS FIRST, id) AS position,
         id, sn, name, user_id, palm_type, device_date_time, created_at,
         count(*) OVER () AS total
  FROM device_access_logs) t
WHERE position BETWEEN 26 AND 50
"""

DEVICE_PASS_RECORDS_SQL = """
WITH s AS (SELECT DISTINCT sn FROM devices),
     l AS (SELECT * FROM device_access_logs WHERE sn IN (SELECT sn FROM s))
SELECT sn,
       row_number() OVER (PARTITION BY sn ORDER BY device_date_time DESC NULLS FIRST, id) AS position,
       id, name, user_id, palm_type, device_date_time, created_at,
       count(*) OVER (PARTITION BY sn) AS count
FROM l
"""

DASHBOARD_KPIS_SQL = """
SELECT (SELECT count(DISTINCT coalesce(master_user_id, id)) FROM users) AS total_users,
       (SELECT count(*) FROM devices WHERE online_status = 1) AS active_devices,
       (SELECT count(*) FROM device_access_logs WHERE CAST(device_date_time AS DATE) = DATE '2026-10-15') AS today_granted,
       CAST(0 AS BIGINT) AS denied,
       (SELECT count(*) FROM device_access_logs) AS total_logs
"""

DAILY_DASHBOARD_SERIES_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-08-25', DATE '2026-12-06', INTERVAL 1 DAY) r(d)),
     c AS (SELECT CAST(device_date_time AS DATE) AS day, count(*) AS n FROM device_access_logs GROUP BY 1)
SELECT days.day, coalesce(c.n, 0) AS today_granted FROM days LEFT JOIN c ON c.day = days.day
"""
