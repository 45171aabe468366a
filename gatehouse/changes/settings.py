"""Attendance schedule versions: append new versions, switch the active one.

The settings table is a short version history with at most one active row;
its size does not grow with the data, so its final ordering windows are
bounded. The request side is reduced to at most one winner before it meets
the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.changes.common import path_requests, written
from gatehouse.functions.times import HOUR_MINUTE_SECOND, normalise_time
from gatehouse.plans.paging import rank_all
from gatehouse.sources.requests import field_type, parse_body, route_requests
from gatehouse.sources.tables import Tables

SETTINGS_COLUMNS = ["id", "work_start_time", "work_end_time", "weekly_holidays", "is_active", "updated_at"]


def accepted_settings(requests: DataFrame) -> DataFrame:
    """The schedules that valid requests ask for, without ids."""
    route = "POST /api/attendance-settings"
    parsed = parse_body(route_requests(requests, "POST", "/api/attendance-settings"), route)
    start = normalise_time(F.col("b.work_start_time"), HOUR_MINUTE_SECOND)
    end = normalise_time(F.col("b.work_end_time"), HOUR_MINUTE_SECOND)
    holidays_type = field_type(F.col("body"), "weekly_holidays")
    int_array = F.coalesce(holidays_type.isin("ARRAY<BIGINT>", "ARRAY<VOID>"), F.lit(False)) & F.coalesce(
        F.forall("b.weekly_holidays", lambda x: x.rlike(r"^-?[0-9]+\z") & x.try_cast("int").isNotNull()), F.lit(False))
    return parsed.filter(F.col("body_ok") & start.isNotNull() & end.isNotNull() & int_array).select(
        "request_id", start.alias("work_start_time"), end.alias("work_end_time"),
        F.transform("b.weekly_holidays", lambda x: x.cast("int")).alias("weekly_holidays"),
        F.col("received_at").alias("updated_at"))


def add_settings(settings: DataFrame, requests: DataFrame) -> DataFrame:
    """The settings table after appending every accepted schedule request."""
    top = settings.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    appended = rank_all(accepted_settings(requests), [F.col("request_id")]).withColumn("id", (top + F.col("position")).cast("int"))
    newest = appended.select(F.max("id")).scalar()
    merged = settings.select(*SETTINGS_COLUMNS).withColumn("_new", F.lit(False)).unionByName(
        appended.withColumn("is_active", F.lit(True)).withColumn("_new", F.lit(True)).select(*SETTINGS_COLUMNS, "_new"))
    active = F.when(newest.isNull(), F.col("is_active")).otherwise(F.col("id") == newest)
    return merged.select("id", "work_start_time", "work_end_time", "weekly_holidays", active.alias("is_active"),
                         "updated_at")


def activations(requests: DataFrame) -> DataFrame:
    """``(request_id, received_at, id)`` of requests to make a schedule the active one."""
    reqs = path_requests(requests, "PATCH", "/api/attendance-settings", "/status")
    return reqs.filter(F.col("path_id").rlike(r"^[0-9]+\z")).select(
        "request_id", "received_at", F.col("path_id").try_cast("int").alias("id"))


def activate_settings(settings: DataFrame, requests: DataFrame) -> DataFrame:
    """The settings table after the last valid activation request."""
    known = activations(requests).join(settings.select("id"), "id", "left_semi")
    winner = known.select(F.max_by(F.struct("id", "received_at"), "request_id").alias("w"))
    win_id = winner.select("w.id").scalar()
    win_at = winner.select("w.received_at").scalar()
    return settings.select(
        "id", "work_start_time", "work_end_time", "weekly_holidays",
        F.when(win_id.isNull(), F.col("is_active")).otherwise(F.col("id") == win_id).alias("is_active"),
        F.when(F.col("id") == win_id, win_at).otherwise(F.col("updated_at")).alias("updated_at"),
    )


# ---------------------------------------------------------------- jobs

def add_settings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gatehouse.session import run_folder

    t = Tables(spark, tables_dir)
    return written(spark, add_settings(t.attendance_settings, t.api_requests), run_folder(spark, "settings"),
                   "attendance_settings")


def activate_settings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gatehouse.session import run_folder

    t = Tables(spark, tables_dir)
    return written(spark, activate_settings(t.attendance_settings, t.api_requests), run_folder(spark, "settings"),
                   "attendance_settings")


_OBJ = "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"
_TIME = r"([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?"


def _norm(f: str) -> str:
    return (f"CASE WHEN regexp_full_match(body->>'$.{f}', '{_TIME}') THEN "
            f"lpad(regexp_extract(body->>'$.{f}', '{_TIME}', 1), 2, '0') || ':' || regexp_extract(body->>'$.{f}', '{_TIME}', 2)"
            f" || ':' || coalesce(nullif(regexp_extract(body->>'$.{f}', '{_TIME}', 4), ''), '00') END")


ADD_SETTINGS_SQL = f"""
WITH r0 AS (SELECT DISTINCT request_id, received_at, body FROM api_requests
            WHERE method = 'POST' AND path = '/api/attendance-settings'),
r1 AS (SELECT * FROM r0 WHERE {_OBJ}),
r2 AS (SELECT request_id, received_at, {_norm('work_start_time')} AS s, {_norm('work_end_time')} AS e,
              CASE WHEN json_type(body, '$.weekly_holidays') = 'ARRAY'
                   THEN TRY_CAST(body->'$.weekly_holidays' AS INTEGER[]) END AS wh,
              json_type(body, '$.weekly_holidays') = 'ARRAY' AND coalesce(json_array_length(body, '$.weekly_holidays') =
                len(list_filter(CAST(body->'$.weekly_holidays' AS JSON[]), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT'))), false) AS ints
       FROM r1),
acc AS (SELECT * FROM r2 WHERE s IS NOT NULL AND e IS NOT NULL AND ints),
app AS (SELECT CAST((SELECT coalesce(max(id), 0) FROM attendance_settings) + row_number() OVER (ORDER BY request_id) AS INTEGER) AS id,
               s AS work_start_time, e AS work_end_time, wh AS weekly_holidays, received_at AS updated_at FROM acc),
allv AS (SELECT id, work_start_time, work_end_time, weekly_holidays, is_active, updated_at FROM attendance_settings
         UNION ALL SELECT id, work_start_time, work_end_time, weekly_holidays, true, updated_at FROM app)
SELECT id, work_start_time, work_end_time, weekly_holidays,
       CASE WHEN (SELECT max(id) FROM app) IS NULL THEN is_active ELSE id = (SELECT max(id) FROM app) END AS is_active,
       updated_at
FROM allv
"""

ACTIVATE_SETTINGS_SQL = """
WITH r AS (SELECT DISTINCT request_id, received_at, regexp_extract(path, '^/api/attendance-settings/([^/?]+)/status$', 1) AS pid
           FROM api_requests WHERE method = 'PATCH'
             AND regexp_matches(split_part(path, '?', 1), '^/api/attendance-settings/[^/?]+/status$')),
k AS (SELECT r.*, CAST(pid AS INTEGER) AS id FROM r WHERE regexp_full_match(pid, '[0-9]+')
        AND CAST(pid AS INTEGER) IN (SELECT id FROM attendance_settings)),
w AS (SELECT id, received_at FROM k ORDER BY request_id DESC LIMIT 1)
SELECT s.id, s.work_start_time, s.work_end_time, s.weekly_holidays,
       CASE WHEN (SELECT count(*) FROM w) = 0 THEN s.is_active ELSE s.id = (SELECT id FROM w) END AS is_active,
       CASE WHEN s.id = (SELECT id FROM w) THEN (SELECT received_at FROM w) ELSE s.updated_at END AS updated_at
FROM attendance_settings s
"""
