"""Device presence: heartbeats, status reports and the offline sweep.

Heartbeats (``POST /v1/connect``) and status reports
(``POST /v1/device/updateStatus``) are folded into ``devices`` by serial:
per serial only the valid event with the highest ``request_id`` counts. That
is a ``max_by`` aggregate, so each task pre-reduces its own events before the
shuffle and a chatty scanner costs one row per task, not one per beat. The
devices table is then upserted with one outer join on ``sn``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.ids import uuid_from
from gatehouse.functions.text import non_empty
from gatehouse.functions.times import ts_literal
from gatehouse.sources.requests import body_has, is_json_object, is_string_field, route_requests
from gatehouse.sources.tables import Tables

DEVICE_COLUMNS = ["id", "sn", "device_name", "device_ip", "online_status", "last_connect_time", "firmware_version",
                  "created_at", "updated_at"]
DEFAULT_FIRMWARE = "1.0.0"
MAPPED_PREFIX = "::ffff:"


def heartbeat_ip(client_ip: Column) -> Column:
    """The caller's address without an IPv4-mapped ``::ffff:`` prefix."""
    at = F.instr(client_ip, MAPPED_PREFIX)
    return F.when(at > 0, F.expr(f"substring(client_ip, instr(client_ip, '{MAPPED_PREFIX}') + {len(MAPPED_PREFIX)})")) \
        .otherwise(client_ip)


def heartbeat_events(beats: DataFrame) -> DataFrame:
    """Valid heartbeats as presence events: body an object with a non-empty string ``sn``."""
    body = F.col("body")
    sn = F.get_json_object(body, "$.sn")
    valid = is_json_object(body) & is_string_field(body, "sn") & F.coalesce(non_empty(sn), F.lit(False))
    return beats.filter(valid).select(
        sn.alias("sn"), "request_id", "received_at", F.lit(1).cast("smallint").alias("status"),
        heartbeat_ip(F.col("client_ip")).alias("ip"), F.lit("heartbeat").alias("kind"),
    )


def status_report_events(reports: DataFrame) -> DataFrame:
    """Valid status reports: non-empty string ``sn`` and a status of 0 or 1."""
    body = F.col("body")
    sn = F.get_json_object(body, "$.sn")
    status = F.get_json_object(body, "$.online_status").try_cast("double")
    valid = (is_json_object(body) & is_string_field(body, "sn") & F.coalesce(non_empty(sn), F.lit(False))
             & F.coalesce(status.isin(0.0, 1.0), F.lit(False)))
    ip = F.when(body_has(body, "device_ip"), F.get_json_object(body, "$.device_ip")).otherwise(F.lit(""))
    return reports.filter(valid).select(
        sn.alias("sn"), "request_id", "received_at", status.cast("smallint").alias("status"), ip.alias("ip"),
        F.lit("status_report").alias("kind"),
    )


def latest_per_serial(events: DataFrame) -> DataFrame:
    """The event with the highest ``request_id`` per serial (partial aggregation)."""
    last = F.max_by(F.struct("request_id", "received_at", "status", "ip", "kind"), F.col("request_id"))
    return events.groupBy("sn").agg(last.alias("e")).select("sn", "e.*")


def upsert_devices(devices: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply one event per serial: update the device or register the serial."""
    d = devices.select(*DEVICE_COLUMNS).alias("d")
    e = latest.alias("e")
    joined = d.join(e, F.col("d.sn") == F.col("e.sn"), "full_outer")
    has_event = F.col("e.sn").isNotNull()
    is_new = F.col("d.sn").isNull()
    at = F.col("e.received_at")
    return joined.select(
        F.when(is_new, uuid_from("devices", F.col("e.sn"))).otherwise(F.col("d.id")).alias("id"),
        F.coalesce(F.col("d.sn"), F.col("e.sn")).alias("sn"),
        F.col("d.device_name").alias("device_name"),
        F.when(has_event, F.col("e.ip")).otherwise(F.col("d.device_ip")).alias("device_ip"),
        F.when(has_event, F.col("e.status")).otherwise(F.col("d.online_status")).cast("smallint").alias("online_status"),
        F.when(has_event, at).otherwise(F.col("d.last_connect_time")).alias("last_connect_time"),
        F.when(is_new, F.lit(DEFAULT_FIRMWARE)).otherwise(F.col("d.firmware_version")).alias("firmware_version"),
        F.when(is_new, at).otherwise(F.col("d.created_at")).alias("created_at"),
        F.when(has_event, at).otherwise(F.col("d.updated_at")).alias("updated_at"),
        is_new.alias("_is_new"), has_event.alias("_has_event"),
    )


def heartbeat_posts(requests: DataFrame) -> DataFrame:
    return route_requests(requests, "POST", "/v1/connect")


def status_report_posts(requests: DataFrame) -> DataFrame:
    return route_requests(requests, "POST", "/v1/device/updateStatus")


def apply_heartbeats(devices: DataFrame, requests: DataFrame) -> DataFrame:
    """The devices table after folding in every valid heartbeat."""
    latest = latest_per_serial(heartbeat_events(heartbeat_posts(requests)))
    return upsert_devices(devices, latest).select(*DEVICE_COLUMNS)


def apply_status_reports(devices: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The new devices table and one outcome row per reported serial."""
    latest = latest_per_serial(status_report_events(status_report_posts(requests)))
    updated = upsert_devices(devices, latest)
    outcomes = updated.filter("_has_event").select(
        "sn", F.col("_is_new").alias("is_new"), "online_status", "device_ip", "last_connect_time", "created_at",
        "updated_at")
    return updated.select(*DEVICE_COLUMNS), outcomes


def expire_devices(devices: DataFrame, now, timeout_s: int = 10) -> DataFrame:
    """Mark online devices silent for longer than ``timeout_s`` before ``now`` offline."""
    instant = ts_literal(now)
    cutoff = instant - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(timeout_s))
    stale = F.coalesce((F.col("online_status") == 1) & (F.col("last_connect_time") < cutoff), F.lit(False))
    return devices.select(*DEVICE_COLUMNS).withColumns({
        "online_status": F.when(stale, F.lit(0)).otherwise(F.col("online_status")).cast("smallint"),
        "updated_at": F.when(stale, instant).otherwise(F.col("updated_at")),
        "expired": stale,
    })


def refresh_device_status(devices: DataFrame, requests: DataFrame, now, timeout_s: int = 10) -> DataFrame:
    """The minute tick: fold heartbeats and status reports, then expire silent devices."""
    events = heartbeat_events(heartbeat_posts(requests)).unionByName(
        status_report_events(status_report_posts(requests)))
    updated = upsert_devices(devices, latest_per_serial(events)).select(*DEVICE_COLUMNS)
    return expire_devices(updated, now, timeout_s)


def seconds(count: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(count))


def merge_sessions(spans: DataFrame, timeout_s: int, keys: list[str]) -> DataFrame:
    """Spans ``(first, last)`` of heartbeats joined, per ``keys``, where at most ``timeout_s`` lies between them."""
    w = Window.partitionBy(*keys).orderBy("first", "last")
    before = F.max("last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before.isNull() | (F.col("first") > before + seconds(timeout_s)), 1).otherwise(0)
    runs = spans.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def device_sessions(beats: DataFrame, timeout_s: int = 10) -> DataFrame:
    """``(sn, first, last)``: each device's maximal runs of heartbeats, from instants ``(sn, received_at)``.

    Runs are found within each hour first. A device's history then passes one
    task as a few spans an hour, not as all its heartbeats.
    """
    instants = beats.select("sn", F.col("received_at").alias("first"), F.col("received_at").alias("last"),
                            F.date_trunc("hour", "received_at").alias("hour")).dropDuplicates()
    return merge_sessions(merge_sessions(instants, timeout_s, ["sn", "hour"]).drop("hour"), timeout_s, ["sn"])


def transitions(sessions: DataFrame, timeout_s: int = 10) -> DataFrame:
    """Online at a session's first heartbeat, offline ``timeout_s`` after its last.

    The latter is only known, and given, once some device was heard after that instant.
    """
    latest = sessions.select(F.max("last")).scalar()
    end = F.col("last") + seconds(timeout_s)
    online = sessions.select("sn", F.lit("online").alias("state"), F.col("first").alias("at"))
    return online.unionByName(sessions.filter(end < latest).select("sn", F.lit("offline").alias("state"), end.alias("at")))


def device_presence(beats: DataFrame, timeout_s: int = 10) -> DataFrame:
    """Online and offline transitions ``(sn, state, at)`` from heartbeat instants ``(sn, received_at)``."""
    return transitions(device_sessions(beats, timeout_s), timeout_s)


def device_uptime(devices: DataFrame, sessions: DataFrame, timeout_s: int = 10) -> DataFrame:
    """For each serial and day: seconds online, and how often the device went offline.

    Covers every serial of ``devices`` or ``sessions`` and every day from the
    first heartbeat to the last. A device is online until ``timeout_s`` after
    a session's last heartbeat, but not beyond the last heartbeat of all.
    """
    latest = sessions.select(F.max("last")).scalar()
    end = F.col("last") + seconds(timeout_s)
    spans = sessions.select("sn", "first", F.least(end, latest).alias("until"), (end < latest).alias("ended"))
    spans = spans.withColumn("day", F.explode(F.sequence(F.to_date("first"), F.to_date("until"))))
    midnight = F.col("day").cast("timestamp_ntz")
    spans = spans.withColumns({"_from": F.greatest("first", midnight), "_to": F.least("until", midnight + F.expr("INTERVAL 1 DAY"))})
    online = spans.groupBy("day", "sn").agg(
        (F.sum(F.expr("timestampdiff(MICROSECOND, _from, _to)")) / 1e6).alias("online_seconds"),
        F.count(F.when(F.col("ended") & (F.col("day") == F.to_date("until")), 1)).alias("went_offline"))
    days = F.sequence(F.to_date(sessions.select(F.min("first")).scalar()), F.to_date(latest))
    grid = devices.select("sn").unionByName(sessions.select("sn")).filter("sn IS NOT NULL").distinct().select(F.explode(days).alias("day"), "sn")
    return grid.join(online, ["day", "sn"], "left").select(
        "day", "sn", F.coalesce("online_seconds", F.lit(0.0)).alias("online_seconds"),
        F.coalesce("went_offline", F.lit(0)).cast("bigint").alias("went_offline"))


def sweep_each_minute(devices: DataFrame, earliest: Column, latest: Column, timeout_s: int = 10) -> DataFrame:
    """Devices after a sweep at every whole minute from ``earliest`` to ``latest``.

    An online device goes offline at the first of these minutes that is more
    than ``timeout_s`` after its last connection. Without a last connection it stays online.
    """
    minute = F.expr("INTERVAL 1 MINUTE")
    start = F.date_trunc("minute", earliest)
    first_sweep = F.when(start == earliest, start).otherwise(start + minute)
    swept_at = F.greatest(F.date_trunc("minute", F.col("last_connect_time") + seconds(timeout_s)) + minute, first_sweep).cast("timestamp_ntz")
    silent = F.coalesce((F.col("online_status") == 1) & F.col("last_connect_time").isNotNull() & (swept_at <= latest), F.lit(False))
    return devices.withColumns({
        "online_status": F.when(silent, F.lit(0)).otherwise(F.col("online_status")).cast("smallint"),
        "updated_at": F.when(silent, swept_at).otherwise(F.col("updated_at")),
    })


def write_devices(devices: DataFrame, path: str) -> None:
    devices.select(*DEVICE_COLUMNS).write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------- jobs

NOW = "2026-11-30 23:59:55"


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a result under the shared folder and read it back."""
    from gatehouse.session import run_folder

    path = run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def apply_heartbeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _written(spark, apply_heartbeats(t.devices, t.api_requests), "devices_after_heartbeats")


def apply_status_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    updated, outcomes = apply_status_reports(t.devices, t.api_requests)
    _written(spark, updated, "devices_after_status_reports")
    return outcomes


def expire_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, expire_devices(Tables(spark, tables_dir).devices, NOW), "devices_after_sweep")


def refresh_device_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _written(spark, refresh_device_status(t.devices, t.api_requests, NOW), "devices_after_tick")


def device_uptime_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uptime of the whole fleet for every day of the request log."""
    t = Tables(spark, tables_dir)
    sessions = _written(spark, device_sessions(heartbeat_events(heartbeat_posts(t.api_requests))), "device_sessions")
    return device_uptime(t.devices, sessions)


# ------------------------------------------------- reference SQL (DuckDB)

_NEW_ID = ("substr(md5('devices:' || {sn}), 1, 8) || '-' || substr(md5('devices:' || {sn}), 9, 4) || '-4' || "
           "substr(md5('devices:' || {sn}), 14, 3) || '-8' || substr(md5('devices:' || {sn}), 18, 3) || '-' || "
           "substr(md5('devices:' || {sn}), 21, 12)")
_OBJ = "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"

_BEATS = f"""
b0 AS (SELECT DISTINCT request_id, received_at, client_ip, body FROM api_requests WHERE method = 'POST' AND path = '/v1/connect'),
b1 AS (SELECT * FROM b0 WHERE {_OBJ}),
beats AS (SELECT body->>'$.sn' AS sn, request_id, received_at, CAST(1 AS SMALLINT) AS status,
                 CASE WHEN strpos(client_ip, '::ffff:') > 0 THEN substr(client_ip, strpos(client_ip, '::ffff:') + 7)
                      ELSE client_ip END AS ip
          FROM b1 WHERE json_type(body, '$.sn') = 'VARCHAR' AND body->>'$.sn' <> '')"""

_REPORTS = f"""
r0 AS (SELECT DISTINCT request_id, received_at, body FROM api_requests WHERE method = 'POST' AND path = '/v1/device/updateStatus'),
r1 AS (SELECT * FROM r0 WHERE {_OBJ}),
reports AS (SELECT body->>'$.sn' AS sn, request_id, received_at,
                   CAST(TRY_CAST(body->>'$.online_status' AS DOUBLE) AS SMALLINT) AS status,
                   CASE WHEN json_exists(body, '$.device_ip') THEN body->>'$.device_ip' ELSE '' END AS ip
            FROM r1 WHERE json_type(body, '$.sn') = 'VARCHAR' AND body->>'$.sn' <> ''
              AND TRY_CAST(body->>'$.online_status' AS DOUBLE) IN (0, 1))"""


def _upsert_sql(events: str) -> str:
    return f"""
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sn ORDER BY request_id DESC) AS rn FROM {events}) WHERE rn = 1),
up AS (
  SELECT CASE WHEN d.sn IS NULL THEN {_NEW_ID.format(sn='e.sn')} ELSE d.id END AS id,
         coalesce(d.sn, e.sn) AS sn, d.device_name,
         CASE WHEN e.sn IS NOT NULL THEN e.ip ELSE d.device_ip END AS device_ip,
         CAST(CASE WHEN e.sn IS NOT NULL THEN e.status ELSE d.online_status END AS SMALLINT) AS online_status,
         CASE WHEN e.sn IS NOT NULL THEN e.received_at ELSE d.last_connect_time END AS last_connect_time,
         CASE WHEN d.sn IS NULL THEN '1.0.0' ELSE d.firmware_version END AS firmware_version,
         CASE WHEN d.sn IS NULL THEN e.received_at ELSE d.created_at END AS created_at,
         CASE WHEN e.sn IS NOT NULL THEN e.received_at ELSE d.updated_at END AS updated_at,
         d.sn IS NULL AS is_new, e.sn IS NOT NULL AS has_event
  FROM devices d FULL OUTER JOIN latest e ON d.sn = e.sn)"""


_DEVICE_COLS = "id, sn, device_name, device_ip, online_status, last_connect_time, firmware_version, created_at, updated_at"

APPLY_HEARTBEATS_SQL = "WITH " + _BEATS + "," + _upsert_sql("beats") + f"\nSELECT {_DEVICE_COLS} FROM up\n"

APPLY_STATUS_REPORTS_SQL = "WITH " + _REPORTS + "," + _upsert_sql("reports") + """
SELECT sn, is_new, online_status, device_ip, last_connect_time, created_at, updated_at FROM up WHERE has_event
"""

EXPIRE_DEVICES_SQL = f"""
SELECT id, sn, device_name, device_ip,
       CAST(CASE WHEN stale THEN 0 ELSE online_status END AS SMALLINT) AS online_status, last_connect_time,
       firmware_version, created_at, CASE WHEN stale THEN TIMESTAMP '{NOW}' ELSE updated_at END AS updated_at,
       stale AS expired
FROM (SELECT *, coalesce(online_status = 1 AND last_connect_time < TIMESTAMP '{NOW}' - INTERVAL 10 SECOND, false) AS stale
      FROM devices)
"""

REFRESH_DEVICE_STATUS_SQL = ("WITH " + _BEATS + "," + _REPORTS + ",\nevents AS (SELECT * FROM beats UNION ALL SELECT * FROM reports),"
                             + _upsert_sql("events") + f"""
SELECT id, sn, device_name, device_ip,
       CAST(CASE WHEN stale THEN 0 ELSE online_status END AS SMALLINT) AS online_status, last_connect_time,
       firmware_version, created_at, CASE WHEN stale THEN TIMESTAMP '{NOW}' ELSE updated_at END AS updated_at,
       stale AS expired
FROM (SELECT *, coalesce(online_status = 1 AND last_connect_time < TIMESTAMP '{NOW}' - INTERVAL 10 SECOND, false) AS stale
      FROM up)
""")

DEVICE_PRESENCE_SQL = "WITH " + _BEATS + """,
i AS (SELECT DISTINCT sn, received_at FROM beats),
m AS (SELECT *, lag(received_at) OVER (PARTITION BY sn ORDER BY received_at) AS prev,
                lead(received_at) OVER (PARTITION BY sn ORDER BY received_at) AS nxt FROM i),
mx AS (SELECT max(received_at) AS latest FROM i)
SELECT sn, 'online' AS state, received_at AS at FROM m WHERE prev IS NULL OR received_at > prev + INTERVAL 10 SECOND
UNION ALL
SELECT sn, 'offline', received_at + INTERVAL 10 SECOND FROM m, mx
WHERE (nxt IS NULL OR nxt > received_at + INTERVAL 10 SECOND) AND received_at + INTERVAL 10 SECOND < mx.latest
"""

DEVICE_UPTIME_REPORT_SQL = "WITH " + _BEATS + """,
i AS (SELECT DISTINCT sn, received_at AS beat FROM beats),
mx AS (SELECT min(beat) AS earliest, max(beat) AS latest FROM i),
days AS (SELECT CAST(unnest(generate_series(date_trunc('day', earliest), date_trunc('day', latest), INTERVAL 1 DAY)) AS DATE) AS day FROM mx),
-- Each heartbeat covers the time to the next one, ten seconds at most.
c AS (SELECT sn, beat, least(beat + INTERVAL 10 SECOND, latest) AS until,
             lead(beat) OVER (PARTITION BY sn ORDER BY beat) AS nxt, latest FROM i, mx),
p AS (SELECT sn, beat, least(until, coalesce(nxt, until)) AS until,
             (nxt IS NULL OR nxt > beat + INTERVAL 10 SECOND) AND beat + INTERVAL 10 SECOND < latest AS ends FROM c),
g AS (SELECT day, sn FROM days, (SELECT sn FROM devices UNION SELECT sn FROM i))
SELECT g.day, g.sn,
       coalesce(sum(greatest(0, epoch_us(least(until, CAST(day + 1 AS TIMESTAMP))) - epoch_us(greatest(beat, CAST(day AS TIMESTAMP))))) FILTER (p.sn IS NOT NULL), 0) / 1e6 AS online_seconds,
       count(*) FILTER (ends AND CAST(until AS DATE) = day) AS went_offline
FROM g LEFT JOIN p ON p.sn = g.sn AND CAST(beat AS DATE) <= day AND CAST(until AS DATE) >= day
GROUP BY ALL
"""

STREAM_LIVE_PRESENCE_SQL = ("WITH " + _BEATS + "," + _REPORTS + ",\nevents AS (SELECT * FROM beats UNION ALL SELECT * FROM reports),"
                            + _upsert_sql("events") + """,
clock AS (SELECT min(received_at) AS earliest, max(received_at) AS latest FROM api_requests),
-- Every minute at which the sweep runs.
sweeps AS (SELECT unnest(generate_series(date_trunc('minute', earliest), latest, INTERVAL 1 MINUTE)) AS minute, earliest FROM clock),
gone AS (SELECT sn AS gone_sn, min(minute) AS swept_at FROM up JOIN sweeps
         ON online_status = 1 AND minute >= earliest AND minute > last_connect_time + INTERVAL 10 SECOND GROUP BY sn)
SELECT id, sn, device_name, device_ip, CAST(CASE WHEN swept_at IS NOT NULL THEN 0 ELSE online_status END AS SMALLINT) AS online_status,
       last_connect_time, firmware_version, created_at, coalesce(swept_at, updated_at) AS updated_at
FROM up LEFT JOIN gone ON sn = gone_sn
""")
