"""Scan ingestion: landed ``/v1/pass_list`` posts into the access log.

Each request is validated against the scanner protocol and given a code:
10000 for a body that is not an object or lacks a field, 30002 for a bad
palm, an over-long value or an unreadable device time, 0 when accepted.
Accepted scans are appended to the log partitioned by scan date (the device
time's date) with a deterministic new id; rejected posts keep their raw body
and code in a quarantine folder. Nothing is de-duplicated beyond landed
copies of one request: a scanner's retry is a second scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.ids import uuid_from
from gatehouse.functions.text import non_empty
from gatehouse.functions.times import parse_date_time
from gatehouse.sources.requests import parse_body, route_requests
from gatehouse.sources.tables import Tables

ROUTE = "POST /v1/pass_list"
OUTCOME_COLUMNS = ["request_id", "code", "sn", "name", "user_id", "palm_type", "device_date_time", "created_at"]
LOG_COLUMNS = ["id", "sn", "name", "user_id", "palm_type", "device_date_time", "created_at"]


def scan_outcomes(posts: DataFrame) -> DataFrame:
    """Code and typed scan for already-selected pass-list posts (one per request).

    Works on a batch or a stream: it is a per-row projection with no state.
    """
    parsed = parse_body(posts, ROUTE)
    b = {f: F.col(f"b.{f}") for f in ("sn", "name", "id", "type", "device_date_time")}
    complete = F.col("body_ok")
    for c in b.values():
        complete = complete & F.coalesce(non_empty(c), F.lit(False))
    when_time = parse_date_time(b["device_date_time"])
    bad = (
        ~F.coalesce(b["type"].isin("left", "right"), F.lit(False))
        | F.coalesce(F.char_length(b["sn"]) > 50, F.lit(False))
        | F.coalesce(F.char_length(b["name"]) > 100, F.lit(False))
        | F.coalesce(F.char_length(b["id"]) > 100, F.lit(False))
        | when_time.isNull()
    )
    code = F.when(~complete, F.lit(10000)).when(bad, F.lit(30002)).otherwise(F.lit(0))
    ok = code == 0
    return parsed.select(
        "request_id", code.alias("code"),
        F.when(ok, b["sn"]).alias("sn"), F.when(ok, b["name"]).alias("name"), F.when(ok, b["id"]).alias("user_id"),
        F.when(ok, b["type"]).alias("palm_type"), F.when(ok, when_time).alias("device_date_time"),
        F.when(ok, F.col("received_at")).alias("created_at"), "body",
    )


def pass_list_posts(requests: DataFrame) -> DataFrame:
    return route_requests(requests, "POST", "/v1/pass_list")


def ingest_scans(requests: DataFrame) -> DataFrame:
    """One outcome row per landed scan post."""
    return scan_outcomes(pass_list_posts(requests)).select(*OUTCOME_COLUMNS)


def accepted_log_rows(outcomes: DataFrame, keep_request_id: bool = False) -> DataFrame:
    """Access-log rows for accepted scans, each with a new deterministic id.

    The id is derived from the request, so a re-run batch gives a scan the
    same id; ``keep_request_id`` keeps the source request for lineage.
    """
    extra = ["request_id"] if keep_request_id else []
    return outcomes.filter(F.col("code") == 0).select(
        uuid_from("device_access_logs", F.col("request_id")).alias("id"),
        "sn", "name", "user_id", "palm_type", "device_date_time", "created_at", *extra,
    )


def write_scans(outcomes: DataFrame, log_path: str, quarantine_path: str) -> None:
    """Append accepted scans by scan date; keep rejected posts with their code."""
    (accepted_log_rows(outcomes).withColumn("scan_date", F.to_date("device_date_time"))
     .write.mode("append").partitionBy("scan_date").parquet(log_path))
    (outcomes.filter(F.col("code") != 0).select("request_id", "code", "body")
     .write.mode("append").parquet(quarantine_path))


# ---------------------------------------------------------------- jobs

def ingest_scans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the whole log's scan posts, write log and quarantine, return outcomes."""
    from gatehouse.session import run_folder

    t = Tables(spark, tables_dir)
    outcomes = scan_outcomes(pass_list_posts(t.api_requests)).checkpoint(eager=True)
    folder = run_folder(spark, "ingest_scans")
    write_scans(outcomes, f"{folder}/device_access_logs", f"{folder}/quarantine")
    return outcomes.select(*OUTCOME_COLUMNS)


INGEST_SCANS_SQL = r"""
WITH p0 AS (SELECT DISTINCT request_id, received_at, body FROM api_requests WHERE method = 'POST' AND path = '/v1/pass_list'),
p1 AS (SELECT *, (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS ok FROM p0),
p2 AS (SELECT request_id, received_at, ok,
              CASE WHEN ok THEN body->>'$.sn' END AS sn, CASE WHEN ok THEN body->>'$.name' END AS name,
              CASE WHEN ok THEN body->>'$.id' END AS id, CASE WHEN ok THEN body->>'$.type' END AS type,
              CASE WHEN ok THEN body->>'$.device_date_time' END AS ddt FROM p1),
p3 AS (SELECT *, ok AND coalesce(sn <> '', false) AND coalesce(name <> '', false) AND coalesce(id <> '', false)
                    AND coalesce(type <> '', false) AND coalesce(ddt <> '', false) AS complete,
              CASE WHEN regexp_full_match(ddt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                   THEN TRY_CAST(replace(ddt, 'T', ' ') AS TIMESTAMP) END AS t FROM p2),
p4 AS (SELECT *, CASE WHEN NOT complete THEN 10000
                      WHEN type NOT IN ('left', 'right') OR length(sn) > 50 OR length(name) > 100 OR length(id) > 100
                           OR t IS NULL THEN 30002 ELSE 0 END AS code FROM p3)
SELECT request_id, code,
       CASE WHEN code = 0 THEN sn END AS sn, CASE WHEN code = 0 THEN name END AS name,
       CASE WHEN code = 0 THEN id END AS user_id, CASE WHEN code = 0 THEN type END AS palm_type,
       CASE WHEN code = 0 THEN t END AS device_date_time, CASE WHEN code = 0 THEN received_at END AS created_at
FROM p4
"""
