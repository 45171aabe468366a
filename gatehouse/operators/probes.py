"""Scanner probes answered in bulk: one answer row per landed request.

Each probe route is a stream of small questions from scanners. Here a day's
(or a year's) probes are answered at once: the requests are joined to the
enrolments or firmware targets they ask about, so the cost is one join
rather than one lookup per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.text import non_empty
from gatehouse.operators.devices import upgrade_decision
from gatehouse.sources.requests import parse_body, route_requests
from gatehouse.sources.tables import Tables

MISSING_FIELDS = 10000
NOT_FOUND = 30006
DEFAULT_BATCH_URL = "https://example.com/default_batch.csv"


def _probe_requests(requests: DataFrame, path: str, route: str, fields: list[str]) -> DataFrame:
    parsed = parse_body(route_requests(requests, "POST", path), route)
    cols = {f: F.col(f"b.{f}") for f in fields}
    complete = F.col("body_ok")
    for c in cols.values():
        complete = complete & F.coalesce(non_empty(c), F.lit(False))
    return parsed.select("request_id", *[c.alias(f) for f, c in cols.items()], complete.alias("_complete"))


def check_registration(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Whether each probed badge is enrolled on the probed device."""
    probes = _probe_requests(requests, "/v1/check_registration", "POST /v1/check_registration", ["sn", "id"])
    asked = probes.filter("_complete").select("sn", "id").dropDuplicates()
    enrolled = users.select("sn", F.col("user_id").alias("id")).join(asked, ["sn", "id"], "left_semi")
    hits = enrolled.dropDuplicates().withColumn("_hit", F.lit(True))
    joined = probes.join(hits, ["sn", "id"], "left")
    code = F.when(F.col("_complete"), F.lit(0)).otherwise(F.lit(MISSING_FIELDS))
    return joined.select(
        "request_id", code.alias("code"), "sn", "id",
        F.when(F.col("_complete"), F.coalesce("_hit", F.lit(False))).alias("is_registered"),
    )


def palm_images(requests: DataFrame, users: DataFrame) -> DataFrame:
    """The enrolled name and palm images for each probed badge on a device."""
    probes = _probe_requests(requests, "/v1/query_images", "POST /v1/query_images", ["sn", "id"])
    asked = probes.filter("_complete").select("sn", "id").dropDuplicates()
    rows = users.select("sn", F.col("user_id").alias("id"), F.col("id").alias("_row"), "created_at", "name",
                        "image_left", "image_right").join(asked, ["sn", "id"], "left_semi")
    w = Window.partitionBy("sn", "id").orderBy(F.col("created_at").asc_nulls_last(), F.col("_row").asc())
    first = rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        "sn", "id", "name", "image_left", "image_right", F.lit(True).alias("_hit"))
    joined = probes.join(first, ["sn", "id"], "left")
    code = (F.when(~F.col("_complete"), F.lit(MISSING_FIELDS))
            .when(F.col("_hit").isNull(), F.lit(NOT_FOUND)).otherwise(F.lit(0)))
    ok = code == 0
    return joined.select(
        "request_id", code.alias("code"), "sn", "id",
        F.when(ok, F.col("name")).alias("name"), F.when(ok, F.col("image_left")).alias("image_left"),
        F.when(ok, F.col("image_right")).alias("image_right"),
    )


def firmware_upgrade_plan(requests: DataFrame, system_info: DataFrame) -> DataFrame:
    """Whether each reporting scanner should upgrade, and from where."""
    probes = _probe_requests(requests, "/v1/firmware_upgrade", "POST /v1/firmware_upgrade", ["sn", "version"])
    targets = system_info.select("sn", F.col("latest_firmware_version").alias("_target"), "firmware_url")
    joined = probes.join(targets, "sn", "left")
    need, url = upgrade_decision(F.col("_target"), F.col("version"), F.col("firmware_url"))
    ok = F.col("_complete")
    return joined.select(
        "request_id", F.when(ok, 0).otherwise(MISSING_FIELDS).alias("code"), "sn", "version",
        F.when(ok, need).alias("need"), F.when(ok, url).alias("url"),
    )


def resolve_import_urls(requests: DataFrame, system_info: DataFrame) -> DataFrame:
    """Each scanner's batch-import file URL, or the fallback URL."""
    probes = _probe_requests(requests, "/v1/query_batch_import_path", "POST /v1/query_batch_import_path", ["sn"])
    urls = system_info.select("sn", "batch_import_url")
    joined = probes.join(urls, "sn", "left")
    ok = F.col("_complete")
    return joined.select(
        "request_id", F.when(ok, 0).otherwise(MISSING_FIELDS).alias("code"), "sn",
        F.when(ok, F.coalesce("batch_import_url", F.lit(DEFAULT_BATCH_URL))).alias("url"),
    )


# ---------------------------------------------------------------- jobs

def check_registration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return check_registration(t.api_requests, t.users)


def palm_images_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return palm_images(t.api_requests, t.users)


def firmware_upgrade_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return firmware_upgrade_plan(t.api_requests, t.system_info)


def resolve_import_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return resolve_import_urls(t.api_requests, t.system_info)


# ------------------------------------------------- reference SQL (DuckDB)

def _probe_sql(path: str, fields: list[str]) -> str:
    ok = "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"
    cols = ", ".join(f"CASE WHEN {ok} THEN body->>'$.{f}' END AS {f}" for f in fields)
    complete = " AND ".join(f"coalesce({f} <> '', false)" for f in fields)
    return (f"p0 AS (SELECT DISTINCT request_id, body FROM api_requests WHERE method = 'POST' AND path = '{path}'),\n"
            f"p1 AS (SELECT request_id, {ok} AS body_ok, {cols} FROM p0),\n"
            f"p AS (SELECT *, body_ok AND {complete} AS complete FROM p1)")


CHECK_REGISTRATION_SQL = "WITH " + _probe_sql("/v1/check_registration", ["sn", "id"]) + """
SELECT request_id, CASE WHEN complete THEN 0 ELSE 10000 END AS code, sn, id,
       CASE WHEN complete THEN EXISTS (SELECT 1 FROM users u WHERE u.sn = p.sn AND u.user_id = p.id) END AS is_registered
FROM p
"""

PALM_IMAGES_SQL = "WITH " + _probe_sql("/v1/query_images", ["sn", "id"]) + """,
f AS (SELECT sn, user_id, name, image_left, image_right,
             row_number() OVER (PARTITION BY sn, user_id ORDER BY created_at NULLS LAST, id) AS rn FROM users),
j AS (SELECT p.*, f.name, f.image_left, f.image_right, f.sn IS NOT NULL AS hit
      FROM p LEFT JOIN f ON f.rn = 1 AND f.sn = p.sn AND f.user_id = p.id AND p.complete)
SELECT request_id, CASE WHEN NOT complete THEN 10000 WHEN NOT hit THEN 30006 ELSE 0 END AS code, sn, id,
       CASE WHEN complete AND hit THEN name END AS name,
       CASE WHEN complete AND hit THEN image_left END AS image_left,
       CASE WHEN complete AND hit THEN image_right END AS image_right
FROM j
"""

RESOLVE_IMPORT_URLS_SQL = "WITH " + _probe_sql("/v1/query_batch_import_path", ["sn"]) + """
SELECT request_id, CASE WHEN complete THEN 0 ELSE 10000 END AS code, p.sn,
       CASE WHEN complete THEN coalesce(s.batch_import_url, 'https://example.com/default_batch.csv') END AS url
FROM p LEFT JOIN system_info s ON s.sn = p.sn
"""


def _firmware_sql() -> str:
    from gatehouse.operators.devices import _newer_sql

    return "WITH " + _probe_sql("/v1/firmware_upgrade", ["sn", "version"]) + f""",
j AS (SELECT p.*, s.latest_firmware_version AS target, s.firmware_url FROM p LEFT JOIN system_info s ON s.sn = p.sn),
n AS (SELECT *, CASE WHEN target IS NULL THEN false ELSE {_newer_sql('target', 'version')} END AS need0 FROM j)
SELECT request_id, CASE WHEN complete THEN 0 ELSE 10000 END AS code, sn, version,
       CASE WHEN complete THEN need0 END AS need,
       CASE WHEN complete THEN (CASE WHEN need0 THEN firmware_url ELSE '' END) END AS url
FROM n
"""


FIRMWARE_UPGRADE_PLAN_SQL = _firmware_sql()
