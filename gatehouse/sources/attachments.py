"""Purchase-order attachments: upload manifests, lookups and deletes.

Upload requests carry a manifest of files. A request is accepted or rejected
whole: its first failing rule is found with array functions over the
manifest inside the row (no shuffle), and only then is the manifest exploded
into one catalogue row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.ids import uuid_from
from gatehouse.operators.people import lookup_by_keys
from gatehouse.sources.requests import parse_body, route_requests
from gatehouse.sources.tables import Tables

MAX_FILE_BYTES = 10 * 1024 * 1024
MAX_FILES, MAX_PROFILE_PICTURES = 10, 1
ALLOWED_TYPES = r"jpeg|jpg|png|gif|pdf|doc"
PROFILE_REMARK = "Profile picture"
ATTACHMENT_COLUMNS = ["id", "purchase_order_id", "uploaded_by", "file_url", "file_type", "remarks"]


def _extension(name):
    lower = F.lower(name)
    return F.when(F.instr(lower, ".") > 0, F.substring_index(lower, ".", -1)).otherwise(F.lit(""))


def catalog_attachments(requests: DataFrame) -> DataFrame:
    """One row per manifest file (or one per request without files) with its reason."""
    parsed = parse_body(route_requests(requests, "POST", "/api/upload"), "POST /api/upload")
    files = F.col("b.files")
    n_files = F.size(F.filter(files, lambda f: f["field"] == "files"))
    n_pics = F.size(F.filter(files, lambda f: f["field"] == "pro_pic"))
    bad_type = F.exists(files, lambda f: ~F.coalesce(_extension(f["original_name"]).rlike(ALLOWED_TYPES), F.lit(False)))
    too_large = F.exists(files, lambda f: F.coalesce(f["size"].try_cast("double") > MAX_FILE_BYTES, F.lit(False)))
    order = F.col("b.purchase_order_id")
    reason = (
        F.when(~F.col("body_ok"), "bad_json")
        .when(F.col("actor_id").isNull(), "unauthenticated")
        .when(F.coalesce((n_files > MAX_FILES) | (n_pics > MAX_PROFILE_PICTURES), F.lit(False)), "too_many")
        .when(F.coalesce(bad_type, F.lit(False)), "bad_type")
        .when(F.coalesce(too_large, F.lit(False)), "too_large")
        .when(order.isNull() | (order == ""), "no_order")
        .when(F.coalesce(F.size(files), F.lit(0)) < 1, "no_files")
    )
    checked = parsed.select("request_id", "actor_id", F.col("b.remarks").alias("_remarks"), order.alias("_order"),
                            files.alias("_files"), reason.alias("reason"))
    exploded = checked.select("*", F.posexplode_outer("_files").alias("_pos", "f"))
    ok = F.col("reason").isNull()
    position = F.when(F.col("_pos").isNull(), F.lit(0)).otherwise(F.col("_pos") + 1).cast("int")
    remarks = F.when(F.col("f.field") == "pro_pic", F.lit(PROFILE_REMARK)).otherwise(
        F.when(F.col("_remarks") != "", F.col("_remarks")))
    return exploded.select(
        "request_id", position.alias("position"), "reason",
        F.when(ok, F.col("_order")).alias("purchase_order_id"), F.when(ok, F.col("actor_id")).alias("uploaded_by"),
        F.when(ok, F.col("f.path")).alias("file_url"), F.when(ok, F.col("f.mimetype")).alias("file_type"),
        F.when(ok, remarks).alias("remarks"),
    )


def catalogue_rows(outcomes: DataFrame) -> DataFrame:
    """New ``purchase_order_files`` rows for accepted files, with deterministic ids."""
    return outcomes.filter(F.col("reason").isNull() & (F.col("position") > 0)).select(
        uuid_from("purchase_order_files", "request_id", "position").alias("id"),
        "purchase_order_id", "uploaded_by", "file_url", "file_type", "remarks")


def lookup_attachments(files: DataFrame, keys: DataFrame | None) -> DataFrame:
    return lookup_by_keys(files, keys, "id", ATTACHMENT_COLUMNS[1:])


def delete_attachments(files: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes of attachment deletes in arrival order, and the surviving catalogue.

    Per attachment only the first authenticated request from its uploader
    deletes it; earlier requests from others are unauthorised, later ones
    find nothing. That is decided per id with one aggregate, not in sequence.
    """
    reqs = route_requests(requests, "DELETE", path_pattern=r"^/api/upload/[^/]+$").select(
        "request_id", "actor_id", F.regexp_extract("path", r"^/api/upload/([^/?]+)", 1).alias("id"))
    owned = files.select("id", "uploaded_by", "file_url", F.lit(True).alias("_here"))
    joined = reqs.join(owned, "id", "left")
    eligible = F.col("actor_id").isNotNull() & (F.col("actor_id") == F.col("uploaded_by"))
    w = Window.partitionBy("id")
    decided = joined.withColumn("_del", F.min(F.when(eligible, F.col("request_id"))).over(w))
    status = (F.when(F.col("actor_id").isNull(), "unauthenticated")
              .when(F.col("_here").isNull(), "not_found")
              .when(F.col("request_id") > F.col("_del"), "not_found")
              .when(F.col("request_id") == F.col("_del"), "deleted")
              .otherwise("unauthorised"))
    outcomes = decided.select("request_id", "id", status.alias("status"),
                              F.when(status == "deleted", F.col("file_url")).alias("purge_path"))
    gone = outcomes.filter(F.col("status") == "deleted").select("id")
    return outcomes, files.join(gone, "id", "left_anti")


# ---------------------------------------------------------------- jobs

def catalog_attachments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every upload, append accepted files to a catalogue copy, return outcomes."""
    from gatehouse.session import run_folder

    t = Tables(spark, tables_dir)
    outcomes = catalog_attachments(t.api_requests).checkpoint(eager=True)
    t.purchase_order_files.unionByName(catalogue_rows(outcomes)).write.parquet(run_folder(spark, "attachments"))
    return outcomes


def lookup_attachments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attachments named by delete calls, and every stored one."""
    t = Tables(spark, tables_dir)
    asked = route_requests(t.api_requests, "DELETE", path_pattern=r"^/api/upload/[^/]+$").select(
        F.regexp_extract("path", r"^/api/upload/([^/?]+)", 1).alias("key"))
    keys = asked.unionByName(t.purchase_order_files.select(F.col("id").alias("key")))
    return lookup_attachments(t.purchase_order_files, keys)


def delete_attachments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every delete; write the survivors and the paths to purge (no file is removed)."""
    from gatehouse.session import run_folder

    t = Tables(spark, tables_dir)
    outcomes, survivors = delete_attachments(t.purchase_order_files, t.api_requests)
    outcomes = outcomes.checkpoint(eager=True)
    folder = run_folder(spark, "delete_attachments")
    survivors.write.parquet(f"{folder}/purchase_order_files")
    outcomes.filter(F.col("purge_path").isNotNull()).select("purge_path").write.parquet(f"{folder}/purge")
    return outcomes


_OBJ = "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"

CATALOG_ATTACHMENTS_SQL = f"""
WITH r0 AS (SELECT DISTINCT request_id, actor_id, body FROM api_requests WHERE method = 'POST' AND path = '/api/upload'),
r1 AS (SELECT *, {_OBJ} AS ok FROM r0),
r2 AS (SELECT request_id, actor_id, ok,
              CASE WHEN ok THEN body->>'$.purchase_order_id' END AS po,
              CASE WHEN ok THEN body->>'$.remarks' END AS remarks,
              CASE WHEN ok AND json_type(body, '$.files') = 'ARRAY' THEN
                CAST(body->'$.files' AS STRUCT(field VARCHAR, original_name VARCHAR, mimetype VARCHAR, size VARCHAR, path VARCHAR)[])
              END AS files FROM r1),
r3 AS (SELECT *, CASE
         WHEN NOT ok THEN 'bad_json'
         WHEN actor_id IS NULL THEN 'unauthenticated'
         WHEN coalesce(len(list_filter(files, lambda f: f.field = 'files')) > 10
                       OR len(list_filter(files, lambda f: f.field = 'pro_pic')) > 1, false) THEN 'too_many'
         WHEN coalesce(len(list_filter(files, lambda f: NOT coalesce(regexp_matches(
                CASE WHEN strpos(lower(f.original_name), '.') > 0 THEN split_part(lower(f.original_name), '.', -1) ELSE '' END,
                'jpeg|jpg|png|gif|pdf|doc'), false))) > 0, false) THEN 'bad_type'
         WHEN coalesce(len(list_filter(files, lambda f: coalesce(TRY_CAST(f.size AS DOUBLE) > 10485760, false))) > 0, false)
              THEN 'too_large'
         WHEN po IS NULL OR po = '' THEN 'no_order'
         WHEN coalesce(len(files), 0) < 1 THEN 'no_files' END AS reason FROM r2),
e AS (SELECT r3.*, u.f, u.pos FROM r3 LEFT JOIN LATERAL (
        SELECT unnest(files) AS f, generate_subscripts(files, 1) AS pos) u ON true)
SELECT request_id, CAST(coalesce(pos, 0) AS INTEGER) AS position, reason,
       CASE WHEN reason IS NULL THEN po END AS purchase_order_id,
       CASE WHEN reason IS NULL THEN actor_id END AS uploaded_by,
       CASE WHEN reason IS NULL THEN f.path END AS file_url,
       CASE WHEN reason IS NULL THEN f.mimetype END AS file_type,
       CASE WHEN reason IS NULL THEN (CASE WHEN f.field = 'pro_pic' THEN 'Profile picture' ELSE nullif(remarks, '') END) END
         AS remarks
FROM e
"""

LOOKUP_ATTACHMENTS_SQL = """
WITH k AS (SELECT DISTINCT key FROM (
  SELECT regexp_extract(path, '^/api/upload/([^/?]+)', 1) AS key FROM api_requests
  WHERE method = 'DELETE' AND regexp_matches(split_part(path, '?', 1), '^/api/upload/[^/]+$')
  UNION ALL SELECT id FROM purchase_order_files))
SELECT k.key, f.id IS NOT NULL AS found, f.purchase_order_id, f.uploaded_by, f.file_url, f.file_type, f.remarks
FROM k LEFT JOIN purchase_order_files f ON f.id = k.key
"""

DELETE_ATTACHMENTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, actor_id, regexp_extract(path, '^/api/upload/([^/?]+)', 1) AS id FROM api_requests
           WHERE method = 'DELETE' AND regexp_matches(split_part(path, '?', 1), '^/api/upload/[^/]+$')),
j AS (SELECT r.*, f.uploaded_by, f.file_url FROM r LEFT JOIN purchase_order_files f ON f.id = r.id),
d AS (SELECT *, min(CASE WHEN actor_id IS NOT NULL AND actor_id = uploaded_by THEN request_id END)
                  OVER (PARTITION BY id) AS del FROM j),
s AS (SELECT *, CASE WHEN actor_id IS NULL THEN 'unauthenticated' WHEN uploaded_by IS NULL THEN 'not_found'
                     WHEN request_id > del THEN 'not_found' WHEN request_id = del THEN 'deleted'
                     ELSE 'unauthorised' END AS status FROM d)
SELECT request_id, id, status, CASE WHEN status = 'deleted' THEN file_url END AS purge_path FROM s
"""
