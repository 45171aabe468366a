"""The landed request log: every call that reached the service, as sent.

Records are landed at least once, so copies share a ``request_id`` and are
identical; a scanner's retry is a new ``request_id`` and a new request. Jobs
select their route first (method and path reach the Parquet scan as pushed
filters), drop landed copies by ``request_id`` and parse the body against a
declared schema; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.sources.tables import Tables

UUID_SEGMENT = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
ID_SEGMENT = rf"(?<=/)({UUID_SEGMENT}|[0-9]+)(?=/|$)"

S = T.StringType()


def _body(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FILE_ITEM = _body(("field", S), ("original_name", S), ("mimetype", S), ("size", S), ("path", S))
HOLIDAY_ITEM = _body(("holiday_date", S), ("reason", S))

# Declared body schemas by route. Scalars are read as text so that a number
# sent where text is expected keeps its digits and can be validated.
BODY_SCHEMAS: dict[str, T.StructType] = {
    "POST /v1/connect": _body(("sn", S)),
    "POST /v1/pass_list": _body(("sn", S), ("name", S), ("id", S), ("type", S), ("device_date_time", S)),
    "POST /v1/device/updateStatus": _body(("sn", S), ("online_status", S), ("device_ip", S)),
    "POST /v1/check_registration": _body(("sn", S), ("id", S)),
    "POST /v1/query_images": _body(("sn", S), ("id", S)),
    "POST /v1/firmware_upgrade": _body(("sn", S), ("version", S)),
    "POST /v1/query_batch_import_path": _body(("sn", S)),
    "POST /v1/add": _body(("sn", S), ("id", S), ("name", S), ("image_left", S), ("image_right", S),
                          ("wiegand_flag", S), ("admin_auth", S)),
    "POST /v1/delete": _body(("sn", S), ("id", S)),
    "PUT /v1/connect/{id}": _body(("sn", S), ("device_name", S), ("device_ip", S), ("firmware_version", S),
                                  ("online_status", S)),
    "POST /api/group": _body(("group_name", S), ("description", S), ("device_id", S)),
    "PUT /api/group/{id}": _body(("group_name", S), ("description", S), ("is_active", S), ("device_id", S)),
    "POST /api/group/members": _body(("group_id", S), ("user_id", S)),
    "PUT /api/group/members/{id}": _body(("is_allowed", S), ("user_id", S)),
    "POST /api/group/add-group": _body(("user_id", S), ("group_ids", T.ArrayType(S))),
    "POST /api/group/rules": _body(("group_id", S), ("rule_name", S), ("days", T.ArrayType(S)), ("start_time", S),
                                   ("end_time", S), ("allow_cross_midnight", S), ("is_active", S)),
    "PUT /api/group/rules/{id}": _body(("group_id", S), ("rule_name", S), ("days", T.ArrayType(S)), ("start_time", S),
                                       ("end_time", S), ("allow_cross_midnight", S), ("is_active", S)),
    "POST /api/holiday": HOLIDAY_ITEM,
    "POST /api/holiday/bulk": _body(("holidays", T.ArrayType(HOLIDAY_ITEM))),
    "PUT /api/holiday/{id}": HOLIDAY_ITEM,
    "POST /api/attendance-settings": _body(("work_start_time", S), ("work_end_time", S),
                                           ("weekly_holidays", T.ArrayType(S))),
    "POST /api/auth": _body(("name", S), ("email", S), ("role", S)),
    "PUT /api/users/update-permission/{id}": _body(("wiegand_flag", S)),
    "PUT /api/users/update-user/{id}": _body(("name", S)),
    "POST /api/upload": _body(("purchase_order_id", S), ("remarks", S), ("files", T.ArrayType(FILE_ITEM))),
}


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(body: Column) -> Column:
    """True when ``body`` is one JSON object and nothing else (NULL bodies are not).

    Spark's readers stop at the object's end and let some text pass that is
    not JSON, each in its own way, so a body must satisfy three of them: parsed
    strictly it gives fields, in an array it is the only item, and between two
    fields of another object it leaves those two alone.
    """
    fields = F.from_json(body, "map<string,string>", STRICT_JSON)
    items = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    inside = F.json_object_keys(F.concat(F.lit('{"k":'), body, F.lit(',"z":0}')))
    return F.coalesce(F.json_object_keys(body).isNotNull() & fields.isNotNull() & (items == 1)
                      & (inside == F.array(F.lit("k"), F.lit("z"))), F.lit(False))


def body_has(body: Column, field: str) -> Column:
    """Whether the object names ``field`` at all (present, even if null)."""
    return F.coalesce(F.array_contains(F.json_object_keys(body), field), F.lit(False))


def field_type(body: Column, field: str) -> Column:
    """The JSON type of a top-level field: ``STRING``, ``BIGINT``, ``BOOLEAN``,
    ``VOID`` (null), ``ARRAY<...>``, ``OBJECT<...>``, ``DECIMAL(...)``, or NULL
    when the field is absent."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(body), f"$.{field}", "variant"))


def is_string_field(body: Column, field: str) -> Column:
    return F.coalesce(field_type(body, field) == "STRING", F.lit(False))


def is_integer_field(body: Column, field: str) -> Column:
    return F.coalesce(field_type(body, field).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False))


def is_boolean_field(body: Column, field: str) -> Column:
    return F.coalesce(field_type(body, field) == "BOOLEAN", F.lit(False))


def route_of(method: Column, path: Column) -> Column:
    bare = F.regexp_replace(path, r"\?.*$", "")
    return F.concat_ws(" ", method, F.regexp_replace(bare, ID_SEGMENT, "{id}"))


def path_id(path: Column) -> Column:
    bare = F.regexp_replace(path, r"\?.*$", "")
    found = F.regexp_extract(bare, ID_SEGMENT, 1)
    return F.when(found != "", found)


def query_param(path: Column, name: str) -> Column:
    """A query-string parameter, NULL when absent."""
    q = F.when(F.instr(path, "?") > 0, F.regexp_replace(path, r"^[^?]*\?", ""))
    value = F.regexp_extract(q, rf"(?:^|&){name}=([^&]*)", 1)
    return F.when(q.rlike(rf"(?:^|&){name}="), value)


def route_requests(requests: DataFrame, method: str, path: str | None = None, path_pattern: str | None = None) -> DataFrame:
    """Requests of one route, one row per ``request_id``.

    An exact ``path`` is pushed to the Parquet scan; ``path_pattern`` (a
    regular expression over the path without its query) selects routes with
    ids in them.
    """
    df = requests.filter(F.col("method") == method)
    if path is not None:
        df = df.filter(F.col("path") == path)
    if path_pattern is not None:
        df = df.filter(F.regexp_replace("path", r"\?.*$", "").rlike(path_pattern))
    return df.dropDuplicates(["request_id"])


def parse_body(df: DataFrame, route: str, alias: str = "b") -> DataFrame:
    """Add ``body_ok`` and the body parsed against the route's declared schema."""
    ok = is_json_object(F.col("body"))
    parsed = F.when(ok, F.from_json(F.col("body"), BODY_SCHEMAS[route]))
    return df.withColumn("body_ok", ok).withColumn(alias, parsed)


def split_request_log(requests: DataFrame) -> DataFrame:
    """Every distinct request classified by route, with its id, query and body check."""
    landed = requests.dropDuplicates(["request_id"])
    return landed.select(
        "request_id", "received_at",
        route_of(F.col("method"), F.col("path")).alias("route"),
        path_id(F.col("path")).alias("path_id"),
        F.when(F.instr("path", "?") > 0, F.expr("substring(path, instr(path, '?') + 1)")).alias("query"),
        is_json_object(F.col("body")).alias("body_ok"),
    )


def write_request_tables(spark: SparkSession, requests: DataFrame, folder: str) -> None:
    """One Parquet table per known route with its declared body schema.

    Records whose body does not parse go to ``quarantine`` with their raw
    body; routes without a declared schema keep the raw body.
    """
    classified = requests.dropDuplicates(["request_id"]).withColumn("route", route_of(F.col("method"), F.col("path")))
    classified = classified.withColumn("path_id", path_id(F.col("path"))).withColumn(
        "body_ok", is_json_object(F.col("body"))).checkpoint(eager=True)
    classified.filter(~F.col("body_ok")).write.mode("overwrite").partitionBy("route").parquet(f"{folder}/quarantine")
    good = classified.filter(F.col("body_ok"))
    for route, schema in BODY_SCHEMAS.items():
        name = route.replace(" ", "_").replace("/", "_").replace("{id}", "id").strip("_")
        (good.filter(F.col("route") == route)
         .select("request_id", "received_at", "path", "path_id", "client_ip", "actor_id",
                 F.from_json("body", schema).alias("body"))
         .write.mode("overwrite").parquet(f"{folder}/routes/{name}"))
    known = list(BODY_SCHEMAS)
    (good.filter(~F.col("route").isin(known)).write.mode("overwrite").partitionBy("route")
     .parquet(f"{folder}/routes/other"))


# ---------------------------------------------------------------- jobs

def split_request_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify the whole log, write per-route tables, return the classification."""
    from gatehouse.session import run_folder

    t = Tables(spark, tables_dir)
    write_request_tables(spark, t.api_requests, run_folder(spark, "requests"))
    return split_request_log(t.api_requests)


SPLIT_REQUEST_LOG_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM api_requests),
p AS (SELECT *, string_split(split_part(path, '?', 1), '/') AS segs FROM d),
q AS (SELECT *, list_transform(segs, lambda s: regexp_full_match(s,
         '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9]+')) AS hit FROM p)
SELECT request_id, received_at,
       method || ' ' || array_to_string(list_transform(list_zip(segs, hit), lambda x: CASE WHEN x[2] THEN '{id}' ELSE x[1] END), '/') AS route,
       list_filter(segs, lambda s: regexp_full_match(s,
         '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9]+'))[1] AS path_id,
       CASE WHEN strpos(path, '?') > 0 THEN substr(path, strpos(path, '?') + 1) END AS query,
       (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS body_ok
FROM q
"""
