"""Changes to ``users``: enrolments, copies to other devices, accounts, edits, deletes.

Every check that depends on earlier requests is a "first valid request per
key wins" decision (a window per key), so a batch of any size is decided in
one pass, and the key windows spread over the cluster by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.changes.common import first_wins, last_given, path_requests, written
from gatehouse.functions.ids import uuid_from
from gatehouse.functions.text import non_empty
from gatehouse.sources.requests import body_has, is_json_object, parse_body, query_param, route_requests
from gatehouse.sources.tables import SCHEMAS, Tables

USER_COLUMNS = [f.name for f in SCHEMAS["users"].fields]
ROLES = ["admin", "superadmin", "inmate", "staff", "guard"]


def _filled(c) -> F.Column:
    return F.coalesce(non_empty(c), F.lit(False))


def _new_users(rows: DataFrame, values: dict[str, F.Column]) -> DataFrame:
    """Users rows built from ``values``, every other column NULL."""
    return rows.select(*[values.get(c, F.lit(None)).cast(f.dataType).alias(c)
                         for c, f in zip(USER_COLUMNS, SCHEMAS["users"].fields)])


def _enrolments(requests: DataFrame) -> DataFrame:
    """Enrolment requests with whether they are complete and fit the table."""
    r = parse_body(route_requests(requests, "POST", "/v1/add"), "POST /v1/add")
    def b(field: str) -> F.Column:
        return F.col(f"b.{field}")

    complete = F.col("body_ok") & _filled(b("sn")) & _filled(b("id")) & _filled(b("name")) & \
        _filled(b("image_left")) & _filled(b("image_right"))
    fits = ~(F.coalesce(F.char_length(b("sn")) > 50, F.lit(False)) | F.coalesce(F.char_length(b("name")) > 100, F.lit(False))
             | F.coalesce(F.char_length(b("id")) > 100, F.lit(False)))
    return r.select("*", b("sn").alias("sn"), b("id").alias("user_id"), complete.alias("_complete"), fits.alias("_fits"))


def enrolment_requests(requests: DataFrame) -> DataFrame:
    """Enrolments that are accepted if their badge is free on their device."""
    return _enrolments(requests).filter("_complete AND _fits").select("request_id", "received_at", "sn", "user_id", "b")


def enrolment_rows(accepted: DataFrame) -> DataFrame:
    """The users rows that accepted enrolments add."""
    def b(field: str) -> F.Column:
        return F.col(f"b.{field}")

    id_ = uuid_from("users", "request_id")
    return _new_users(accepted, {
        "id": id_, "name": b("name"), "sn": F.col("sn"), "user_id": F.col("user_id"), "master_user_id": id_,
        "role": F.lit("inmate"), "image_left": b("image_left"), "image_right": b("image_right"),
        "wiegand_flag": F.coalesce(b("wiegand_flag").try_cast("int"), F.lit(0)),
        "admin_auth": F.coalesce(b("admin_auth").try_cast("int"), F.lit(0)),
        "created_at": F.col("received_at"), "updated_at": F.col("received_at"),
    })


def enroll_users(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scanner enrolments: outcomes and the users table afterwards."""
    r = _enrolments(requests)
    enrolled = users.select("sn", "user_id").dropDuplicates().withColumn("_exists", F.lit(True))
    r = r.join(enrolled, ["sn", "user_id"], "left")
    r = first_wins(r, ["sn", "user_id"], F.col("_complete") & F.col("_fits") & F.col("_exists").isNull())
    reason = (F.when(~F.col("_complete"), "missing_fields")
              .when(F.col("_exists") | F.coalesce(F.col("request_id") > F.col("_first_rid"), F.lit(False)), "already_registered")
              .when(~F.col("_fits"), "insert_failed"))
    new_id = uuid_from("users", "request_id")
    decided = r.withColumn("reason", reason).withColumn("id", F.when(F.col("reason").isNull(), new_id))
    outcomes = decided.select("request_id", F.when(F.col("reason").isNull(), 0).otherwise(1).alias("code"), "reason",
                              "id", "sn", "user_id")
    added = enrolment_rows(decided.filter(F.col("reason").isNull()))
    return outcomes, users.select(*USER_COLUMNS).unionByName(added)


def _accounts(requests: DataFrame) -> DataFrame:
    r = parse_body(route_requests(requests, "POST", "/api/auth"), "POST /api/auth")
    valid = F.col("body_ok") & _filled(F.col("b.name")) & _filled(F.col("b.email")) & \
        F.coalesce(F.col("b.role").isin(*ROLES), F.lit(False))
    return r.select("*", F.col("b.email").alias("email"), valid.alias("_valid"))


def account_requests(requests: DataFrame) -> DataFrame:
    """Registrations that are accepted if their email is free."""
    return _accounts(requests).filter("_valid").select("request_id", "received_at", "email", "b")


def account_rows(accepted: DataFrame) -> DataFrame:
    """The users rows that accepted registrations add."""
    return _new_users(accepted, {
        "id": uuid_from("users", "request_id"), "name": F.col("b.name"), "email": F.col("email"), "role": F.col("b.role"),
        "wiegand_flag": F.lit(0), "admin_auth": F.lit(0), "created_at": F.col("received_at"),
        "updated_at": F.col("received_at"),
    })


def import_accounts(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Login accounts from registration requests; credentials are never stored."""
    r = _accounts(requests)
    taken = users.select("email").filter(F.col("email").isNotNull()).dropDuplicates().withColumn("_taken", F.lit(True))
    r = first_wins(r.join(taken, "email", "left"), ["email"], F.col("_valid") & F.col("_taken").isNull())
    status = F.when(~F.col("_valid"), "invalid").when(F.col("_first"), "created").otherwise("email_taken")
    decided = r.withColumn("status", status).withColumn(
        "id", F.when(F.col("status") == "created", uuid_from("users", "request_id")))
    added = account_rows(decided.filter(F.col("status") == "created"))
    return decided.select("request_id", "status", "email", "id"), users.select(*USER_COLUMNS).unionByName(added)


def replicate_requests(requests: DataFrame) -> DataFrame:
    """``(request_id, received_at, source, position, device_id)``: each listed device of requests to copy an enrolment."""
    r = parse_body(route_requests(requests, "POST", "/api/group/add-group"), "POST /api/group/add-group").filter("body_ok")
    return r.select("request_id", "received_at", F.col("b.user_id").alias("source"), F.posexplode("b.group_ids").alias("_pos", "device_id")).withColumn(
        "position", F.col("_pos") + 1).drop("_pos")


def replicate_enrolments(users: DataFrame, devices: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Copy a person's enrolment to many devices; whole-request checks first."""
    r = parse_body(route_requests(requests, "POST", "/api/group/add-group"), "POST /api/group/add-group")
    ids = F.col("b.group_ids")
    has_list = F.col("body_ok") & F.coalesce(F.size(ids) > 0, F.lit(False))
    r = r.select("request_id", "received_at", "body_ok", F.col("b.user_id").alias("source"), ids.alias("ids"),
                 has_list.alias("_list"))
    src = users.select(F.col("id").alias("source"), F.lit(True).alias("_src"))
    r = r.join(src, "source", "left")
    rows = r.select("*", F.posexplode_outer(F.when(F.col("_list"), F.col("ids"))).alias("_pos", "device_id"))
    rows = rows.withColumn("position", F.when(F.col("_list"), F.col("_pos") + 1).otherwise(F.lit(0)).cast("int"))
    devs = devices.select(F.col("id").alias("device_id"), F.col("sn").alias("device_sn"))
    rows = rows.join(devs, "device_id", "left")
    per_request = Window.partitionBy("request_id")
    unknown = F.max(F.when(F.col("_list") & F.col("device_sn").isNull(), 1).otherwise(0)).over(per_request) > 0
    rows = rows.withColumn("_unknown", unknown)
    rows = rows.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("request_id", "device_id")))
    rows = rows.withColumn("_twice", F.max(F.when(F.col("_list") & (F.col("_n") > 1), 1).otherwise(0)).over(per_request) > 0)
    fail = (F.when(~F.col("_list") | F.col("source").isNull(), "invalid")
            .when(F.col("_src").isNull(), "user_not_found")
            .when(F.col("_unknown"), "device_not_found")
            .when(F.col("_twice"), "duplicate_device"))
    rows = rows.withColumn("_fail", fail)
    master = users.select(F.col("id").alias("source"), F.col("master_user_id").alias("_master"))
    rows = rows.join(master, "source", "left")
    present = users.select(F.col("master_user_id").alias("_master"), F.col("sn").alias("device_sn")).filter(
        F.col("_master").isNotNull()).dropDuplicates().withColumn("_present", F.lit(True))
    rows = rows.join(present, ["_master", "device_sn"], "left")
    eligible = F.col("_fail").isNull() & F.col("_present").isNull() & F.col("_master").isNotNull()
    rows = first_wins(rows, ["_master", "device_sn"], eligible)
    copies = F.col("_fail").isNull() & (F.col("_master").isNull() | F.col("_first"))
    status = F.when(F.col("_fail").isNotNull(), F.col("_fail")).when(copies, "copied").otherwise("already_present")
    rows = rows.withColumn("status", status).withColumn(
        "new_id", F.when(F.col("status") == "copied", uuid_from("users", "request_id", "position")))
    outcomes = rows.select("request_id", "position", "device_id", "status",
                           F.when(F.col("_fail").isNull(), F.col("_master").isNull()).alias("null_master"), "new_id")
    made = rows.filter(F.col("status") == "copied").select("source", "new_id", "device_sn", "received_at")
    copied = users.select(*USER_COLUMNS).join(made, users["id"] == made["source"]).select(
        *[F.col("new_id").alias("id") if c == "id" else F.col("device_sn").alias("sn") if c == "sn"
          else F.col("received_at").alias(c) if c in ("created_at", "updated_at") else F.col(f"{c}")
          for c in USER_COLUMNS])
    return outcomes, users.select(*USER_COLUMNS).unionByName(copied)


def patch_users(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Permission and name edits on single users rows, in arrival order."""
    perm = path_requests(requests, "PUT", "/api/users/update-permission").withColumn("_kind", F.lit("permission"))
    name = path_requests(requests, "PUT", "/api/users/update-user").withColumn("_kind", F.lit("name"))
    reqs = perm.unionByName(name).withColumnRenamed("path_id", "id")
    body = F.col("body")
    sent_name = F.get_json_object(body, "$.name")
    ok = is_json_object(body)
    name_ok = _filled(sent_name) & F.coalesce(F.char_length(sent_name) <= 100, F.lit(False))
    current = users.select("id", F.col("name").alias("_name0"), F.col("wiegand_flag").alias("_flag0"),
                           F.col("updated_at").alias("_upd0"))
    r = reqs.join(current, "id", "left")
    status = (F.when(~F.col("_found"), "not_found")
              .when(~ok | ((F.col("_kind") == "name") & ~name_ok), "invalid").otherwise("applied"))
    found = users.select("id", F.lit(True).alias("_found"))
    r = r.join(found, "id", "left").withColumn("_found", F.coalesce("_found", F.lit(False)))
    r = r.withColumn("status", status)
    applied = F.col("status") == "applied"
    flag = F.get_json_object(body, "$.wiegand_flag").try_cast("int")
    r = r.withColumns({
        "_n": last_given(sent_name, applied & (F.col("_kind") == "name"), "id"),
        "_f": last_given(F.when(body_has(body, "wiegand_flag"), flag), applied & (F.col("_kind") == "permission"), "id"),
        "_u": last_given(F.col("received_at"), applied, "id"),
    })
    found_row = F.col("status") != "not_found"
    outcomes = r.select(
        "request_id", "id", "status",
        F.when(found_row, F.coalesce(F.col("_n.v"), F.col("_name0"))).alias("name"),
        F.when(found_row, F.when(F.col("_f").isNotNull(), F.col("_f.v")).otherwise(F.col("_flag0"))).alias("wiegand_flag"),
        F.when(found_row, F.when(F.col("_u").isNotNull(), F.col("_u.v")).otherwise(F.col("_upd0"))).alias("updated_at"),
    )
    final = r.filter(applied).groupBy("id").agg(F.max_by(F.struct("_n", "_f", "_u"), "request_id").alias("s"))
    table = users.select(*USER_COLUMNS).join(final, "id", "left").select(*[
        F.when(F.col("s._n").isNotNull(), F.col("s._n.v")).otherwise(F.col("name")).alias("name") if c == "name"
        else F.when(F.col("s._f").isNotNull(), F.col("s._f.v")).otherwise(F.col("wiegand_flag")).alias(c) if c == "wiegand_flag"
        else F.when(F.col("s._u").isNotNull(), F.col("s._u.v")).otherwise(F.col("updated_at")).alias(c) if c == "updated_at"
        else F.col(c) for c in USER_COLUMNS])
    return outcomes, table


def _badge_deletes(requests: DataFrame) -> DataFrame:
    r = parse_body(route_requests(requests, "POST", "/v1/delete"), "POST /v1/delete")
    complete = F.col("body_ok") & _filled(F.col("b.sn")) & _filled(F.col("b.id"))
    return r.select("request_id", F.col("b.sn").alias("sn"), F.col("b.id").alias("id"), complete.alias("_complete"))


def enrolment_deletes(requests: DataFrame) -> DataFrame:
    """``(sn, user_id, request_id)`` of complete deletes of a badge on a device."""
    return _badge_deletes(requests).filter("_complete").select("sn", F.col("id").alias("user_id"), "request_id")


def delete_enrolments(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scanner deletes of a badge's enrolments on a device."""
    r = _badge_deletes(requests)
    counts = users.groupBy("sn", F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("_rows"))
    r = first_wins(r.join(counts, ["sn", "id"], "left"), ["sn", "id"], F.col("_complete") & F.col("_rows").isNotNull())
    code = F.when(~F.col("_complete"), 10000).when(F.col("_first"), 0).otherwise(30006)
    outcomes = r.select("request_id", code.alias("code"), "sn", "id",
                        F.when(F.col("_first"), F.col("_rows")).otherwise(F.lit(0)).cast("bigint").alias("deleted"))
    gone = outcomes.filter(F.col("code") == 0).select("sn", F.col("id").alias("user_id"))
    return outcomes, users.select(*USER_COLUMNS).join(gone, ["sn", "user_id"], "left_anti").select(*USER_COLUMNS)


def _id_deletes(requests: DataFrame) -> DataFrame:
    plain = path_requests(requests, "DELETE", "/api/users").select("request_id", F.col("path_id").alias("id"),
                                                                   F.lit(True).alias("_named"))
    grouped = path_requests(requests, "DELETE", "/api/users/with-group").select(
        "request_id", F.col("path_id").alias("id"), F.lit(True).alias("_named"))
    member = path_requests(requests, "DELETE", "/api/group/members").select(
        "request_id", query_param(F.col("path"), "user_id").alias("id"))
    member = member.withColumn("_named", _filled(F.col("id")))
    return plain.unionByName(grouped).unionByName(member)


def user_deletes(requests: DataFrame) -> DataFrame:
    """``(id, request_id)`` of deletes that name a users row."""
    return _id_deletes(requests).filter("_named").select("id", "request_id")


def delete_users(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admin deletes by users id from the user and member routes, without cascade."""
    reqs = _id_deletes(requests)
    present = users.select("id", F.lit(True).alias("_here"))
    r = first_wins(reqs.join(present, "id", "left"), ["id"], F.col("_named") & F.coalesce("_here", F.lit(False)))
    status = F.when(~F.col("_named"), "invalid").when(F.col("_first"), "deleted").otherwise("not_found")
    outcomes = r.select("request_id", F.when(F.col("_named"), F.col("id")).alias("id"), status.alias("status"))
    gone = outcomes.filter(F.col("status") == "deleted").select("id")
    return outcomes, users.select(*USER_COLUMNS).join(gone, "id", "left_anti")


# ---------------------------------------------------------------- jobs

def _job(spark: SparkSession, name: str, outcomes: DataFrame, table: DataFrame) -> DataFrame:
    from gatehouse.session import run_folder

    folder = run_folder(spark, name)
    result = written(spark, outcomes, folder, "outcomes")
    written(spark, table, folder, "users")
    return result


def enroll_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _job(spark, "enroll_users", *enroll_users(t.users, t.api_requests))


def import_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _job(spark, "import_accounts", *import_accounts(t.users, t.api_requests))


def replicate_enrolments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _job(spark, "replicate_enrolments", *replicate_enrolments(t.users, t.devices, t.api_requests))


def patch_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _job(spark, "patch_users", *patch_users(t.users, t.api_requests))


def delete_enrolments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _job(spark, "delete_enrolments", *delete_enrolments(t.users, t.api_requests))


def delete_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _job(spark, "delete_users", *delete_users(t.users, t.api_requests))


# ------------------------------------------------- reference SQL (DuckDB)

_OBJ = "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"


def _uuid_sql(key: str) -> str:
    h = f"md5('users:' || {key})"
    return (f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-4' || substr({h}, 14, 3) || '-8' || "
            f"substr({h}, 18, 3) || '-' || substr({h}, 21, 12)")


def _field(f: str) -> str:
    return f"CASE WHEN {_OBJ} THEN body->>'$.{f}' END"


ENROLL_USERS_SQL = f"""
WITH r0 AS (SELECT DISTINCT request_id, received_at, body FROM api_requests WHERE method = 'POST' AND path = '/v1/add'),
r1 AS (SELECT request_id, {_OBJ} AS ok, {_field('sn')} AS sn, {_field('id')} AS id, {_field('name')} AS name,
              {_field('image_left')} AS il, {_field('image_right')} AS ir FROM r0),
r2 AS (SELECT *, ok AND coalesce(sn <> '', false) AND coalesce(id <> '', false) AND coalesce(name <> '', false)
                 AND coalesce(il <> '', false) AND coalesce(ir <> '', false) AS complete,
              NOT (coalesce(length(sn) > 50, false) OR coalesce(length(name) > 100, false) OR coalesce(length(id) > 100, false)) AS fits,
              EXISTS (SELECT 1 FROM users u WHERE u.sn = r1.sn AND u.user_id = r1.id) AS ex FROM r1),
r3 AS (SELECT *, min(CASE WHEN complete AND fits AND NOT ex THEN request_id END) OVER (PARTITION BY sn, id) AS first FROM r2),
r4 AS (SELECT *, CASE WHEN NOT complete THEN 'missing_fields'
                      WHEN ex OR coalesce(request_id > first, false) THEN 'already_registered'
                      WHEN NOT fits THEN 'insert_failed' END AS reason FROM r3)
SELECT request_id, CASE WHEN reason IS NULL THEN 0 ELSE 1 END AS code, reason,
       CASE WHEN reason IS NULL THEN {_uuid_sql('CAST(request_id AS VARCHAR)')} END AS id, sn, id AS user_id
FROM r4
"""

IMPORT_ACCOUNTS_SQL = f"""
WITH r0 AS (SELECT DISTINCT request_id, body FROM api_requests WHERE method = 'POST' AND path = '/api/auth'),
r1 AS (SELECT request_id, {_OBJ} AS ok, {_field('name')} AS name, {_field('email')} AS email, {_field('role')} AS role FROM r0),
r2 AS (SELECT *, ok AND coalesce(name <> '', false) AND coalesce(email <> '', false)
                 AND coalesce(role IN ('admin', 'superadmin', 'inmate', 'staff', 'guard'), false) AS valid,
              EXISTS (SELECT 1 FROM users u WHERE u.email = r1.email) AS taken FROM r1),
r3 AS (SELECT *, min(CASE WHEN valid AND NOT taken THEN request_id END) OVER (PARTITION BY email) AS first FROM r2),
r4 AS (SELECT *, CASE WHEN NOT valid THEN 'invalid' WHEN request_id = first THEN 'created' ELSE 'email_taken' END AS status FROM r3)
SELECT request_id, status, email, CASE WHEN status = 'created' THEN {_uuid_sql('CAST(request_id AS VARCHAR)')} END AS id FROM r4
"""

REPLICATE_ENROLMENTS_SQL = f"""
WITH r0 AS (SELECT DISTINCT request_id, received_at, body FROM api_requests WHERE method = 'POST' AND path = '/api/group/add-group'),
r1 AS (SELECT request_id, {_OBJ} AS ok, {_field('user_id')} AS source,
              CASE WHEN {_OBJ} AND json_type(body, '$.group_ids') = 'ARRAY' THEN json_extract_string(body, '$.group_ids[*]') END AS ids
       FROM r0),
r2 AS (SELECT *, ok AND coalesce(len(ids) > 0, false) AS list FROM r1),
e AS (SELECT r2.*, CASE WHEN list THEN i ELSE 0 END AS position, CASE WHEN list THEN ids[i] END AS device_id
      FROM r2, LATERAL (SELECT unnest(CASE WHEN list THEN range(1, CAST(len(ids) AS BIGINT) + 1) ELSE [0] END) AS i)),
d AS (SELECT e.*, dv.sn AS device_sn, count(*) OVER (PARTITION BY e.request_id, e.device_id) AS cnt
      FROM e LEFT JOIN devices dv ON dv.id = e.device_id),
f AS (SELECT d.*, max(CASE WHEN list AND device_sn IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY request_id) > 0 AS unknown,
             max(CASE WHEN list AND cnt > 1 THEN 1 ELSE 0 END) OVER (PARTITION BY request_id) > 0 AS twice FROM d),
g AS (SELECT f.*, src.master_user_id AS master,
             CASE WHEN NOT list OR source IS NULL THEN 'invalid' WHEN src.id IS NULL THEN 'user_not_found'
                  WHEN unknown THEN 'device_not_found' WHEN twice THEN 'duplicate_device' END AS fail
      FROM f LEFT JOIN users src ON src.id = f.source),
h AS (SELECT g.*, EXISTS (SELECT 1 FROM users u WHERE u.master_user_id = g.master AND u.sn = g.device_sn) AS present FROM g),
k AS (SELECT h.*, min(CASE WHEN fail IS NULL AND NOT present AND master IS NOT NULL THEN request_id END)
                    OVER (PARTITION BY master, device_sn) AS first FROM h),
s AS (SELECT k.*, CASE WHEN fail IS NOT NULL THEN fail WHEN master IS NULL OR request_id = first THEN 'copied'
                       ELSE 'already_present' END AS status FROM k)
SELECT request_id, CAST(position AS INTEGER) AS position, device_id, status,
       CASE WHEN fail IS NULL THEN master IS NULL END AS null_master,
       CASE WHEN status = 'copied' THEN {_uuid_sql("CAST(request_id AS VARCHAR) || ':' || CAST(position AS VARCHAR)")} END AS new_id
FROM s
"""

PATCH_USERS_SQL = f"""
WITH a AS (SELECT DISTINCT request_id, received_at, path, body FROM api_requests WHERE method = 'PUT'),
p AS (SELECT *, 'permission' AS kind,
             regexp_extract(split_part(path, '?', 1), '^/api/users/update-permission/([^/?]+)$', 1) AS id FROM a
      WHERE regexp_matches(split_part(path, '?', 1), '^/api/users/update-permission/[^/?]+$')
      UNION ALL
      SELECT *, 'name', regexp_extract(split_part(path, '?', 1), '^/api/users/update-user/([^/?]+)$', 1) FROM a
      WHERE regexp_matches(split_part(path, '?', 1), '^/api/users/update-user/[^/?]+$')),
j AS (SELECT p.*, u.id IS NOT NULL AS found, u.name AS name0, u.wiegand_flag AS flag0, u.updated_at AS upd0,
             {_OBJ} AS ok, {_field('name')} AS sent_name,
             CASE WHEN {_OBJ} THEN json_exists(body, '$.wiegand_flag') END AS has_flag,
             CASE WHEN {_OBJ} THEN TRY_CAST(body->>'$.wiegand_flag' AS INTEGER) END AS flag
      FROM p LEFT JOIN users u ON u.id = p.id),
s AS (SELECT *, CASE WHEN NOT found THEN 'not_found'
                     WHEN NOT ok OR (kind = 'name' AND NOT coalesce(sent_name <> '' AND length(sent_name) <= 100, false))
                          THEN 'invalid' ELSE 'applied' END AS status FROM j),
f AS (SELECT *,
        last_value(CASE WHEN status = 'applied' AND kind = 'name' THEN {{'v': sent_name}} END IGNORE NULLS) OVER w AS n,
        last_value(CASE WHEN status = 'applied' AND kind = 'permission' THEN {{'v': CASE WHEN has_flag THEN flag END}} END
                   IGNORE NULLS) OVER w AS fl,
        last_value(CASE WHEN status = 'applied' THEN {{'v': received_at}} END IGNORE NULLS) OVER w AS up
      FROM s WINDOW w AS (PARTITION BY id ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT request_id, id, status,
       CASE WHEN found THEN coalesce(n.v, name0) END AS name,
       CASE WHEN found THEN (CASE WHEN fl IS NOT NULL THEN fl.v ELSE flag0 END) END AS wiegand_flag,
       CASE WHEN found THEN (CASE WHEN up IS NOT NULL THEN up.v ELSE upd0 END) END AS updated_at
FROM f
"""

DELETE_ENROLMENTS_SQL = f"""
WITH r0 AS (SELECT DISTINCT request_id, body FROM api_requests WHERE method = 'POST' AND path = '/v1/delete'),
r1 AS (SELECT request_id, {_OBJ} AS ok, {_field('sn')} AS sn, {_field('id')} AS id FROM r0),
r2 AS (SELECT r1.*, ok AND coalesce(r1.sn <> '', false) AND coalesce(r1.id <> '', false) AS complete, c.n
       FROM r1 LEFT JOIN (SELECT sn, user_id, count(*) AS n FROM users GROUP BY 1, 2) c ON c.sn = r1.sn AND c.user_id = r1.id),
r3 AS (SELECT *, min(CASE WHEN complete AND n IS NOT NULL THEN request_id END) OVER (PARTITION BY sn, id) AS first FROM r2)
SELECT request_id, CASE WHEN NOT complete THEN 10000 WHEN request_id = first THEN 0 ELSE 30006 END AS code, sn, id,
       CAST(CASE WHEN request_id = first THEN n ELSE 0 END AS BIGINT) AS deleted
FROM r3
"""

DELETE_USERS_SQL = """
WITH a AS (SELECT DISTINCT request_id, path, split_part(path, '?', 1) AS bare FROM api_requests WHERE method = 'DELETE'),
b AS (SELECT request_id, regexp_extract(bare, '^/api/users/([^/?]+)$', 1) AS id, true AS named FROM a
      WHERE regexp_matches(bare, '^/api/users/[^/?]+$')
      UNION ALL
      SELECT request_id, regexp_extract(bare, '^/api/users/with-group/([^/?]+)$', 1), true FROM a
      WHERE regexp_matches(bare, '^/api/users/with-group/[^/?]+$')
      UNION ALL
      SELECT request_id, q, coalesce(q <> '', false) FROM (
        SELECT request_id, CASE WHEN strpos(path, '?') > 0 AND regexp_matches(split_part(path, '?', 2), '(^|&)user_id=')
                                THEN regexp_extract(split_part(path, '?', 2), '(^|&)user_id=([^&]*)', 2) END AS q
        FROM a WHERE regexp_matches(bare, '^/api/group/members/[^/?]+$'))),
c AS (SELECT b.*, min(CASE WHEN named AND id IN (SELECT id FROM users) THEN request_id END) OVER (PARTITION BY id) AS first FROM b)
SELECT request_id, CASE WHEN named THEN id END AS id,
       CASE WHEN NOT named THEN 'invalid' WHEN request_id = first THEN 'deleted' ELSE 'not_found' END AS status
FROM c
"""
