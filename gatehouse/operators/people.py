"""People: user listings, the cross-device person directory and lookups.

A ``users`` row is an enrolment (a person on one device) or a login account.
Listings are paged top-k plans; the per-row extras (a person's devices, a
row's group memberships) are computed only for the rows of the page, so the
expensive joins touch at most ``limit`` keys however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.arrays import sort_structs
from gatehouse.functions.text import equals_if_given, search_any, where
from gatehouse.plans.paging import clamp_page, order_by, ranked_page, ranked_page_per_key
from gatehouse.sources.tables import Tables

USER_LIST_COLUMNS = ["id", "name", "email", "role", "sn", "user_id", "wiegand_flag", "admin_auth", "created_at", "updated_at"]
USER_SORTS = ["name", "email", "role", "sn", "user_id", "updated_at", "created_at"]
DIRECTORY_DEVICE_FIELDS = ["id", "sn", "device_name", "device_ip", "online_status", "last_connect_time", "firmware_version"]


def search_users(users: DataFrame, search=None, role=None, sn=None, user_id=None, page=None, limit=None,
                 sort_by=None, order=None) -> DataFrame:
    """The user listing without images, with the true filtered total."""
    rows = where(users.select(*USER_LIST_COLUMNS), [
        search_any(["name", "email"], search),
        equals_if_given("role", role), equals_if_given("sn", sn), equals_if_given("user_id", user_id),
    ])
    keys = order_by(sort_by, order, USER_SORTS, "created_at")
    return ranked_page(rows, keys, clamp_page(page, limit, 10)).select("position", *USER_LIST_COLUMNS, "total")


def user_group_rollup(users: DataFrame, members: DataFrame, groups: DataFrame, search=None, role=None, sn=None,
                      user_id=None, page=None, limit=None, sort_by=None, order=None) -> DataFrame:
    """The user listing page with each row's memberships.

    ``group_count`` counts distinct group ids, dangling ones included;
    ``groups`` lists memberships whose group exists, by name then membership
    id, with the membership id as ``group_id`` and the group id as
    ``common_group``.
    """
    listing = search_users(users, search, role, sn, user_id, page, limit, sort_by, order)
    ids = listing.select("id")
    # The page holds at most 100 ids: broadcast it to cut memberships down first.
    mine = members.select(F.col("id").alias("membership_id"), "group_id", F.col("user_id").alias("id")).join(
        F.broadcast(ids), "id", "left_semi"
    )
    names = groups.select(F.col("id").alias("group_id"), "group_name", F.lit(True).alias("_exists"))
    joined = mine.join(names, "group_id", "left")
    element = F.struct(
        F.col("membership_id").alias("group_id"), F.col("group_id").alias("common_group"), F.col("group_name").alias("group_name"),
    )
    agg = joined.groupBy("id").agg(
        F.count_distinct("group_id").alias("group_count"),
        sort_structs(F.collect_list(F.when(F.col("_exists"), element)), ["group_name", "group_id"]).alias("_groups"),
    )
    shaped = F.col("_groups")
    empty = F.array().cast("array<struct<group_id:string,common_group:string,group_name:string>>")
    return listing.join(agg, "id", "left").select(
        "position", *USER_LIST_COLUMNS, "total",
        F.coalesce("group_count", F.lit(0)).cast("bigint").alias("group_count"),
        F.coalesce(shaped, empty).alias("groups"),
    )


def person_directory(users: DataFrame, devices: DataFrame, search=None, role=None, page=None, limit=None,
                     sort_by=None, order=None) -> DataFrame:
    """One row per person: their newest passing enrolment and all their devices."""
    cols = ["master_user_id", "id", "name", "email", "role", "sn", "user_id", "created_at"]
    people = users.filter(F.col("master_user_id").isNotNull())
    passing = where(people.select(*cols), [search_any(["name", "email"], search), equals_if_given("role", role)])
    w = Window.partitionBy("master_user_id").orderBy(F.col("created_at").desc_nulls_first(), F.col("id").asc())
    # rn == 1 lets Spark keep only each person's top row before the shuffle.
    chosen = passing.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    keys = order_by(sort_by, order, ["name", "email", "role", "created_at"], "created_at", tie="master_user_id")
    listing = ranked_page(chosen, keys, clamp_page(page, limit, 20))
    persons = listing.select("master_user_id")
    their_sns = people.select("master_user_id", "sn").join(F.broadcast(persons), "master_user_id", "left_semi").dropDuplicates()
    devs = devices.select(*DIRECTORY_DEVICE_FIELDS)
    element = F.struct(*[F.col(c) for c in DIRECTORY_DEVICE_FIELDS])
    per_person = their_sns.join(devs, "sn").groupBy("master_user_id").agg(
        F.collect_set(element).alias("devices")
    )
    empty = F.array().cast(
        "array<struct<id:string,sn:string,device_name:string,device_ip:string,online_status:smallint,"
        "last_connect_time:timestamp_ntz,firmware_version:string>>"
    )
    by_sn = sort_structs(F.coalesce("devices", empty), ["sn", "id"])
    return listing.join(per_person, "master_user_id", "left").select(
        "position", *cols, by_sn.alias("devices"), "total"
    )


def device_enrolments(devices: DataFrame, users: DataFrame, device_ids: DataFrame, search=None, role=None,
                      page=None, limit=None) -> DataFrame:
    """People enrolled on each requested device, searched and paged per device."""
    wanted = device_ids.select(F.col("key").alias("device_id")).dropDuplicates()
    devs = devices.select(F.col("id").alias("device_id"), "sn", "device_name").join(wanted, "device_id", "left_semi")
    rows = where(users.select("id", "name", "email", "user_id", "role", "sn", "created_at"), [
        search_any(["name", "email", "user_id"], search), equals_if_given("role", role),
    ])
    joined = rows.join(devs, "sn")
    order = [F.col("created_at").desc_nulls_first(), F.col("id").asc()]
    paged = ranked_page_per_key(joined, "device_id", order, clamp_page(page, limit, 10))
    return paged.select("device_id", "position", "total", "id", "name", "email", "user_id", "role", "sn",
                        "device_name", "created_at")


def device_sync_list(users: DataFrame, sns: DataFrame) -> DataFrame:
    """Badges and permission flags enrolled on each requested scanner."""
    wanted = sns.select("sn").dropDuplicates()
    return users.join(wanted, "sn", "left_semi").select(
        "sn", F.col("user_id").alias("id"), "wiegand_flag", "admin_auth"
    )


def lookup_by_keys(table: DataFrame, keys: DataFrame | None, key_col: str, columns: list[str]) -> DataFrame:
    """Each distinct key with ``found`` and the row's columns; all rows without keys."""
    if keys is None or keys.isEmpty():
        return table.select(F.col(key_col).alias("key"), F.lit(True).alias("found"), *columns)
    wanted = keys.select("key").dropDuplicates()
    right = table.select(F.col(key_col).alias("key"), F.lit(True).alias("_hit"), *columns)
    return wanted.join(right, "key", "left").select("key", F.coalesce("_hit", F.lit(False)).alias("found"), *columns)


def lookup_users(users: DataFrame, keys: DataFrame | None) -> DataFrame:
    cols = ["name", "email", "role", "sn", "user_id", "master_user_id", "wiegand_flag", "admin_auth", "created_at", "updated_at"]
    return lookup_by_keys(users, keys, "id", cols)


# ---------------------------------------------------------------- jobs

def search_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff and guards whose name or email contains "an", sorted by name."""
    return search_users(Tables(spark, tables_dir).users, search=" an ", role="staff", page=1, limit=50,
                        sort_by="name", order="asc")


def user_group_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return user_group_rollup(t.users, t.group_users, t.access_groups, page=1, limit=100, sort_by="created_at",
                             order="desc")


def person_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return person_directory(t.users, t.devices, search="e", page=2, limit=100, sort_by="name", order="asc")


def device_enrolments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device's enrolments (plus ids that dangle from groups), first page."""
    t = Tables(spark, tables_dir)
    ids = t.devices.select(F.col("id").alias("key")).unionByName(t.access_groups.select(F.col("device_id").alias("key")))
    return device_enrolments(t.devices, t.users, ids, page=1, limit=15)


def device_sync_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return device_sync_list(t.users, t.devices.select("sn"))


def lookup_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users named by memberships and attachments, dangling ones included."""
    t = Tables(spark, tables_dir)
    keys = t.group_users.select(F.col("user_id").alias("key")).unionByName(
        t.purchase_order_files.select(F.col("uploaded_by").alias("key"))).filter(F.col("key").isNotNull())
    return lookup_users(t.users, keys)


# ------------------------------------------------- reference SQL (DuckDB)

SEARCH_USERS_SQL = """
WITH m AS (
  SELECT id, name, email, role, sn, user_id, wiegand_flag, admin_auth, created_at, updated_at FROM users
  WHERE (name ILIKE '%an%' OR email ILIKE '%an%') AND role = 'staff'),
r AS (SELECT row_number() OVER (ORDER BY name ASC NULLS LAST, id) AS position, *, count(*) OVER () AS total FROM m)
SELECT * FROM r WHERE position BETWEEN 1 AND 50
"""

USER_GROUP_ROLLUP_SQL = """
WITH r AS (
  SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position,
         id, name, email, role, sn, user_id, wiegand_flag, admin_auth, created_at, updated_at,
         count(*) OVER () AS total FROM users),
p AS (SELECT * FROM r WHERE position BETWEEN 1 AND 100),
g AS (
  SELECT gu.user_id,
         count(DISTINCT gu.group_id) AS group_count,
         list({'group_id': gu.id, 'common_group': ag.id, 'group_name': ag.group_name}
              ORDER BY ag.group_name NULLS LAST, gu.id) FILTER (WHERE ag.id IS NOT NULL) AS groups
  FROM group_users gu LEFT JOIN access_groups ag ON ag.id = gu.group_id
  GROUP BY gu.user_id)
SELECT p.*, coalesce(g.group_count, 0) AS group_count, coalesce(g.groups, []) AS groups
FROM p LEFT JOIN g ON g.user_id = p.id
"""

PERSON_DIRECTORY_SQL = """
WITH passing AS (
  SELECT master_user_id, id, name, email, role, sn, user_id, created_at,
         row_number() OVER (PARTITION BY master_user_id ORDER BY created_at DESC NULLS FIRST, id) AS rn
  FROM users WHERE master_user_id IS NOT NULL AND (name ILIKE '%e%' OR email ILIKE '%e%')),
chosen AS (SELECT * EXCLUDE (rn) FROM passing WHERE rn = 1),
ranked AS (SELECT row_number() OVER (ORDER BY name ASC NULLS LAST, master_user_id) AS position, *,
                  count(*) OVER () AS total FROM chosen),
page AS (SELECT * FROM ranked WHERE position BETWEEN 101 AND 200),
devs AS (
  SELECT s.master_user_id,
         list({'id': d.id, 'sn': d.sn, 'device_name': d.device_name, 'device_ip': d.device_ip,
               'online_status': d.online_status, 'last_connect_time': d.last_connect_time,
               'firmware_version': d.firmware_version} ORDER BY d.sn, d.id) AS devices
  FROM (SELECT DISTINCT master_user_id, sn FROM users WHERE master_user_id IS NOT NULL) s
  JOIN devices d ON d.sn = s.sn
  GROUP BY s.master_user_id)
SELECT page.position, page.master_user_id, page.id, page.name, page.email, page.role, page.sn, page.user_id,
       page.created_at, coalesce(devs.devices, []) AS devices, page.total
FROM page LEFT JOIN devs ON devs.master_user_id = page.master_user_id
"""

DEVICE_ENROLMENTS_SQL = """
WITH ids AS (SELECT id AS key FROM devices UNION SELECT device_id FROM access_groups),
d AS (SELECT id AS device_id, sn, device_name FROM devices WHERE id IN (SELECT key FROM ids)),
m AS (
  SELECT d.device_id, u.id, u.name, u.email, u.user_id, u.role, u.sn, d.device_name, u.created_at
  FROM users u JOIN d ON d.sn = u.sn),
r AS (SELECT row_number() OVER (PARTITION BY device_id ORDER BY created_at DESC NULLS FIRST, id) AS position,
             count(*) OVER (PARTITION BY device_id) AS total, * FROM m)
SELECT device_id, position, total, id, name, email, user_id, role, sn, device_name, created_at
FROM r WHERE position BETWEEN 1 AND 15
"""

DEVICE_SYNC_LIST_SQL = """
SELECT sn, user_id AS id, wiegand_flag, admin_auth FROM users WHERE sn IN (SELECT sn FROM devices)
"""

LOOKUP_USERS_SQL = """
WITH k AS (
  SELECT DISTINCT key FROM (SELECT user_id AS key FROM group_users UNION ALL SELECT uploaded_by FROM purchase_order_files)
  WHERE key IS NOT NULL)
SELECT k.key, u.id IS NOT NULL AS found, u.name, u.email, u.role, u.sn, u.user_id, u.master_user_id,
       u.wiegand_flag, u.admin_auth, u.created_at, u.updated_at
FROM k LEFT JOIN users u ON u.id = k.key
"""
