"""Access groups, memberships and rules: listings, rosters and sync lists.

A group controls one device through ``device_id``; when several groups name
the same device, the one with the lowest id is the device's group. Groups and
devices are dimension-sized and joined by size-checked broadcasts; the
membership and users tables grow with the data and are shuffle-joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.arrays import sort_structs
from gatehouse.functions.text import equals_if_given, search_any, where
from gatehouse.operators.people import lookup_by_keys
from gatehouse.plans.paging import clamp_page, order_by, ranked_page, ranked_page_per_key
from gatehouse.sources.tables import Tables

GROUP_COLUMNS = ["id", "group_name", "description", "is_active", "device_id", "created_at", "updated_at"]
RULE_COLUMNS = ["id", "group_id", "group_name", "rule_name", "days", "start_time", "end_time", "allow_cross_midnight",
                "is_active", "created_at", "updated_at"]


def search_groups(groups: DataFrame, search=None, is_active=None, page=None, limit=None, sort_by=None,
                  order=None) -> DataFrame:
    rows = where(groups.select(*GROUP_COLUMNS), [
        search_any(["group_name", "description"], search),
        None if is_active is None else F.col("is_active") == F.lit(bool(is_active)),
    ])
    keys = order_by(sort_by, order, ["group_name", "description", "is_active", "id", "updated_at", "created_at"],
                    "created_at")
    return ranked_page(rows, keys, clamp_page(page, limit, 10)).select("position", *GROUP_COLUMNS, "total")


def search_access_rules(rules: DataFrame, groups: DataFrame, search=None, is_active=None, page=None, limit=None,
                        sort_by=None, order=None) -> DataFrame:
    """Rules with their group's name, active group or not."""
    names = groups.select(F.col("id").alias("group_id"), "group_name")
    joined = rules.join(names, "group_id", "left").select(*RULE_COLUMNS)
    rows = where(joined, [
        search_any(["rule_name", "group_name"], search),
        None if is_active is None else F.col("is_active") == F.lit(bool(is_active)),
    ])
    keys = order_by(sort_by, order, ["rule_name", "start_time", "end_time", "created_at", "is_active", "group_name"],
                    "group_name", default_order="asc")
    return ranked_page(rows, keys, clamp_page(page, limit, 20)).select("position", *RULE_COLUMNS, "total")


def group_members(members: DataFrame, groups: DataFrame, users: DataFrame, search=None, group_id=None, role=None,
                  is_allowed=None, page=None, limit=None, sort_by=None, order=None) -> DataFrame:
    """Memberships with group and user names; members of inactive groups are kept."""
    active = groups.filter(F.col("is_active")).select(F.col("id").alias("group_id"), "group_name")
    people = users.select(F.col("id").alias("user_id"), "name", "email", "role")
    joined = (members.select("id", "group_id", "user_id", "is_allowed", "created_at")
              .join(active, "group_id", "left").join(people, "user_id", "left"))
    cols = ["id", "group_id", "user_id", "is_allowed", "created_at", "group_name", "name", "email", "role"]
    rows = where(joined.select(*cols), [
        search_any(["group_name", "name", "email"], search),
        equals_if_given("group_id", group_id), equals_if_given("role", role),
        None if is_allowed is None else F.col("is_allowed") == F.lit(bool(is_allowed)),
    ])
    keys = order_by(sort_by, order, ["group_name", "name", "email", "role", "is_allowed", "created_at"], "created_at")
    return ranked_page(rows, keys, clamp_page(page, limit, 20)).select("position", *cols, "total")


def group_devices(groups: DataFrame, devices: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Each requested group with the device it controls, ``[]`` when missing."""
    chosen = groups.select(*GROUP_COLUMNS)
    if ids is not None and not ids.isEmpty():
        chosen = chosen.join(ids.select(F.col("key").alias("id")).dropDuplicates(), "id", "left_semi")
    devs = devices.select(F.col("id").alias("device_id"), "device_name", "sn", "device_ip", "online_status")
    element = F.struct("device_id", "device_name", "sn", "device_ip", "online_status")
    # Keep a key that is never NULL so every group survives the aggregation.
    per_group = chosen.select("id", "device_id").join(devs, "device_id").groupBy("id").agg(
        F.collect_list(element).alias("devices"))
    empty = F.array().cast(
        "array<struct<device_id:string,device_name:string,sn:string,device_ip:string,online_status:smallint>>")
    return chosen.join(per_group, "id", "left").select(
        *GROUP_COLUMNS, sort_structs(F.coalesce("devices", empty), ["sn"]).alias("devices"))


def device_groups(devices: DataFrame, groups: DataFrame, sns: DataFrame) -> DataFrame:
    """Each distinct requested serial with its device and group, or a status.

    ``status`` is ``unknown_device`` (no device has exactly that serial),
    ``no_group`` (no group names the device) or ``ok`` with ``group_id``.
    """
    wanted = sns.select("sn").dropDuplicates()
    devs = devices.select(F.col("id").alias("device_id"), "sn")
    first_group = groups.filter(F.col("device_id").isNotNull()).groupBy("device_id").agg(F.min("id").alias("group_id"))
    found = wanted.join(devs, "sn", "left").join(first_group, "device_id", "left")
    status = (F.when(F.col("device_id").isNull(), "unknown_device")
              .when(F.col("group_id").isNull(), "no_group").otherwise("ok"))
    return found.select("sn", "device_id", "group_id", status.alias("status"))


def _members_of(resolved: DataFrame, members: DataFrame, users: DataFrame, user_cols: list[str]) -> DataFrame:
    ok = resolved.filter(F.col("status") == "ok").select("sn", "group_id")
    ms = members.select("group_id", F.col("user_id").alias("uid")).join(ok, "group_id")
    us = users.select(F.col("id").alias("uid"), *user_cols)
    return ms.join(us, "uid")


def group_sync_list(devices: DataFrame, groups: DataFrame, members: DataFrame, users: DataFrame, sns: DataFrame,
                    fallback_all: bool = False) -> DataFrame:
    """Badges of each requested scanner's group members, for syncing the scanner.

    With ``fallback_all`` a device without a group receives every users row,
    as the service's everyone-fallback did: that output is, by definition,
    one row per such device and users row.
    """
    resolved = device_groups(devices, groups, sns)
    flags = ["user_id", "wiegand_flag", "admin_auth"]
    ok = _members_of(resolved, members, users, flags).select(
        "sn", F.lit("ok").alias("status"), F.col("user_id").alias("id"), "wiegand_flag", "admin_auth")
    blank = resolved.filter(F.col("status") != "ok")
    if fallback_all:
        blank = blank.filter(F.col("status") == "unknown_device")
        # The group-less serials come from the request list, so the array is
        # bounded by it; each users row is expanded by it where it lies.
        serials = resolved.filter(F.col("status") == "no_group").select(F.sort_array(F.collect_set("sn"))).scalar()
        fallback = users.select(F.col("user_id").alias("id"), "wiegand_flag", "admin_auth", F.explode(serials).alias("sn"))
        ok = ok.unionByName(fallback.select("sn", F.lit("ok").alias("status"), "id", "wiegand_flag", "admin_auth"))
    none = blank.select("sn", "status", F.lit(None).cast("string").alias("id"),
                        F.lit(None).cast("int").alias("wiegand_flag"), F.lit(None).cast("int").alias("admin_auth"))
    return ok.unionByName(none)


def group_roster(devices: DataFrame, groups: DataFrame, members: DataFrame, users: DataFrame, sns: DataFrame,
                 search=None, sort_by=None, page=None, limit=None) -> DataFrame:
    """A page of each requested scanner's group members with names, flags and images."""
    resolved = device_groups(devices, groups, sns)
    cols = ["user_id", "name", "wiegand_flag", "admin_auth", "image_left", "image_right"]
    rows = _members_of(resolved, members, users, cols).withColumnRenamed("uid", "id")
    rows = where(rows, [search_any(["name", "user_id"], search)])
    column = sort_by if sort_by in ("user_id", "name") else "user_id"
    pg = clamp_page(page, limit, 10, None)
    paged = ranked_page_per_key(rows, "sn", [F.col(column).asc_nulls_last(), F.col("id").asc()], pg)
    member_cols = ["id", "user_id", "name", "wiegand_flag", "admin_auth", "image_left", "image_right"]
    ok = paged.select(
        "sn", F.lit("ok").alias("status"), "position", "total", *member_cols)
    blanks = resolved.filter(F.col("status") != "ok").select(
        "sn", "status", F.lit(0).cast("bigint").alias("position"), F.lit(0).cast("bigint").alias("total"),
        *[F.lit(None).cast("int" if c in ("wiegand_flag", "admin_auth") else "string").alias(c) for c in member_cols])
    return ok.unionByName(blanks)


def lookup_groups(groups: DataFrame, keys: DataFrame | None) -> DataFrame:
    return lookup_by_keys(groups, keys, "id", GROUP_COLUMNS[1:])


def lookup_access_rules(rules: DataFrame, groups: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Each distinct key with its active rule and the name of the rule's group; other rules are hidden."""
    names = groups.select(F.col("id").alias("group_id"), "group_name")
    named = rules.filter("is_active").join(names, "group_id", "left")
    return lookup_by_keys(named, keys, "id", ["group_id", "group_name", "rule_name", "days", "start_time", "end_time", "allow_cross_midnight",
                                              "is_active", "created_at", "updated_at"])


def lookup_memberships(members: DataFrame, groups: DataFrame, users: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Each distinct key with its membership, the name of its group if that is active, and its user."""
    names = groups.filter("is_active").select(F.col("id").alias("group_id"), "group_name")
    people = users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"), "email", "role")
    named = members.join(names, "group_id", "left").join(people, "user_id", "left")
    return lookup_by_keys(named, keys, "id", ["group_id", "group_name", "user_id", "user_name", "email", "role", "is_allowed", "created_at"])


# ---------------------------------------------------------------- jobs

def _serials(t: Tables) -> DataFrame:
    """Every registered serial plus serials that only scans mention."""
    return t.devices.select("sn").unionByName(t.device_access_logs.select("sn")).dropDuplicates()


def search_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_groups(Tables(spark, tables_dir).access_groups, search="a", is_active=True, page=1, limit=100,
                         sort_by="group_name", order="asc")


def search_access_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return search_access_rules(t.access_rules, t.access_groups, page=1, limit=100)


def group_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return group_members(t.group_users, t.access_groups, t.users, search="e", page=1, limit=100, sort_by="name",
                         order="asc")


def group_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return group_devices(t.access_groups, t.devices, None)


def group_sync_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return group_sync_list(t.devices, t.access_groups, t.group_users, t.users, _serials(t), fallback_all=False)


def group_roster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return group_roster(t.devices, t.access_groups, t.group_users, t.users, _serials(t), sort_by="name", page=1,
                        limit=20)


def lookup_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups named by memberships and rules, dangling ids included."""
    t = Tables(spark, tables_dir)
    keys = t.group_users.select(F.col("group_id").alias("key")).unionByName(
        t.access_rules.select(F.col("group_id").alias("key"))).filter(F.col("key").isNotNull())
    return lookup_groups(t.access_groups, keys)


def _with_unknown(table: DataFrame) -> DataFrame:
    """The table's ids and its groups' ids, of which the latter find nothing."""
    return table.select(F.col("id").alias("key")).unionByName(table.select(F.col("group_id").alias("key"))).filter("key IS NOT NULL")


def lookup_access_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored rules by id, with ids that name no rule among them."""
    t = Tables(spark, tables_dir)
    return lookup_access_rules(t.access_rules, t.access_groups, _with_unknown(t.access_rules))


def lookup_memberships_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored memberships by id, with ids that name no membership among them."""
    t = Tables(spark, tables_dir)
    return lookup_memberships(t.group_users, t.access_groups, t.users, _with_unknown(t.group_users))


# ------------------------------------------------- reference SQL (DuckDB)

SEARCH_GROUPS_SQL = """
WITH m AS (SELECT id, group_name, description, is_active, device_id, created_at, updated_at FROM access_groups
           WHERE (group_name ILIKE '%a%' OR description ILIKE '%a%') AND is_active = true),
r AS (SELECT row_number() OVER (ORDER BY group_name ASC NULLS LAST, id) AS position, *, count(*) OVER () AS total FROM m)
SELECT * FROM r WHERE position <= 100
"""

SEARCH_ACCESS_RULES_SQL = """
WITH m AS (SELECT r.id, r.group_id, g.group_name, r.rule_name, r.days, r.start_time, r.end_time,
                  r.allow_cross_midnight, r.is_active, r.created_at, r.updated_at
           FROM access_rules r LEFT JOIN access_groups g ON g.id = r.group_id),
r AS (SELECT row_number() OVER (ORDER BY group_name ASC NULLS LAST, id) AS position, *, count(*) OVER () AS total FROM m)
SELECT * FROM r WHERE position <= 100
"""

GROUP_MEMBERS_SQL = """
WITH m AS (
  SELECT gu.id, gu.group_id, gu.user_id, gu.is_allowed, gu.created_at, g.group_name, u.name, u.email, u.role
  FROM group_users gu
  LEFT JOIN access_groups g ON g.id = gu.group_id AND g.is_active
  LEFT JOIN users u ON u.id = gu.user_id
  WHERE g.group_name ILIKE '%e%' OR u.name ILIKE '%e%' OR u.email ILIKE '%e%'),
r AS (SELECT row_number() OVER (ORDER BY name ASC NULLS LAST, id) AS position, *, count(*) OVER () AS total FROM m)
SELECT * FROM r WHERE position <= 100
"""

GROUP_DEVICES_SQL = """
SELECT g.id, g.group_name, g.description, g.is_active, g.device_id, g.created_at, g.updated_at,
       coalesce((SELECT list({'device_id': d.id, 'device_name': d.device_name, 'sn': d.sn, 'device_ip': d.device_ip,
                              'online_status': d.online_status} ORDER BY d.sn)
                 FROM devices d WHERE d.id = g.device_id), []) AS devices
FROM access_groups g
"""

_RESOLVED_SQL = """
WITH s AS (SELECT DISTINCT sn FROM (SELECT sn FROM devices UNION ALL SELECT sn FROM device_access_logs)),
fg AS (SELECT device_id, min(id) AS group_id FROM access_groups WHERE device_id IS NOT NULL GROUP BY device_id),
res AS (SELECT s.sn, d.id AS device_id, fg.group_id,
               CASE WHEN d.id IS NULL THEN 'unknown_device' WHEN fg.group_id IS NULL THEN 'no_group' ELSE 'ok' END AS status
        FROM s LEFT JOIN devices d ON d.sn = s.sn LEFT JOIN fg ON fg.device_id = d.id)
"""

GROUP_SYNC_LIST_SQL = _RESOLVED_SQL + """
SELECT res.sn, 'ok' AS status, u.user_id AS id, u.wiegand_flag, u.admin_auth
FROM res JOIN group_users gu ON gu.group_id = res.group_id JOIN users u ON u.id = gu.user_id
WHERE res.status = 'ok'
UNION ALL
SELECT sn, status, NULL, NULL, NULL FROM res WHERE status <> 'ok'
"""

GROUP_ROSTER_SQL = _RESOLVED_SQL + """,
m AS (SELECT res.sn, u.id, u.user_id, u.name, u.wiegand_flag, u.admin_auth, u.image_left, u.image_right
      FROM res JOIN group_users gu ON gu.group_id = res.group_id JOIN users u ON u.id = gu.user_id
      WHERE res.status = 'ok'),
r AS (SELECT row_number() OVER (PARTITION BY sn ORDER BY name ASC NULLS LAST, id) AS position,
             count(*) OVER (PARTITION BY sn) AS total, * FROM m)
SELECT sn, 'ok' AS status, position, total, id, user_id, name, wiegand_flag, admin_auth, image_left, image_right
FROM r WHERE position BETWEEN 1 AND 20
UNION ALL
SELECT sn, status, 0, 0, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM res WHERE status <> 'ok'
"""

LOOKUP_GROUPS_SQL = """
WITH k AS (SELECT DISTINCT key FROM (SELECT group_id AS key FROM group_users UNION ALL SELECT group_id FROM access_rules)
           WHERE key IS NOT NULL)
SELECT k.key, g.id IS NOT NULL AS found, g.group_name, g.description, g.is_active, g.device_id, g.created_at, g.updated_at
FROM k LEFT JOIN access_groups g ON g.id = k.key
"""

LOOKUP_ACCESS_RULES_SQL = """
WITH k AS (SELECT id AS key FROM access_rules UNION SELECT group_id FROM access_rules WHERE group_id IS NOT NULL)
SELECT k.key, r.id IS NOT NULL AS found, r.group_id, g.group_name, r.rule_name, r.days, r.start_time, r.end_time, r.allow_cross_midnight,
       r.is_active, r.created_at, r.updated_at
FROM k LEFT JOIN access_rules r ON r.id = k.key AND r.is_active LEFT JOIN access_groups g ON g.id = r.group_id
"""

LOOKUP_MEMBERSHIPS_SQL = """
WITH k AS (SELECT id AS key FROM group_users UNION SELECT group_id FROM group_users WHERE group_id IS NOT NULL)
SELECT k.key, m.id IS NOT NULL AS found, m.group_id, g.group_name, m.user_id, u.name AS user_name, u.email, u.role, m.is_allowed, m.created_at
FROM k LEFT JOIN group_users m ON m.id = k.key LEFT JOIN access_groups g ON g.id = m.group_id AND g.is_active LEFT JOIN users u ON u.id = m.user_id
"""
