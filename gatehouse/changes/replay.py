"""Rebuild every table from the stored tables plus all landed change requests, in arrival order.

Requests of different routes on one table see each other's effects, without
applying them one by one. Ids of new rows are made here, so no request can name
them, and three things are enough:

* A stored row exists until the first request that deletes it. Checks on other
  tables compare that moment with their own request's.
* Creating and deleting a row that holds unique values are edits like any
  other: a row starts and ends with values of its own, which nobody asks for. One
  ordered pass over edits thus settles names, serials, dates and pairs.
* Values that change are looked up as of each request (:func:`as_of`).

Heartbeats and status reports are cut down to the first and last one between
changes that can move a serial to another device.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.changes.common import NEVER, as_of, first_wins, path_requests, with_gone
from gatehouse.changes.devices import apply_device_edits, device_edits
from gatehouse.changes.groups import (
    GROUP_COLUMNS, MEMBER_COLUMNS, apply_group_edits, apply_member_edits, group_edits, load_access_rules, member_edits, new_copies,
    patch_access_rules,
)
from gatehouse.changes.holidays import HOLIDAY_COLUMNS, apply_holiday_edits, holiday_edits, holiday_items
from gatehouse.changes.settings import accepted_settings, activations
from gatehouse.changes.users import (
    USER_COLUMNS, account_requests, account_rows, enrolment_deletes, enrolment_requests, enrolment_rows, patch_users, replicate_requests,
    user_deletes,
)
from gatehouse.functions.ids import is_uuid, uuid_from
from gatehouse.functions.times import parse_date
from gatehouse.operators.presence import (
    DEFAULT_FIRMWARE, DEVICE_COLUMNS, heartbeat_events, heartbeat_posts, status_report_events, status_report_posts,
)
from gatehouse.plans.paging import rank_all
from gatehouse.plans.sequence import batch_of, ship_by_value
from gatehouse.sources.attachments import catalog_attachments, catalogue_rows, delete_attachments
from gatehouse.sources.ingest import accepted_log_rows, pass_list_posts, scan_outcomes
from gatehouse.sources.requests import parse_body, route_requests
from gatehouse.sources.tables import SCHEMAS, Tables, empty_table

TABLES = ["devices", "users", "device_access_logs", "access_groups", "group_users", "device_users", "access_rules",
          "attendance_settings", "attendance_holidays", "purchase_order_files"]
# Starts a value that only its own row can hold; stored text never has this character.
OWN = "\0"

Cut = Callable[[DataFrame], DataFrame]


def _own(id_: str | Column = "id") -> Column:
    return F.concat(F.lit(OWN), id_)


def _held(column: str) -> Column:
    return ~F.coalesce(F.col(column).startswith(OWN), F.lit(False))


def _fill(df: DataFrame, schema: DataFrame, **values: Column) -> DataFrame:
    """``df`` in the columns of ``schema``, from ``values``; flags without a value are false, all else is NULL."""
    empty = lambda f: F.lit(False) if f.dataType.simpleString() == "boolean" else F.lit(None)
    return df.select(*[values.get(f.name, empty(f)).cast(f.dataType).alias(f.name) for f in schema.schema])


def _before_gone(edits: DataFrame, stored: DataFrame) -> DataFrame:
    """Edits of stored rows that still exist when the edit comes."""
    return edits.join(stored.select("id", "gone"), "id").filter(F.col("request_id") < F.col("gone")).drop("gone")


# ------------------------------------------------------------------- devices

def replay_devices(devices: DataFrame, req: DataFrame, cut: Cut) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The devices afterwards, the stored ones with ``gone``, and the versions of their serials."""
    stored = cut(with_gone(devices, path_requests(req, "DELETE", "/v1/connect").withColumnRenamed("path_id", "id")))
    edits = cut(_before_gone(device_edits(req), stored))
    deleted = stored.filter(F.col("gone") < NEVER)
    ends = _fill(deleted, edits, request_id=F.col("gone"), id=F.col("id"), ok=F.lit(True), set_sn=F.lit(True), new_sn=_own())

    # Moments at which a serial may change hands: serial edits and deletes of any device that has or wants it.
    moves = cut(edits.filter("set_sn").select("id", "request_id", F.col("new_sn").alias("sn")).unionByName(
        deleted.select("id", F.col("gone").alias("request_id"), "sn")))
    wants = moves.select("id", "sn").unionByName(stored.select("id", "sn").join(moves.select("id"), "id", "left_semi")).distinct()
    moments = cut(wants.join(moves.select("id", "request_id"), "id").select("sn", "request_id").distinct())
    events = heartbeat_events(heartbeat_posts(req)).unionByName(status_report_events(status_report_posts(req)))
    moving = events.join(moments.select("sn").distinct(), "sn", "left_semi")
    era = moments.select(F.col("sn").alias("key"), F.col("request_id").alias("since"), F.col("request_id").alias("value"))
    settled = events.join(moments.select("sn").distinct(), "sn", "left_anti").withColumn("era", F.lit(None).cast("bigint"))
    seen = cut(as_of(moving, "sn", era, "era").withColumn("moves", F.lit(True)).unionByName(settled.withColumn("moves", F.lit(False))).groupBy(
        "sn", "era", "moves").agg(F.min_by(F.struct("request_id", "received_at"), "request_id").alias("first"),
                                  F.max_by(F.struct("request_id", "received_at", "status", "ip"), "request_id").alias("last")))

    # A serial heard while no device holds it makes a new one.
    made = seen.join(stored.filter("sn IS NOT NULL").select("sn"), "sn", "left_anti").filter("NOT moves").unionByName(seen.filter("moves")).withColumn(
        "id", uuid_from("devices", "sn", F.coalesce("era", F.lit(0))))
    new_rows = _fill(made, devices, id=F.col("id"), sn=F.when(F.col("moves"), _own()).otherwise(F.col("sn")), firmware_version=F.lit(DEFAULT_FIRMWARE),
                     created_at=F.col("first.received_at"))
    starts = _fill(made.filter("moves"), edits, request_id=F.col("first.request_id"), id=F.col("id"), received_at=F.col("first.received_at"),
                   ok=F.lit(True), set_sn=F.lit(True), new_sn=F.col("sn"))
    every = cut(edits.unionByName(ends).unionByName(starts))
    outcomes, table = apply_device_edits(cut(stored.select(*DEVICE_COLUMNS).unionByName(new_rows)), every)
    applied = cut(every.join(outcomes.filter("status = 'applied'").select("request_id", "id"), ["request_id", "id"]))

    versions = stored.select(F.col("id").alias("key"), F.lit(-1).cast("bigint").alias("since"), F.col("sn").alias("value")).unionByName(
        applied.filter("set_sn").select(F.col("id").alias("key"), F.col("request_id").alias("since"), F.col("new_sn").alias("value")))
    versions = cut(versions)
    # Who holds a moving serial: taken by one device, it was left by whoever had it before.
    holders = versions.filter(_held("value")).select(F.col("value").alias("key"), "since", F.col("key").alias("value"))
    moved = as_of(seen.filter("moves").select("sn", F.col("last.request_id").alias("request_id"), "last"), "sn", holders, "id")
    fixed = seen.filter("NOT moves").select("sn", "last").join(table.filter("sn IS NOT NULL").select("sn", "id"), "sn")
    heard = moved.select("id", "last").unionByName(fixed.select("id", "last")).groupBy("id").agg(
        F.max_by("last", "last.request_id").alias("e"))
    sets = applied.groupBy("id").agg(*[F.max(F.when(c, F.col("request_id"))).alias(n) for n, c in [
        ("_ip", F.col("set_device_ip")), ("_status", F.col("set_online_status")), ("_any", F.lit(True))]])
    later = lambda by: F.coalesce(F.col("e.request_id") >= F.coalesce(by, F.lit(-1)), F.lit(False))
    table = table.filter(_held("sn")).join(heard, "id", "left").join(sets, "id", "left").withColumns({
        "device_ip": F.when(later("_ip"), F.col("e.ip")).otherwise(F.col("device_ip")),
        "online_status": F.when(later("_status"), F.col("e.status")).otherwise(F.col("online_status")),
        "last_connect_time": F.coalesce("e.received_at", "last_connect_time"),
        "updated_at": F.when(later("_any"), F.col("e.received_at")).otherwise(F.col("updated_at")),
    })
    return table.select(*DEVICE_COLUMNS), stored, versions


# --------------------------------------------------------------------- users

def _copied(rows: pd.DataFrame) -> pd.DataFrame:
    """Of the requests to copy a person to a device, in order, those that do not find the person there."""
    rows = rows.sort_values(["request_id", "position"])
    until, kept = {}, []
    for person, sn, at, ends, stored in zip(*[rows[c] for c in ["master_user_id", "sn", "request_id", "ends", "stored_until"]]):
        free_from = until.setdefault((person, sn), stored)
        kept.append(at >= free_from)
        if at >= free_from:
            until[person, sn] = max(free_from, ends)
    return rows[kept]


def replay_users(users: DataFrame, devices: DataFrame, serials: DataFrame, req: DataFrame, cut: Cut) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The users afterwards, the stored ones with ``gone`` (no images), and versions of their names and flags."""
    unenrolled = cut(enrolment_deletes(req))
    by_id = user_deletes(req)
    by_key = users.select("id", "sn", "user_id").join(unenrolled, ["sn", "user_id"]).select("id", "request_id")
    stored = cut(with_gone(users.select("id", "name", "email", "sn", "user_id", "master_user_id", "wiegand_flag", "admin_auth"),
                           by_id.unionByName(by_key)))

    edited = path_requests(req, "PUT", "/api/users/update-permission").unionByName(path_requests(req, "PUT", "/api/users/update-user"))
    late = edited.join(stored.select(F.col("id").alias("path_id"), "gone"), "path_id").filter(F.col("request_id") > F.col("gone"))
    outcomes, table = patch_users(users, req.filter("method = 'PUT'").join(late.select("request_id"), "request_id", "left_anti"))
    value = F.struct("name", "wiegand_flag").alias("value")
    versions = cut(stored.select(F.col("id").alias("key"), F.lit(-1).cast("bigint").alias("since"), value).unionByName(
        outcomes.filter("status = 'applied'").select(F.col("id").alias("key"), F.col("request_id").alias("since"), value)))

    # Deletes by badge part a badge's time on a device into eras; whatever was enrolled in one ends with it.
    deletes = unenrolled.withColumn("key", F.struct("sn", "user_id"))
    before = deletes.select("key", F.col("request_id").alias("since"), F.col("request_id").alias("value"))
    after = deletes.select("key", (-F.col("request_id")).alias("since"), F.col("request_id").alias("value"))

    def with_end(rows: DataFrame) -> DataFrame:
        back = rows.withColumns({"key": F.struct("sn", "user_id"), "request_id": -F.col("request_id")})
        return as_of(back, "key", after, "ends").drop("key").withColumn("request_id", -F.col("request_id")).fillna(NEVER, ["ends"])

    source = stored.select(F.col("id").alias("source"), "user_id", "master_user_id", "email", "gone")
    asked = cut(replicate_requests(req).join(source, "source"))
    live = stored_devices_at(asked, devices, serials)
    checks = live.groupBy("request_id").agg(F.bool_and(F.col("sn").isNotNull()).alias("_known"), F.count("*").alias("_n"), F.count_distinct("device_id").alias("_d"))
    wanted = live.filter(F.col("request_id") < F.col("gone")).join(checks.filter("_known AND _n = _d").select("request_id"), "request_id")
    there = stored.filter("master_user_id IS NOT NULL").groupBy("master_user_id", "sn").agg(F.max("gone").alias("stored_until"))
    wanted = cut(with_end(wanted.drop("gone")).join(there, ["master_user_id", "sn"], "left").fillna(-1, ["stored_until"]))
    ship_by_value()
    copies = cut(wanted.filter("master_user_id IS NOT NULL").groupBy(batch_of(wanted, "master_user_id", "sn")).applyInPandas(_copied, wanted.schema).unionByName(
        wanted.filter("master_user_id IS NULL")))

    # A copy is as its source was when it was asked for.
    named = as_of(copies, "source", versions, "was").select(
        "source", "request_id", uuid_from("users", "request_id", "position").alias("_id"), F.col("sn").alias("_sn"), "received_at", "was", "ends").filter(
        F.col("ends") == NEVER)
    taken = {"id": F.col("_id"), "sn": F.col("_sn"), "name": F.col("was.name"), "wiegand_flag": F.col("was.wiegand_flag"),
             "created_at": F.col("received_at"), "updated_at": F.col("received_at")}
    copied = users.join(named.withColumnRenamed("source", "id"), "id").select(*[taken.get(c, F.col(c)).alias(c) for c in USER_COLUMNS])

    # Enrolments: the first complete request of an era finds the badge free, unless a stored row or a copy has it.
    era = lambda rows: as_of(rows.withColumn("key", F.struct("sn", "user_id")), "key", before, "era").drop("key").fillna(-1, ["era"])
    keys = ["sn", "user_id", "era"]
    blocked = stored.groupBy("sn", "user_id").agg(F.max("gone").alias("_until")).withColumn("era", F.lit(-1).cast("bigint"))
    copied_at = era(copies.select("sn", "user_id", "request_id")).groupBy(*keys).agg(F.min("request_id").alias("_copied"))
    enrolled = cut(era(enrolment_requests(req)).join(blocked, keys, "left").join(copied_at, keys, "left"))
    free = (F.col("request_id") > F.coalesce("_until", F.lit(-1))) & (F.col("request_id") < F.coalesce("_copied", F.lit(NEVER)))
    first = first_wins(enrolled, keys, free).filter("_first")
    added = enrolment_rows(with_end(first).filter(F.col("ends") == NEVER))

    # Accounts: an email is free once every row that has it is gone.
    accounts = cut(account_requests(req).join(stored.groupBy("email").agg(F.max("gone").alias("_until")), "email", "left"))
    spans = copies.filter("email IS NOT NULL").select("email", F.col("request_id").alias("_from"), F.col("ends").alias("_to"))
    busy = accounts.join(spans, "email").filter("request_id BETWEEN _from AND _to").select("request_id").distinct()
    open_ = accounts.filter(F.col("request_id") > F.coalesce("_until", F.lit(-1))).join(busy, "request_id", "left_anti")
    new_accounts = account_rows(first_wins(open_, ["email"], F.lit(True)).filter("_first"))

    left = table.join(stored.filter(F.col("gone") < NEVER).select("id"), "id", "left_anti").select(*USER_COLUMNS)
    return reduce(DataFrame.unionByName, [left, copied, added, new_accounts]), stored, versions


def stored_devices_at(asked: DataFrame, devices: DataFrame, serials: DataFrame) -> DataFrame:
    """``asked`` with ``sn``, the serial of ``device_id`` when the request came, NULL when there was no such device."""
    there = devices.select(F.col("id").alias("device_id"), F.col("gone").alias("_gone"))
    return as_of(asked, "device_id", serials, "sn").join(there, "device_id", "left").withColumn(
        "sn", F.when(F.col("request_id") < F.col("_gone"), F.col("sn"))).drop("_gone")


# -------------------------------------------------------------------- groups

def replay_groups(groups: DataFrame, devices: DataFrame, req: DataFrame, cut: Cut) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The groups afterwards, the stored ones with ``gone``, and the versions of their devices."""
    stored = cut(with_gone(groups, path_requests(req, "DELETE", "/api/group").withColumnRenamed("path_id", "id")))
    edits = cut(_before_gone(group_edits(req), stored))
    deleted = stored.filter(F.col("gone") < NEVER)
    yes = F.lit(True)
    ends = _fill(deleted, edits, request_id=F.col("gone"), id=F.col("id"), ok=yes, set_name=yes, new_name=_own(), set_device=yes, new_device=_own())
    asked = parse_body(route_requests(req, "POST", "/api/group"), "POST /api/group").filter("body_ok AND b.group_name <> '' AND b.device_id <> ''")
    asked = cut(asked.select("request_id", "received_at", "b.*", uuid_from("access_groups", "request_id").alias("id")))
    starts = _fill(asked, edits, request_id=F.col("request_id"), id=F.col("id"), received_at=F.col("received_at"), ok=yes, set_name=yes,
                   new_name=F.col("group_name"), set_description=yes, new_description=F.when(F.col("description") != "", F.col("description")),
                   set_active=yes, new_active=yes, set_device=yes, new_device=F.col("device_id"))
    new_rows = _fill(asked, groups, id=F.col("id"), group_name=_own(), device_id=_own(), created_at=F.col("received_at"))
    known = devices.select("id", "gone").unionByName(deleted.select(_own().alias("id"), F.lit(NEVER).alias("gone")))
    outcomes, table = apply_group_edits(cut(stored.select(*GROUP_COLUMNS).unionByName(new_rows)), known, cut(edits.unionByName(ends).unionByName(starts)))
    versions = stored.select(F.col("id").alias("key"), F.lit(-1).cast("bigint").alias("since"), F.col("device_id").alias("value")).unionByName(
        outcomes.filter("status = 'applied'").select(F.col("id").alias("key"), F.col("request_id").alias("since"), F.col("device_id").alias("value")))
    return table.filter(_held("group_name")), stored, cut(versions)


def replay_members(members: DataFrame, groups: DataFrame, controls: DataFrame, devices: DataFrame, serials: DataFrame, users: DataFrame,
                   names: DataFrame, req: DataFrame, cut: Cut) -> tuple[DataFrame, DataFrame]:
    """The memberships afterwards and the copies of new members on their group's device."""
    asked = parse_body(route_requests(req, "POST", "/api/group/members"), "POST /api/group/members").filter(
        F.col("body_ok") & is_uuid(F.col("b.group_id")) & is_uuid(F.col("b.user_id"))).select("request_id", "received_at", "b.group_id", "b.user_id")
    alive = lambda table, key, *more: table.select(F.col("id").alias(key), F.col("gone").alias("_gone"), *more)
    asked = asked.join(alive(groups, "group_id"), "group_id").filter("request_id < _gone").drop("_gone")
    asked = asked.join(alive(users, "user_id", "admin_auth"), "user_id").filter("request_id < _gone").drop("_gone")
    asked = stored_devices_at(cut(as_of(asked, "group_id", controls, "device_id")), devices, serials).filter("sn IS NOT NULL")
    asked = cut(as_of(asked, "user_id", names, "was").withColumn("id", uuid_from("group_users", "request_id")))
    edits = cut(member_edits(req))
    starts = _fill(asked, edits, request_id=F.col("request_id"), id=F.col("id"), ok=F.lit(True), set_user=F.lit(True), new_user=F.col("user_id"),
                   set_allowed=F.lit(True), new_allowed=F.lit(True))
    new_rows = _fill(asked, members, id=F.col("id"), group_id=F.col("group_id"), user_id=_own(), created_at=F.col("received_at"))
    outcomes, table = apply_member_edits(cut(members.select(*MEMBER_COLUMNS).unionByName(new_rows)), cut(edits.unionByName(starts)))
    added = asked.join(outcomes.filter("status = 'applied'").select("request_id"), "request_id").select(
        "request_id", "received_at", "user_id", F.col("sn").alias("device_sn"), "was.name", "was.wiegand_flag", "admin_auth")
    return table.filter(_held("user_id")), new_copies(empty_table(members.sparkSession, "device_users"), added)


# ------------------------------------------------------------------ calendar

def replay_holidays(holidays: DataFrame, req: DataFrame, cut: Cut) -> DataFrame:
    number = F.when(F.col("path_id").rlike(r"^[0-9]+\z"), F.col("path_id").try_cast("int"))
    stored = cut(with_gone(holidays, path_requests(req, "DELETE", "/api/holiday").select(number.alias("id"), "request_id")))
    edits = cut(_before_gone(holiday_edits(req), stored))
    yes = F.lit(True)
    ends = _fill(stored.filter(F.col("gone") < NEVER), edits, request_id=F.col("gone"), id=F.col("id"), ok=yes, date_given=yes, date_valid=yes)
    # Of equal dates in one request only the first can be inserted. New rows have negative numbers until they are in.
    items = holiday_items(req).withColumn("holiday_date", parse_date(F.col("raw_date"))).filter("ok AND holiday_date IS NOT NULL")
    firsts = items.groupBy("request_id", "holiday_date").agg(F.min_by(F.struct("position", "reason", "received_at"), "position").alias("i"))
    asked = cut(rank_all(firsts.select("request_id", "holiday_date", "i.*").withColumnRenamed("position", "item"), [F.col("request_id"), F.col("item")]).withColumn(
        "id", -F.col("position").cast("int")))
    starts = _fill(asked, edits, request_id=F.col("request_id"), id=F.col("id"), ok=yes, date_given=yes, date_valid=yes, new_date=F.col("holiday_date"),
                   reason_given=yes, new_reason=F.when(F.col("reason") != "", F.col("reason")))
    new_rows = _fill(asked, holidays, id=F.col("id"), created_at=F.col("received_at"))
    _, table = apply_holiday_edits(cut(stored.select(*HOLIDAY_COLUMNS).unionByName(new_rows)), cut(edits.unionByName(ends).unionByName(starts)))
    table = cut(table.filter("holiday_date IS NOT NULL"))
    top = holidays.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    added = rank_all(table.filter("id < 0"), [F.col("id").desc()]).withColumn("id", (top + F.col("position")).cast("int"))
    return table.filter("id >= 0").unionByName(added.select(*table.columns))


def replay_settings(settings: DataFrame, req: DataFrame, cut: Cut) -> DataFrame:
    """All schedule versions; the last one added, or made active while it existed, is active."""
    top = settings.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    added = cut(rank_all(accepted_settings(req), [F.col("request_id")]).withColumn("id", (top + F.col("position")).cast("int")))
    born = settings.select("id", F.lit(-1).cast("bigint").alias("born")).unionByName(added.select("id", F.col("request_id").alias("born")))
    chosen = cut(activations(req).join(born, "id").filter("request_id > born").select("id", "request_id", "received_at"))
    touched = chosen.groupBy("id").agg(F.max_by("received_at", "request_id").alias("_at"))
    last = chosen.select("id", "request_id").unionByName(added.select("id", "request_id")).select(F.max_by("id", "request_id")).scalar()
    columns = settings.columns
    rows = settings.unionByName(added.withColumn("is_active", F.lit(True)).select(*columns)).join(touched, "id", "left")
    return rows.withColumns({"is_active": F.when(last.isNull(), F.col("is_active")).otherwise(F.col("id") == last),
                             "updated_at": F.coalesce("_at", "updated_at")}).select(*columns)


# -------------------------------------------------------------------- all

def replay_request_log(spark: SparkSession, t: Tables, work_folder: str) -> dict[str, DataFrame]:
    """The tables after every landed change request, one DataFrame per table.

    Intermediate tables are written under ``work_folder`` and read back, which
    cuts the lineage and gives later steps the tables' true sizes.
    """
    steps = iter(range(10_000))

    def cut(df: DataFrame) -> DataFrame:
        path = f"{work_folder}/step_{next(steps):03d}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    req = t.api_requests
    devices, stored_devices, serials = replay_devices(t.devices, req, cut)
    users, stored_users, names = replay_users(t.users, stored_devices, serials, req, cut)
    groups, stored_groups, controls = replay_groups(t.access_groups, stored_devices, req, cut)
    members, copies = replay_members(t.group_users, stored_groups, controls, stored_devices, serials, stored_users, names, req, cut)
    _, rules = load_access_rules(t.access_rules, stored_groups, req)
    _, rules = patch_access_rules(cut(rules), stored_groups, req)
    logs = t.device_access_logs.unionByName(accepted_log_rows(scan_outcomes(pass_list_posts(req))))
    files = t.purchase_order_files.unionByName(catalogue_rows(catalog_attachments(req)))
    _, files = delete_attachments(cut(files), req)
    out = {"devices": devices, "users": users, "device_access_logs": logs, "access_groups": groups,
           "group_users": members, "device_users": copies, "access_rules": rules, "attendance_settings": replay_settings(t.attendance_settings, req, cut),
           "attendance_holidays": replay_holidays(t.attendance_holidays, req, cut), "purchase_order_files": files}
    return {name: df.select(*[f.name for f in SCHEMAS[name].fields]) for name, df in out.items()}


def replay_request_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every rebuilt table under the shared folder; return rows per table."""
    from gatehouse.session import run_folder

    folder = run_folder(spark, "replay")
    rebuilt = replay_request_log(spark, Tables(spark, tables_dir), f"{folder}/steps")
    counts = None
    for name in TABLES:
        rebuilt[name].write.parquet(f"{folder}/{name}")
        c = spark.read.parquet(f"{folder}/{name}").select(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"))
        counts = c if counts is None else counts.unionByName(c)
    return counts
