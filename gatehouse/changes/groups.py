"""Access groups, memberships and rules: creates, edits and deletes in arrival order.

Group names and group devices are unique, and so is a membership's
(group, user) pair. Creates whose checks only involve one key use a
first-valid-request-per-key window; creates that claim several keys are settled
in rounds (see :mod:`gatehouse.plans.joins`); edits whose checks involve
values other rows may free are replayed per group of interacting requests
(see :mod:`gatehouse.plans.sequence`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.changes.common import first_wins, last_given, path_requests, with_gone, written
from gatehouse.functions.ids import is_uuid, uuid_from
from gatehouse.functions.text import non_empty
from gatehouse.functions.times import HOUR_MINUTE, normalise_time
from gatehouse.plans.joins import kept, look_up, settle_claims
from gatehouse.plans.sequence import node, replay_components, value_or_none
from gatehouse.sources.requests import (
    body_has, field_type, is_boolean_field, is_json_object, parse_body, route_requests,
)
from gatehouse.sources.tables import SCHEMAS, Tables

GROUP_COLUMNS = [f.name for f in SCHEMAS["access_groups"].fields]
MEMBER_COLUMNS = [f.name for f in SCHEMAS["group_users"].fields]
RULE_COLUMNS = [f.name for f in SCHEMAS["access_rules"].fields]
COPY_COLUMNS = [f.name for f in SCHEMAS["device_users"].fields]
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _filled(c) -> F.Column:
    return F.coalesce(non_empty(c), F.lit(False))


# ------------------------------------------------------------ create groups

def create_groups(groups: DataFrame, devices: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New groups, one per device, with unique names; outcomes and the table after."""
    r = parse_body(route_requests(requests, "POST", "/api/group"), "POST /api/group")
    valid = F.col("body_ok") & _filled(F.col("b.group_name")) & _filled(F.col("b.device_id"))
    r = kept(r.select("request_id", "received_at", valid.alias("valid"), F.col("b.group_name").alias("group_name"),
                      F.col("b.device_id").alias("device_id"), F.col("b.description").alias("description")), "group_requests")
    names = groups.filter("group_name IS NOT NULL").select("group_name", F.lit(True).alias("name_stored")).distinct()
    known = devices.select(F.col("id").alias("device_id"), F.lit(True).alias("device_known")).distinct()
    held = groups.filter("device_id IS NOT NULL").select("device_id", F.lit(True).alias("device_stored")).distinct()
    r = look_up(r, names, "group_name")
    r = kept(look_up(kept(r, "group_requests"), known.join(held, "device_id", "left"), "device_id"), "group_requests")
    open_ = r.filter("valid AND name_stored IS NULL AND device_known AND device_stored IS NULL")
    winners = kept(settle_claims(open_, ["group_name", "device_id"]), "created_groups")
    # A group created earlier has the request's name; one created later has not.
    by_name = winners.select("group_name", F.col("request_id").alias("named_by"))
    r = look_up(r, by_name, "group_name")
    status = (F.when(~F.col("valid"), "invalid")
              .when(F.col("name_stored") | F.coalesce(F.col("named_by") < F.col("request_id"), F.lit(False)), "name_taken")
              .when(F.col("device_known").isNull(), "device_not_found")
              .when(F.coalesce(F.col("named_by") == F.col("request_id"), F.lit(False)), "created").otherwise("device_has_group"))
    decided = kept(r.withColumn("status", status).withColumn(
        "id", F.when(F.col("status") == "created", uuid_from("access_groups", "request_id"))), "group_outcomes")
    made = decided.filter("status = 'created'").select(
        "id", "group_name", F.when(F.col("description") != "", F.col("description")).alias("description"),
        F.lit(True).alias("is_active"), "device_id", F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"))
    return (decided.select("request_id", "status", "group_name", "device_id", "id"),
            groups.select(*GROUP_COLUMNS).unionByName(made))


# --------------------------------------------------------------- memberships

def new_copies(copies: DataFrame, added: DataFrame) -> DataFrame:
    """``copies`` with one for each new member and group device that has none yet."""
    have = copies.select(F.col("master_user_id").alias("user_id"), "device_sn", F.lit(True).alias("_copy")).dropDuplicates()
    wanted = added.join(have, ["user_id", "device_sn"], "left").filter(F.col("_copy").isNull())
    wanted = first_wins(wanted, ["user_id", "device_sn"], F.lit(True)).filter("_first")
    rows = wanted.select(F.col("user_id").alias("master_user_id"), "device_sn", "name", "wiegand_flag", "admin_auth",
                         F.lit(None).cast("string").alias("image_left"), F.lit(None).cast("string").alias("image_right"),
                         F.col("received_at").alias("created_at"))
    return copies.select(*COPY_COLUMNS).unionByName(rows)


def add_memberships(members: DataFrame, copies: DataFrame, groups: DataFrame, devices: DataFrame, users: DataFrame,
                    requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New memberships and device copies of the members; outcomes and both tables after."""
    r = parse_body(route_requests(requests, "POST", "/api/group/members"), "POST /api/group/members")
    r = r.select("request_id", "received_at", F.col("b.group_id").alias("group_id"), F.col("b.user_id").alias("user_id"),
                 (F.col("body_ok") & is_uuid(F.col("b.group_id")) & is_uuid(F.col("b.user_id"))).alias("_valid"))
    group_dev = groups.select(F.col("id").alias("group_id"), F.lit(True).alias("_group"), "device_id").dropDuplicates(["group_id"])
    dev_sn = devices.select(F.col("id").alias("device_id"), F.col("sn").alias("device_sn"))
    who = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_user"), "name", "wiegand_flag", "admin_auth")
    pairs = members.select("group_id", "user_id", F.lit(True).alias("_member")).dropDuplicates(["group_id", "user_id"])
    r = (r.join(group_dev, "group_id", "left").join(dev_sn, "device_id", "left")
         .join(who, "user_id", "left").join(pairs, ["group_id", "user_id"], "left"))
    eligible = F.col("_valid") & F.col("_group").isNotNull() & F.col("device_sn").isNotNull() & F.col("_user").isNotNull() \
        & F.col("_member").isNull()
    r = first_wins(r, ["group_id", "user_id"], eligible)
    status = (F.when(~F.col("_valid"), "invalid").when(F.col("_group").isNull(), "group_not_found")
              .when(F.col("device_sn").isNull(), "no_device").when(F.col("_user").isNull(), "user_not_found")
              .when(F.col("_first"), "added").otherwise("already_member"))
    r = r.withColumn("status", status).withColumn(
        "id", F.when(F.col("status") == "added", uuid_from("group_users", "request_id")))
    outcomes = r.select("request_id", "status", "group_id", "user_id", "id")
    added = r.filter(F.col("status") == "added")
    new_members = added.select("id", "group_id", "user_id", F.lit(True).alias("is_allowed"),
                               F.col("received_at").alias("created_at"))
    return outcomes, members.select(*MEMBER_COLUMNS).unionByName(new_members), new_copies(copies, added)


PATCH_MEMBER_OUTCOME = "request_id bigint, id string, status string, group_id string, user_id string, is_allowed boolean"


def _member_fold(pdf):
    import pandas as pd

    state, holders, static = {}, {}, {}
    for r in pdf.itertuples(index=False):
        if r.found and r.id not in state:
            state[r.id] = [value_or_none(r.init_group), value_or_none(r.init_user), value_or_none(r.init_allowed)]
            holders.setdefault((state[r.id][0], state[r.id][1]), set()).add(r.id)
            static[(state[r.id][0], state[r.id][1])] = bool(r.init_static)
        if r.found and r.set_user:
            static[(value_or_none(r.init_group), value_or_none(r.new_user))] = bool(r.new_static)
    out = []
    for r in pdf.itertuples(index=False):
        if not r.found:
            out.append((r.request_id, r.id, "not_found", None, None, None))
            continue
        cur = state[r.id]
        pair = (cur[0], value_or_none(r.new_user) if r.set_user else cur[1])
        if not r.ok or not (r.set_user or r.set_allowed):
            status = "invalid"
        elif static.get(pair) or holders.get(pair, set()) - {r.id}:
            status = "pair_taken"
        else:
            status = "applied"
            holders.get((cur[0], cur[1]), set()).discard(r.id)
            holders.setdefault(pair, set()).add(r.id)
            cur[1] = pair[1]
            if r.set_allowed:
                cur[2] = bool(r.new_allowed)
        out.append((r.request_id, r.id, status, cur[0], cur[1], cur[2]))
    return pd.DataFrame(out, columns=["request_id", "id", "status", "group_id", "user_id", "is_allowed"])


def member_edits(requests: DataFrame) -> DataFrame:
    """What each membership edit request sets."""
    reqs = path_requests(requests, "PUT", "/api/group/members").withColumnRenamed("path_id", "id")
    body = F.col("body")
    ok = is_json_object(body)
    user = F.get_json_object(body, "$.user_id")
    return reqs.select("request_id", "id", ok.alias("ok"), (ok & user.isNotNull()).alias("set_user"), user.alias("new_user"),
                       (ok & is_boolean_field(body, "is_allowed")).alias("set_allowed"),
                       F.get_json_object(body, "$.is_allowed").try_cast("boolean").alias("new_allowed"))


def apply_member_edits(members: DataFrame, reqs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes of edits in arrival order, and the memberships afterwards."""
    untouched = members.join(reqs.select("id").dropDuplicates(), "id", "left_anti").select(
        "group_id", "user_id").dropDuplicates()
    rows = members.select("id", F.col("group_id").alias("init_group"), F.col("user_id").alias("init_user"),
                          F.col("is_allowed").alias("init_allowed"), F.lit(True).alias("found"))
    reqs = reqs.join(rows, "id", "left").withColumn("found", F.coalesce("found", F.lit(False)))
    held_new = untouched.select(F.col("group_id").alias("init_group"), F.col("user_id").alias("new_user"),
                                F.lit(True).alias("new_static"))
    held_init = untouched.select(F.col("group_id").alias("init_group"), F.col("user_id").alias("init_user"),
                                 F.lit(True).alias("init_static"))
    reqs = reqs.join(held_new, ["init_group", "new_user"], "left").join(held_init, ["init_group", "init_user"], "left")
    reqs = reqs.fillna(False, ["new_static", "init_static"])
    pair = lambda user: F.concat_ws("|", "init_group", user)
    values = [node("pair", pair("init_user")), node("pair", pair("new_user"), "ok AND set_user AND NOT new_static")]
    outcomes = replay_components(reqs, values, _member_fold, PATCH_MEMBER_OUTCOME)
    last = outcomes.filter(F.col("status") == "applied").groupBy("id").agg(
        F.max_by(F.struct("user_id", "is_allowed"), "request_id").alias("s"))
    table = members.join(last, "id", "left").select(
        "id", "group_id", F.when(F.col("s").isNotNull(), F.col("s.user_id")).otherwise(F.col("user_id")).alias("user_id"),
        F.when(F.col("s").isNotNull(), F.col("s.is_allowed")).otherwise(F.col("is_allowed")).alias("is_allowed"),
        "created_at")
    return outcomes, table


def patch_memberships(members: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Membership edits; a resulting pair held by another membership is refused."""
    return apply_member_edits(members, kept(member_edits(requests), "member_edits"))


def delete_memberships(members: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete memberships by a list of ids, saying which existed."""
    wanted = ids.select(F.col("key").alias("id")).dropDuplicates()
    here = members.select("id", F.lit(True).alias("_here")).dropDuplicates(["id"])
    outcomes = wanted.join(here, "id", "left").select("id", F.coalesce("_here", F.lit(False)).alias("deleted"))
    return outcomes, members.join(wanted, "id", "left_anti")


# --------------------------------------------------------------------- rules

def _days_check(days: F.Column) -> F.Column:
    return F.filter(days, lambda d: ~F.coalesce(d.isin(*WEEKDAYS), F.lit(False)))


def _flag(body: F.Column, field: str, default: bool) -> F.Column:
    """A boolean body field, or ``default`` when it is absent or not a boolean."""
    return F.when(is_boolean_field(body, field), F.get_json_object(body, f"$.{field}").cast("boolean")).otherwise(
        F.lit(default))


def load_access_rules(rules: DataFrame, groups: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New time-of-day rules for groups; outcomes and the rules table after."""
    r = parse_body(route_requests(requests, "POST", "/api/group/rules"), "POST /api/group/rules")
    body = F.col("body")
    start = normalise_time(F.col("b.start_time"), HOUR_MINUTE)
    end = normalise_time(F.col("b.end_time"), HOUR_MINUTE)
    days_given = body_has(body, "days") & F.coalesce(field_type(body, "days") != "VOID", F.lit(False))
    days = F.col("b.days")
    days_ok = F.coalesce(field_type(body, "days").startswith("ARRAY") & (F.size(days) > 0), F.lit(False)) & \
        F.coalesce(F.size(_days_check(days)) == 0, F.lit(False))
    known = with_gone(groups).select(F.col("id").alias("group_id"), "gone").dropDuplicates(["group_id"])
    r = r.withColumn("group_id", F.col("b.group_id")).join(known, "group_id", "left").withColumn("_group", F.when(F.col("request_id") < F.col("gone"), True))
    status = (F.when(~F.col("body_ok") | ~_filled(F.col("b.rule_name")) | start.isNull() | end.isNull(), "invalid")
              .when(days_given & ~days_ok, "bad_days").when(F.col("_group").isNull(), "group_not_found")
              .otherwise("created"))
    r = r.withColumns({"status": status, "start_time": start, "end_time": end})
    r = r.withColumn("id", F.when(F.col("status") == "created", uuid_from("access_rules", "request_id")))
    outcomes = r.select("request_id", "status",
                        F.when(F.col("status") == "bad_days", _days_check(days)).alias("invalid_days"), "id")
    made = r.filter(F.col("status") == "created").select(
        "id", "group_id", F.col("b.rule_name").alias("rule_name"), F.when(days_given, days).alias("days"),
        "start_time", "end_time", _flag(body, "allow_cross_midnight", False).alias("allow_cross_midnight"),
        _flag(body, "is_active", True).alias("is_active"), F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"))
    return outcomes, rules.select(*RULE_COLUMNS).unionByName(made)


def patch_access_rules(rules: DataFrame, groups: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Partial rule edits in arrival order, returned with the rule's group name."""
    reqs = path_requests(requests, "PUT", "/api/group/rules").withColumnRenamed("path_id", "id")
    reqs = parse_body(reqs, "PUT /api/group/rules/{id}")
    body = F.col("body")
    fields = ["group_id", "rule_name", "days", "start_time", "end_time", "allow_cross_midnight", "is_active"]
    given = {f: F.col("body_ok") & body_has(body, f) for f in fields}
    start = normalise_time(F.col("b.start_time"), HOUR_MINUTE)
    end = normalise_time(F.col("b.end_time"), HOUR_MINUTE)
    any_given = given["group_id"]
    for f in fields[1:]:
        any_given = any_given | given[f]
    others = given["rule_name"]
    for f in fields[2:]:
        others = others | given[f]
    only_group = given["group_id"] & ~others
    bad_time = (given["start_time"] & start.isNull()) | (given["end_time"] & end.isNull())
    days = F.col("b.days")
    bad_days = given["days"] & F.coalesce(F.size(days) > 0, F.lit(False)) & F.coalesce(F.size(_days_check(days)) > 0, F.lit(False))
    known = with_gone(groups).select(F.col("id").alias("_gid"), "gone").dropDuplicates(["_gid"])
    here = rules.select("id", F.lit(True).alias("_found"))
    reqs = reqs.join(here, "id", "left").join(known, F.col("b.group_id") == F.col("_gid"), "left").withColumn(
        "_group", F.when(F.col("request_id") < F.col("gone"), True))
    status = (F.when(F.col("_found").isNull(), "not_found")
              .when(~F.col("body_ok") | ~any_given | only_group | bad_time, "invalid")
              .when(bad_days, "bad_days")
              .when(given["group_id"] & F.col("_group").isNull(), "group_not_found").otherwise("applied"))
    reqs = reqs.withColumn("status", status)
    applied = F.col("status") == "applied"
    values = {
        "group_id": F.col("b.group_id"), "rule_name": F.col("b.rule_name"),
        "days": F.when(F.coalesce(F.size(days) > 0, F.lit(False)), days),
        "start_time": start, "end_time": end,
        "allow_cross_midnight": F.get_json_object(body, "$.allow_cross_midnight").try_cast("boolean"),
        "is_active": F.get_json_object(body, "$.is_active").try_cast("boolean"),
    }
    reqs = reqs.withColumns({f"_{f}": last_given(values[f], applied & given[f], "id") for f in fields})
    reqs = reqs.withColumn("_updated", last_given(F.col("received_at"), applied, "id"))
    base = rules.select(*[F.col(c).alias(f"{c}_0") for c in RULE_COLUMNS])
    reqs = reqs.join(base, reqs["id"] == base["id_0"], "left")
    after = {f: F.when(F.col(f"_{f}").isNotNull(), F.col(f"_{f}.v")).otherwise(F.col(f"{f}_0")) for f in fields}
    after["updated_at"] = F.when(F.col("_updated").isNotNull(), F.col("_updated.v")).otherwise(F.col("updated_at_0"))
    found = F.col("status") != "not_found"
    shaped = reqs.select("request_id", "id", "status", *[F.when(found, c).alias(n) for n, c in after.items()])
    names = groups.select(F.col("id").alias("group_id"), "group_name").dropDuplicates(["group_id"])
    outcomes = shaped.join(names, "group_id", "left").select(
        "request_id", "id", "status", "group_id", "group_name", "rule_name", "days", "start_time", "end_time",
        "allow_cross_midnight", "is_active", "updated_at")
    last = outcomes.filter(F.col("status") == "applied").groupBy("id").agg(
        F.max_by(F.struct(*fields, "updated_at"), "request_id").alias("s"))
    table = rules.join(last, "id", "left").select(*[
        F.when(F.col("s").isNotNull(), F.col(f"s.{c}")).otherwise(F.col(c)).alias(c) if c in fields + ["updated_at"]
        else F.col(c) for c in RULE_COLUMNS])
    return outcomes, table


def delete_access_rules(rules: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete rules by a list of ids, saying which existed."""
    wanted = ids.select(F.col("key").alias("id")).dropDuplicates()
    here = rules.select("id", F.lit(True).alias("_here")).dropDuplicates(["id"])
    outcomes = wanted.join(here, "id", "left").select("id", F.coalesce("_here", F.lit(False)).alias("deleted"))
    return outcomes, rules.join(wanted, "id", "left_anti")


# ------------------------------------------------------------- group edits

PATCH_GROUP_OUTCOME = ("request_id bigint, id string, status string, group_name string, description string, "
                       "is_active boolean, device_id string, updated_at timestamp_ntz")


def _group_fold(pdf):
    import pandas as pd

    fields = ["group_name", "description", "is_active", "device_id", "updated_at"]
    state, names, devs, static_names, static_devs = {}, {}, {}, {}, {}
    for r in pdf.itertuples(index=False):
        if r.found and r.id not in state:
            state[r.id] = {f: value_or_none(getattr(r, f"init_{f}")) for f in fields}
            names.setdefault(state[r.id]["group_name"], set()).add(r.id)
            devs.setdefault(state[r.id]["device_id"], set()).add(r.id)
        if r.set_name:
            static_names[r.new_name] = bool(r.name_static)
        if r.set_device:
            static_devs[r.new_device] = bool(r.device_static)
    out = []
    for r in pdf.itertuples(index=False):
        if not r.found:
            out.append((r.request_id, r.id, "not_found", None, None, None, None, None))
            continue
        cur = state[r.id]
        if not r.ok or r.invalid:
            status = "invalid"
        elif r.set_name and (static_names.get(r.new_name) or names.get(r.new_name, set()) - {r.id}):
            status = "name_taken"
        elif r.set_device and not r.device_known:
            status = "device_not_found"
        elif r.set_device and (static_devs.get(r.new_device) or devs.get(r.new_device, set()) - {r.id}):
            status = "device_taken"
        else:
            status = "applied"
            if r.set_name:
                names.get(cur["group_name"], set()).discard(r.id)
                names.setdefault(r.new_name, set()).add(r.id)
                cur["group_name"] = r.new_name
            if r.set_description:
                cur["description"] = value_or_none(r.new_description)
            if r.set_active:
                cur["is_active"] = value_or_none(r.new_active)
            if r.set_device:
                devs.get(cur["device_id"], set()).discard(r.id)
                devs.setdefault(r.new_device, set()).add(r.id)
                cur["device_id"] = r.new_device
            cur["updated_at"] = r.received_at
        out.append((r.request_id, r.id, status, *[cur[f] for f in fields]))
    return pd.DataFrame(out, columns=["request_id", "id", "status", *fields])


def group_edits(requests: DataFrame) -> DataFrame:
    """What each group edit request sets."""
    reqs = path_requests(requests, "PUT", "/api/group").withColumnRenamed("path_id", "id")
    body = F.col("body")
    ok = is_json_object(body)
    strip = lambda c: F.regexp_replace(c, r"^[\s\u00a0\ufeff]+|[\s\u00a0\ufeff]+$", "")
    name = strip(F.get_json_object(body, "$.group_name"))
    desc = strip(F.get_json_object(body, "$.description"))
    device = F.get_json_object(body, "$.device_id")
    set_name = ok & name.isNotNull()
    set_desc = ok & body_has(body, "description")
    set_active = ok & is_boolean_field(body, "is_active")
    set_device = ok & device.isNotNull()
    empty_desc = F.coalesce(desc == "", F.lit(True))
    only_empty_desc = set_desc & empty_desc & ~set_name & ~set_active & ~set_device
    invalid = ~(set_name | set_desc | set_active | set_device) | only_empty_desc | (set_name & (name == ""))
    return reqs.select(
        "request_id", "id", "received_at", ok.alias("ok"), invalid.alias("invalid"),
        set_name.alias("set_name"), name.alias("new_name"), set_desc.alias("set_description"),
        F.when(desc != "", desc).alias("new_description"), set_active.alias("set_active"),
        F.get_json_object(body, "$.is_active").try_cast("boolean").alias("new_active"),
        set_device.alias("set_device"), device.alias("new_device"))


def apply_group_edits(groups: DataFrame, devices: DataFrame, reqs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes of edits in arrival order, and the groups afterwards.

    ``devices`` may have a column ``gone``, the request that deleted the device.
    """
    untouched = groups.join(reqs.select("id").dropDuplicates(), "id", "left_anti")
    rows = groups.select("id", *[F.col(f).alias(f"init_{f}") for f in
                                 ["group_name", "description", "is_active", "device_id", "updated_at"]],
                         F.lit(True).alias("found")).dropDuplicates(["id"])
    reqs = reqs.join(rows, "id", "left").withColumn("found", F.coalesce("found", F.lit(False)))
    reqs = reqs.join(untouched.select(F.col("group_name").alias("new_name"), F.lit(True).alias("name_static")).dropDuplicates(),
                     "new_name", "left")
    reqs = reqs.join(untouched.select(F.col("device_id").alias("new_device"), F.lit(True).alias("device_static"))
                     .dropDuplicates(), "new_device", "left")
    known = with_gone(devices).select(F.col("id").alias("new_device"), "gone").dropDuplicates(["new_device"])
    reqs = reqs.join(known, "new_device", "left").withColumn("device_known", F.col("request_id") < F.col("gone")).drop("gone").fillna(
        False, ["name_static", "device_static", "device_known"])
    # A name that an unedited group has is refused whatever else happens, so it links nothing; nor does the device asked for with it.
    asks = "ok AND NOT invalid AND NOT (set_name AND name_static)"
    values = [node("name", "init_group_name"), node("dev", "init_device_id"), node("name", "new_name", f"{asks} AND set_name"),
              node("dev", "new_device", f"{asks} AND set_device AND device_known AND NOT device_static")]
    outcomes = replay_components(reqs, values, _group_fold, PATCH_GROUP_OUTCOME)
    changed = ["group_name", "description", "is_active", "device_id", "updated_at"]
    last = outcomes.filter(F.col("status") == "applied").groupBy("id").agg(
        F.max_by(F.struct(*changed), "request_id").alias("s"))
    table = groups.join(last, "id", "left").select(*[
        F.when(F.col("s").isNotNull(), F.col(f"s.{c}")).otherwise(F.col(c)).alias(c) if c in changed else F.col(c)
        for c in GROUP_COLUMNS])
    return outcomes, table


def patch_groups(groups: DataFrame, devices: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group edits: trimmed unique names, cleared empty descriptions, moves to free devices."""
    return apply_group_edits(groups, devices, kept(group_edits(requests), "group_edits"))


def delete_groups(groups: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group deletes by id; rules and memberships are left dangling."""
    reqs = path_requests(requests, "DELETE", "/api/group").withColumnRenamed("path_id", "id")
    present = groups.select("id", F.lit(True).alias("_here")).dropDuplicates(["id"])
    r = first_wins(reqs.join(present, "id", "left"), ["id"], F.coalesce("_here", F.lit(False)))
    outcomes = r.select("request_id", "id", F.when(F.col("_first"), "deleted").otherwise("not_found").alias("status"))
    return outcomes, groups.join(outcomes.filter(F.col("status") == "deleted").select("id"), "id", "left_anti")


# ---------------------------------------------------------------- jobs

def _job(spark: SparkSession, name: str, outcomes: DataFrame, **tables: DataFrame) -> DataFrame:
    from gatehouse.session import run_folder

    folder = run_folder(spark, name)
    result = written(spark, outcomes, folder, "outcomes")
    for table, df in tables.items():
        written(spark, df, folder, table)
    return result


def create_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes, table = create_groups(t.access_groups, t.devices, t.api_requests)
    return _job(spark, "create_groups", outcomes, access_groups=table)


def add_memberships_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships and device copies; the copies table starts empty here."""
    from gatehouse.sources.tables import empty_table

    t = Tables(spark, tables_dir)
    outcomes, members, copies = add_memberships(t.group_users, empty_table(spark, "device_users"), t.access_groups,
                                                t.devices, t.users, t.api_requests)
    return _job(spark, "add_memberships", outcomes, group_users=members, device_users=copies)


def patch_memberships_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes, table = patch_memberships(t.group_users, t.api_requests)
    return _job(spark, "patch_memberships", outcomes, group_users=table)


def delete_memberships_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean up memberships whose group or user no longer exists."""
    t = Tables(spark, tables_dir)
    dangling = t.group_users.join(t.access_groups.select(F.col("id").alias("group_id")), "group_id", "left_anti").unionByName(
        t.group_users.join(t.users.select(F.col("id").alias("user_id")), "user_id", "left_anti"))
    outcomes, table = delete_memberships(t.group_users, dangling.select(F.col("id").alias("key")))
    return _job(spark, "delete_memberships", outcomes, group_users=table)


def load_access_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes, table = load_access_rules(t.access_rules, t.access_groups, t.api_requests)
    return _job(spark, "load_access_rules", outcomes, access_rules=table)


def patch_access_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes, table = patch_access_rules(t.access_rules, t.access_groups, t.api_requests)
    return _job(spark, "patch_access_rules", outcomes, access_rules=table)


def delete_access_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean up rules whose group no longer exists; logged delete calls reached no route and change nothing."""
    t = Tables(spark, tables_dir)
    dangling = t.access_rules.join(t.access_groups.select(F.col("id").alias("group_id")), "group_id", "left_anti").select(
        F.col("id").alias("key"))
    outcomes, table = delete_access_rules(t.access_rules, dangling)
    return _job(spark, "delete_access_rules", outcomes, access_rules=table)


def patch_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes, table = patch_groups(t.access_groups, t.devices, t.api_requests)
    return _job(spark, "patch_groups", outcomes, access_groups=table)


def delete_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes, table = delete_groups(t.access_groups, t.api_requests)
    return _job(spark, "delete_groups", outcomes, access_groups=table)


# ------------------------------------------------- reference SQL (DuckDB)

_OBJ = "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"
_UUID = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
_HM = "([01]?[0-9]|2[0-3]):([0-5][0-9])"
_DAYS = "('Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun')"


def _uuid_sql(namespace: str, key: str) -> str:
    h = f"md5('{namespace}:' || {key})"
    return (f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-4' || substr({h}, 14, 3) || '-8' || "
            f"substr({h}, 18, 3) || '-' || substr({h}, 21, 12)")


def _field(f: str) -> str:
    return f"CASE WHEN {_OBJ} THEN body->>'$.{f}' END"


ADD_MEMBERSHIPS_SQL = f"""
WITH r0 AS (SELECT DISTINCT request_id, body FROM api_requests WHERE method = 'POST' AND path = '/api/group/members'),
r1 AS (SELECT request_id, {_OBJ} AS ok, {_field('group_id')} AS g, {_field('user_id')} AS u FROM r0),
r2 AS (SELECT r1.*, ok AND coalesce(regexp_full_match(g, '{_UUID}'), false) AND coalesce(regexp_full_match(u, '{_UUID}'), false) AS valid,
              ag.id IS NOT NULL AS grp, dv.id IS NOT NULL AS dev,
              EXISTS (SELECT 1 FROM users us WHERE us.id = r1.u) AS usr,
              EXISTS (SELECT 1 FROM group_users m WHERE m.group_id = r1.g AND m.user_id = r1.u) AS member
       FROM r1 LEFT JOIN access_groups ag ON ag.id = r1.g LEFT JOIN devices dv ON dv.id = ag.device_id),
r3 AS (SELECT *, min(CASE WHEN valid AND grp AND dev AND usr AND NOT member THEN request_id END) OVER (PARTITION BY g, u) AS first
       FROM r2),
r4 AS (SELECT *, CASE WHEN NOT valid THEN 'invalid' WHEN NOT grp THEN 'group_not_found' WHEN NOT dev THEN 'no_device'
                      WHEN NOT usr THEN 'user_not_found' WHEN request_id = first THEN 'added' ELSE 'already_member' END AS status
       FROM r3)
SELECT request_id, status, g AS group_id, u AS user_id,
       CASE WHEN status = 'added' THEN {_uuid_sql('group_users', 'CAST(request_id AS VARCHAR)')} END AS id
FROM r4
"""

LOAD_ACCESS_RULES_SQL = f"""
WITH r0 AS (SELECT DISTINCT request_id, body FROM api_requests WHERE method = 'POST' AND path = '/api/group/rules'),
r1 AS (SELECT request_id, {_OBJ} AS ok, {_field('rule_name')} AS rn, {_field('start_time')} AS st, {_field('end_time')} AS et,
              {_field('group_id')} AS g, CASE WHEN {_OBJ} THEN json_type(body, '$.days') END AS dt,
              CASE WHEN {_OBJ} AND json_type(body, '$.days') = 'ARRAY' THEN json_extract_string(body, '$.days[*]') END AS days
       FROM r0),
r2 AS (SELECT *, CASE
         WHEN NOT ok OR NOT coalesce(rn <> '', false) OR NOT coalesce(regexp_full_match(st, '{_HM}'), false)
              OR NOT coalesce(regexp_full_match(et, '{_HM}'), false) THEN 'invalid'
         WHEN dt IS NOT NULL AND dt <> 'NULL' AND NOT (dt = 'ARRAY' AND len(days) > 0
              AND len(list_filter(days, lambda d: coalesce(d NOT IN {_DAYS}, true))) = 0) THEN 'bad_days'
         WHEN NOT EXISTS (SELECT 1 FROM access_groups ag WHERE ag.id = r1.g) THEN 'group_not_found'
         ELSE 'created' END AS status FROM r1)
SELECT request_id, status,
       CASE WHEN status = 'bad_days' THEN list_filter(days, lambda d: coalesce(d NOT IN {_DAYS}, true)) END AS invalid_days,
       CASE WHEN status = 'created' THEN {_uuid_sql('access_rules', 'CAST(request_id AS VARCHAR)')} END AS id
FROM r2
"""

DELETE_GROUPS_SQL = """
WITH r AS (SELECT DISTINCT request_id, regexp_extract(split_part(path, '?', 1), '^/api/group/([^/?]+)$', 1) AS id
           FROM api_requests WHERE method = 'DELETE' AND regexp_matches(split_part(path, '?', 1), '^/api/group/[^/?]+$')),
f AS (SELECT r.*, min(CASE WHEN id IN (SELECT id FROM access_groups) THEN request_id END) OVER (PARTITION BY id) AS first FROM r)
SELECT request_id, id, CASE WHEN request_id = first THEN 'deleted' ELSE 'not_found' END AS status FROM f
"""

DELETE_MEMBERSHIPS_SQL = """
WITH k AS (SELECT DISTINCT id FROM group_users m
           WHERE NOT EXISTS (SELECT 1 FROM access_groups g WHERE g.id = m.group_id)
              OR NOT EXISTS (SELECT 1 FROM users u WHERE u.id = m.user_id))
SELECT k.id, EXISTS (SELECT 1 FROM group_users m WHERE m.id = k.id) AS deleted FROM k
"""

DELETE_ACCESS_RULES_SQL = """
WITH k AS (SELECT DISTINCT id AS key FROM access_rules r WHERE NOT EXISTS (SELECT 1 FROM access_groups g WHERE g.id = r.group_id))
SELECT key AS id, EXISTS (SELECT 1 FROM access_rules r WHERE r.id = k.key) AS deleted FROM k
"""
