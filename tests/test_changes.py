"""Arrival-order change jobs against a brute-force replay.

Each replay below walks the landed requests one by one in ``request_id``
order over a plain Python copy of the table, exactly as the service applied
them, and the Spark job must give the same outcome rows.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from gatehouse.changes import devices as device_changes
from gatehouse.changes import groups as group_changes
from gatehouse.sources.tables import Tables

UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _requests(folder, method, pattern):
    seen, out = set(), []
    for r in sorted(_rows(folder, "api_requests"), key=lambda r: r["request_id"]):
        bare = (r["path"] or "").split("?")[0]
        m = re.match(pattern, bare)
        if r["method"] == method and m and r["request_id"] not in seen:
            seen.add(r["request_id"])
            out.append((r, m))
    return out


def _body(text):
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def _date(v):
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def _same(df, expected):
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    return got == sorted(expected, key=repr)


SCALES = ["sf0.001", "sf0.01", "odd"]


def _folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_patch_devices_replay(spark, scale):
    folder = _folder(scale)
    fields = ["sn", "device_name", "device_ip", "online_status", "firmware_version", "updated_at"]
    table = {r["id"]: {f: r[f] for f in fields} for r in _rows(folder, "devices")}
    expected = []
    for r, m in _requests(folder, "PUT", r"^/v1/connect/([^/?]+)$"):
        did = m.group(1)
        row = table.get(did)
        if row is None:
            expected.append((r["request_id"], did, "not_found", *[None] * 6))
            continue
        body = _body(r["body"])
        sets = {}
        if body is not None:
            for f in ["sn", "device_name", "device_ip", "firmware_version"]:
                if isinstance(body.get(f), str) and body[f] != "":
                    sets[f] = body[f]
            v = body.get("online_status")
            if isinstance(v, int) and not isinstance(v, bool):
                sets["online_status"] = v
        if body is None or not sets:
            status = "invalid"
        elif "sn" in sets and any(o["sn"] == sets["sn"] for k, o in table.items() if k != did):
            status = "sn_taken"
        else:
            status = "applied"
            row.update(sets)
            row["updated_at"] = r["received_at"]
        expected.append((r["request_id"], did, status, *[row[f] for f in fields]))
    t = Tables(spark, folder)
    outcomes, _ = device_changes.patch_devices(t.devices, t.api_requests)
    assert _same(outcomes, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_create_groups_replay(spark, scale):
    folder = _folder(scale)
    names = {g["group_name"] for g in _rows(folder, "access_groups")}
    held = {g["device_id"] for g in _rows(folder, "access_groups")}
    known = {d["id"] for d in _rows(folder, "devices")}
    expected = []
    for r, _ in _requests(folder, "POST", r"^/api/group$"):
        body = _body(r["body"])
        name = _text(body.get("group_name")) if body else None
        device = _text(body.get("device_id")) if body else None
        if body is None or not name or not device:
            status = "invalid"
        elif name in names:
            status = "name_taken"
        elif device not in known:
            status = "device_not_found"
        elif device in held:
            status = "device_has_group"
        else:
            status = "created"
            names.add(name)
            held.add(device)
        expected.append((r["request_id"], status, name, device))
    t = Tables(spark, folder)
    outcomes, _ = group_changes.create_groups(t.access_groups, t.devices, t.api_requests)
    assert _same(outcomes.drop("id"), expected)
    created = outcomes.filter("status = 'created'")
    assert created.filter("id IS NULL").count() == 0
    assert created.select("id").distinct().count() == created.count()


@pytest.mark.parametrize("scale", SCALES)
def test_patch_groups_replay(spark, scale):
    folder = _folder(scale)
    fields = ["group_name", "description", "is_active", "device_id", "updated_at"]
    table = {g["id"]: {f: g[f] for f in fields} for g in _rows(folder, "access_groups")}
    known = {d["id"] for d in _rows(folder, "devices")}
    expected = []
    for r, m in _requests(folder, "PUT", r"^/api/group/([^/?]+)$"):
        gid = m.group(1)
        row = table.get(gid)
        if row is None:
            expected.append((r["request_id"], gid, "not_found", *[None] * 5))
            continue
        body = _body(r["body"])
        b = body or {}
        set_name = body is not None and b.get("group_name") is not None
        set_desc = body is not None and "description" in b
        set_active = body is not None and isinstance(b.get("is_active"), bool)
        set_device = body is not None and b.get("device_id") is not None
        name = _text(b.get("group_name")).strip() if set_name else None
        desc = _text(b.get("description"))
        desc = desc.strip() if desc is not None else None
        device = _text(b.get("device_id")) if set_device else None
        only_empty = set_desc and not desc and not (set_name or set_active or set_device)
        if body is None or not (set_name or set_desc or set_active or set_device) or only_empty or (set_name and name == ""):
            status = "invalid"
        elif set_name and any(o["group_name"] == name for k, o in table.items() if k != gid):
            status = "name_taken"
        elif set_device and device not in known:
            status = "device_not_found"
        elif set_device and any(o["device_id"] == device for k, o in table.items() if k != gid):
            status = "device_taken"
        else:
            status = "applied"
            if set_name:
                row["group_name"] = name
            if set_desc:
                row["description"] = desc or None
            if set_active:
                row["is_active"] = b["is_active"]
            if set_device:
                row["device_id"] = device
            row["updated_at"] = r["received_at"]
        expected.append((r["request_id"], gid, status, *[row[f] for f in fields]))
    t = Tables(spark, folder)
    outcomes, _ = group_changes.patch_groups(t.access_groups, t.devices, t.api_requests)
    assert _same(outcomes, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_patch_memberships_replay(spark, scale):
    folder = _folder(scale)
    table = {m["id"]: [m["group_id"], m["user_id"], m["is_allowed"]] for m in _rows(folder, "group_users")}
    expected = []
    for r, m in _requests(folder, "PUT", r"^/api/group/members/([^/?]+)$"):
        mid = m.group(1)
        row = table.get(mid)
        if row is None:
            expected.append((r["request_id"], mid, "not_found", None, None, None))
            continue
        body = _body(r["body"])
        b = body or {}
        set_user = body is not None and b.get("user_id") is not None
        set_allowed = body is not None and isinstance(b.get("is_allowed"), bool)
        pair = (row[0], _text(b["user_id"]) if set_user else row[1])
        if body is None or not (set_user or set_allowed):
            status = "invalid"
        elif any((o[0], o[1]) == pair for k, o in table.items() if k != mid):
            status = "pair_taken"
        else:
            status = "applied"
            row[1] = pair[1]
            if set_allowed:
                row[2] = b["is_allowed"]
        expected.append((r["request_id"], mid, status, row[0], row[1], row[2]))
    t = Tables(spark, folder)
    outcomes, _ = group_changes.patch_memberships(t.group_users, t.api_requests)
    assert _same(outcomes, expected)


def _hm(v):
    if not isinstance(v, str):
        return None
    m = re.fullmatch(r"([01]?[0-9]|2[0-3]):([0-5][0-9])", v)
    return f"{int(m.group(1)):02d}:{m.group(2)}:00" if m else None


DAYS = {"Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"}


@pytest.mark.parametrize("scale", SCALES)
def test_patch_access_rules_replay(spark, scale):
    folder = _folder(scale)
    fields = ["group_id", "rule_name", "days", "start_time", "end_time", "allow_cross_midnight", "is_active"]
    table = {x["id"]: {f: x[f] for f in fields + ["updated_at"]} for x in _rows(folder, "access_rules")}
    names = {g["id"]: g["group_name"] for g in _rows(folder, "access_groups")}
    expected = []
    for r, m in _requests(folder, "PUT", r"^/api/group/rules/([^/?]+)$"):
        rid = m.group(1)
        row = table.get(rid)
        if row is None:
            expected.append((r["request_id"], rid, "not_found", *[None] * 9))
            continue
        body = _body(r["body"])
        b = body or {}
        given = {f for f in fields if f in b} if body is not None else set()
        bad_time = any(f in given and _hm(b[f]) is None for f in ("start_time", "end_time"))
        days = b.get("days")
        if body is None or not given or given == {"group_id"} or bad_time:
            status = "invalid"
        elif "days" in given and isinstance(days, list) and days and any(_text(d) not in DAYS for d in days):
            status = "bad_days"
        elif "group_id" in given and b["group_id"] not in names:
            status = "group_not_found"
        else:
            status = "applied"
            for f in given:
                if f in ("start_time", "end_time"):
                    row[f] = _hm(b[f])
                elif f == "days":
                    row[f] = [_text(d) for d in days] if isinstance(days, list) and days else None
                elif f in ("allow_cross_midnight", "is_active"):
                    row[f] = b[f] if isinstance(b[f], bool) else None
                else:
                    row[f] = _text(b[f])
            row["updated_at"] = r["received_at"]
        expected.append((r["request_id"], rid, status, row["group_id"], names.get(row["group_id"]), row["rule_name"],
                         row["days"], row["start_time"], row["end_time"], row["allow_cross_midnight"], row["is_active"],
                         row["updated_at"]))
    t = Tables(spark, folder)
    outcomes, _ = group_changes.patch_access_rules(t.access_rules, t.access_groups, t.api_requests)
    got = sorted((tuple(list(x) if isinstance(x, list) else x for x in row) for row in outcomes.collect()), key=repr)
    assert got == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_add_memberships_replay(spark, scale):
    folder = _folder(scale)
    groups = {g["id"]: g["device_id"] for g in _rows(folder, "access_groups")}
    sns = {d["id"]: d["sn"] for d in _rows(folder, "devices")}
    users = {u["id"] for u in _rows(folder, "users")}
    pairs = {(m["group_id"], m["user_id"]) for m in _rows(folder, "group_users")}
    expected = []
    for r, _ in _requests(folder, "POST", r"^/api/group/members$"):
        body = _body(r["body"])
        g = _text(body.get("group_id")) if body else None
        u = _text(body.get("user_id")) if body else None
        if body is None or not (g and UUID.match(g)) or not (u and UUID.match(u)):
            status = "invalid"
        elif g not in groups:
            status = "group_not_found"
        elif groups[g] not in sns:
            status = "no_device"
        elif u not in users:
            status = "user_not_found"
        elif (g, u) in pairs:
            status = "already_member"
        else:
            status = "added"
            pairs.add((g, u))
        expected.append((r["request_id"], status, g, u))
    t = Tables(spark, folder)
    from gatehouse.sources.tables import empty_table

    outcomes, _, copies = group_changes.add_memberships(t.group_users, empty_table(spark, "device_users"), t.access_groups,
                                                         t.devices, t.users, t.api_requests)
    assert _same(outcomes.drop("id"), expected)
    assert copies.select("master_user_id", "device_sn").distinct().count() == copies.count()


@pytest.mark.parametrize("scale", SCALES)
def test_load_access_rules_replay(spark, scale):
    folder = _folder(scale)
    groups = {g["id"] for g in _rows(folder, "access_groups")}
    expected = []
    for r, _ in _requests(folder, "POST", r"^/api/group/rules$"):
        body = _body(r["body"])
        b = body or {}
        days = b.get("days")
        invalid_days = None
        if body is None or not _text(b.get("rule_name")) or _hm(b.get("start_time")) is None or _hm(b.get("end_time")) is None:
            status = "invalid"
        elif days is not None and not (isinstance(days, list) and days and all(_text(d) in DAYS for d in days)):
            status = "bad_days"
            invalid_days = [_text(d) for d in days if _text(d) not in DAYS] if isinstance(days, list) else None
        elif _text(b.get("group_id")) not in groups:
            status = "group_not_found"
        else:
            status = "created"
        expected.append((r["request_id"], status, invalid_days))
    t = Tables(spark, folder)
    outcomes, _ = group_changes.load_access_rules(t.access_rules, t.access_groups, t.api_requests)
    got = sorted(((x.request_id, x.status, x.invalid_days) for x in outcomes.collect()), key=repr)
    assert got == sorted(expected, key=repr)


def test_replay_rebuilds_every_table(spark, small_dir, out_dir):
    from gatehouse.changes.replay import TABLES, replay_request_log
    from gatehouse.sources.ingest import ingest_scans

    t = Tables(spark, small_dir)
    rebuilt = replay_request_log(spark, t, out_dir)
    assert set(rebuilt) == set(TABLES)
    accepted = ingest_scans(t.api_requests).filter("code = 0").count()
    assert rebuilt["device_access_logs"].count() == t.device_access_logs.count() + accepted
    assert rebuilt["devices"].select("sn").distinct().count() == rebuilt["devices"].count()
