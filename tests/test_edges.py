"""Hand-built edge cases: boundaries, odd values and repeated keys.

All rows here are made up for the tests: names, serials, emails, request
bodies and image text are invented and stand for no real person or device.
"""

from __future__ import annotations

import base64
import datetime as dt
import json

from gatehouse.changes import groups as group_changes
from gatehouse.changes import settings as settings_changes
from gatehouse.changes import users as user_changes
from gatehouse.operators import attendance, devices, groups, people, presence, reports
from gatehouse.sources import attachments, ingest, payloads
from gatehouse.sources.tables import SCHEMAS

DAY = dt.date(2026, 10, 15)
T9 = dt.datetime(2026, 10, 15, 9, 0, 0)


def frame(spark, table, rows):
    names = [f.name for f in SCHEMAS[table].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def requests(spark, items):
    """Landed requests from (method, path, body, actor) tuples, ids in list order."""
    rows = []
    for i, (method, path, body, actor) in enumerate(items):
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        rows.append({"request_id": 100 + i, "received_at": T9 + dt.timedelta(minutes=i), "method": method, "path": path,
                     "client_ip": "::ffff:10.0.0.9", "actor_id": actor, "body": text})
    return frame(spark, "api_requests", rows)


def user(uid, **kw):
    row = {"id": uid, "name": uid.upper(), "role": "inmate", "created_at": T9 - dt.timedelta(days=30)}
    row.update(kw)
    return row


def log(lid, badge, when, sn="SN-A"):
    return {"id": lid, "sn": sn, "name": "x", "user_id": badge, "palm_type": "left", "device_date_time": when,
            "created_at": when}


def test_missed_punch_in_boundaries(spark):
    users = frame(spark, "users", [
        user("on_time", email="a@x.test", user_id="1"),
        user("half_late", email="b@x.test", user_id="2"),
        user("yesterday", email="c@x.test", user_id="3"),
        user("no_badge", email="d@x.test"),
        user("no_email", user_id="5"),
        user("other_device", email="f@x.test", user_id="6", sn="SN-A"),
    ])
    logs = frame(spark, "device_access_logs", [
        log("l1", "1", T9), log("l2", "2", T9 + dt.timedelta(milliseconds=500)),
        log("l3", "3", T9 - dt.timedelta(days=1)), log("l6", "6", T9 - dt.timedelta(hours=1), sn="SN-B"),
    ])
    missed = {r.id for r in attendance.missed_punch_ins(users, logs, DAY, "09:00:00").collect()}
    assert missed == {"half_late", "yesterday", "no_badge"}


def test_outbox_numbering_and_body(spark):
    missed = spark.createDataFrame([("u2", "Bea", "b@x.test"), ("u1", "Bea", "a@x.test"), ("u3", "Al", None)],
                                   "id string, name string, email string")
    rows = attendance.missed_punch_outbox(missed, DAY).orderBy("position").collect()
    assert [r.user_id for r in rows] == ["u3", "u1", "u2"]
    assert rows[1].digest_line == "2. Bea (a@x.test)"
    assert rows[0].body == "<p>Hi Al,</p><p>You missed today’s punch-in.</p><small>Attendance System</small>"


def test_firmware_comparisons(spark):
    pairs = [("1.9.0", "1.10.0", True), ("1.2", "1.2.0", False), ("1.2.3", "1.2.3.9", False), ("1.x.0", "1.5.0", False),
             ("1.x.0", "2.0.0", True), ("1..0", "1.0.1", True), (None, "1.0.1", True), ("", "0.0.0", False)]
    devs = frame(spark, "devices", [{"id": f"d{i}", "sn": f"S{i}", "online_status": 1, "firmware_version": cur}
                                    for i, (cur, _, _) in enumerate(pairs)] + [{"id": "dx", "sn": "S0 ", "online_status": 1}])
    info = frame(spark, "system_info", [{"sn": f"S{i}", "latest_firmware_version": tgt, "firmware_url": f"u{i}",
                                         "batch_import_url": "b"} for i, (_, tgt, _) in enumerate(pairs)])
    plan = {r.sn: (r.need, r.url) for r in devices.fleet_firmware_plan(devs, info).collect()}
    for i, (_, _, need) in enumerate(pairs):
        assert plan[f"S{i}"] == (need, f"u{i}" if need else "")
    assert plan["S0 "] == (False, "")  # a serial variant with a trailing space has no target


def test_expiry_boundaries(spark):
    now = dt.datetime(2026, 11, 30, 12, 0, 0)
    devs = frame(spark, "devices", [
        {"id": "a", "sn": "A", "online_status": 1, "last_connect_time": now - dt.timedelta(seconds=10)},
        {"id": "b", "sn": "B", "online_status": 1, "last_connect_time": now - dt.timedelta(seconds=10, microseconds=1)},
        {"id": "c", "sn": "C", "online_status": 1, "last_connect_time": None},
        {"id": "d", "sn": "D", "online_status": 0, "last_connect_time": now - dt.timedelta(days=3)},
    ])
    got = {r.id: (r.online_status, r.expired) for r in presence.expire_devices(devs, now.isoformat(sep=" ")).collect()}
    assert got == {"a": (1, False), "b": (0, True), "c": (1, False), "d": (0, False)}


def test_person_directory_keeps_older_match_and_all_devices(spark):
    users = frame(spark, "users", [
        user("p1a", name="Zed Match", master_user_id="p1a", sn="S1", created_at=T9 - dt.timedelta(days=5)),
        user("p1b", name="Zed Other", master_user_id="p1a", sn="S2", created_at=T9),
        user("acct", name="Match Admin", role="admin"),
    ])
    devs = frame(spark, "devices", [{"id": "d1", "sn": "S1", "online_status": 1}, {"id": "d2", "sn": "S2", "online_status": 0}])
    rows = people.person_directory(users, devs, search="match").collect()
    assert len(rows) == 1 and rows[0].id == "p1a" and rows[0].total == 1
    assert [d.sn for d in rows[0].devices] == ["S1", "S2"]
    kpis = reports.dashboard_kpis(users, devs, frame(spark, "device_access_logs", []), DAY).first()
    assert kpis.total_users == 2 and kpis.active_devices == 1 and kpis.denied == 0


def test_paging_clamps(spark):
    users = frame(spark, "users", [user(f"u{i:03d}", created_at=T9 + dt.timedelta(seconds=i)) for i in range(130)])
    assert people.search_users(users, limit=0).count() == 1
    assert people.search_users(users, limit=500).count() == 100
    first = people.search_users(users, sort_by="nonsense", order="sideways").first()
    assert first.id == "u129" and first.position == 1
    assert people.search_users(users, page=99, limit=10).count() == 0


def test_members_of_inactive_group_are_kept(spark):
    gs = frame(spark, "access_groups", [{"id": "g1", "group_name": "Night", "is_active": False}])
    members = frame(spark, "group_users", [{"id": "m1", "group_id": "g1", "user_id": "u1", "created_at": T9}])
    users = frame(spark, "users", [user("u1")])
    row = groups.group_members(members, gs, users).first()
    assert row.id == "m1" and row.group_name is None and row.name == "U1"


def test_sync_list_without_group(spark):
    devs = frame(spark, "devices", [{"id": "d1", "sn": "S1", "online_status": 1}])
    users = frame(spark, "users", [user("u1", user_id="7"), user("u2", user_id="8")])
    sns = spark.createDataFrame([("S1",), ("S9",), ("S1",)], "sn string")
    empty_groups, empty_members = frame(spark, "access_groups", []), frame(spark, "group_users", [])
    plain = {(r.sn, r.status) for r in groups.group_sync_list(devs, empty_groups, empty_members, users, sns).collect()}
    assert plain == {("S1", "no_group"), ("S9", "unknown_device")}
    everyone = groups.group_sync_list(devs, empty_groups, empty_members, users, sns, fallback_all=True).collect()
    assert sorted(r.id for r in everyone if r.sn == "S1") == ["7", "8"]


def test_scan_codes(spark):
    ok = {"sn": "S", "name": "N", "id": 42, "type": "left", "device_date_time": "2026-10-15T08:59:59.250"}
    reqs = requests(spark, [
        ("POST", "/v1/pass_list", {**ok, "type": "both"}, None),
        ("POST", "/v1/pass_list", {**ok, "id": ""}, None),
        ("POST", "/v1/pass_list", ok, None),
        ("POST", "/v1/pass_list", ok, None),
        ("POST", "/v1/pass_list", {**ok, "device_date_time": "2026-13-01 25:61:00"}, None),
        ("POST", "/v1/pass_list", "{not json", None),
    ])
    got = {r.request_id: (r.code, r.user_id) for r in ingest.ingest_scans(reqs).collect()}
    assert got == {100: (30002, None), 101: (10000, None), 102: (0, "42"), 103: (0, "42"), 104: (30002, None),
                   105: (10000, None)}


def test_upload_types(spark):
    def upload(name):
        return {"purchase_order_id": "PO-1", "remarks": "", "files": [
            {"field": "files", "original_name": name, "mimetype": "application/pdf", "size": 10, "path": f"uploads/docs/{name}"}]}

    reqs = requests(spark, [("POST", "/api/upload", upload("a.PDF"), "u1"), ("POST", "/api/upload", upload("a.docm"), "u1"),
                            ("POST", "/api/upload", upload("a.txt"), "u1"), ("POST", "/api/upload", upload("a.pdf"), None)])
    got = {r.request_id: r.reason for r in attachments.catalog_attachments(reqs).collect()}
    assert got == {100: None, 101: None, 102: "bad_type", 103: "unauthenticated"}


def test_replication_rejects_repeated_device(spark):
    users = frame(spark, "users", [user("u1", master_user_id="u1", sn="S1")])
    devs = frame(spark, "devices", [{"id": "d1", "sn": "S1", "online_status": 1}, {"id": "d2", "sn": "S2", "online_status": 1}])
    reqs = requests(spark, [
        ("POST", "/api/group/add-group", {"user_id": "u1", "group_ids": ["d2", "d2"]}, "a"),
        ("POST", "/api/group/add-group", {"user_id": "u1", "group_ids": ["d1", "d2"]}, "a"),
        ("POST", "/api/group/add-group", {"user_id": "u1", "group_ids": ["d2"]}, "a"),
    ])
    outcomes, table = user_changes.replicate_enrolments(users, devs, reqs)
    got = sorted((r.request_id, r.position, r.status) for r in outcomes.collect())
    assert got == [(100, 1, "duplicate_device"), (100, 2, "duplicate_device"), (101, 1, "already_present"),
                   (101, 2, "copied"), (102, 1, "already_present")]
    assert table.filter("sn = 'S2'").count() == 1


def test_rule_times_and_days(spark):
    gs = frame(spark, "access_groups", [{"id": "g1", "group_name": "G"}])
    base = {"group_id": "g1", "rule_name": "R", "start_time": "9:05", "end_time": "17:00"}
    reqs = requests(spark, [
        ("POST", "/api/group/rules", base, "a"),
        ("POST", "/api/group/rules", {**base, "start_time": "24:00"}, "a"),
        ("POST", "/api/group/rules", {**base, "end_time": "09:00:00"}, "a"),
        ("POST", "/api/group/rules", {**base, "days": []}, "a"),
        ("POST", "/api/group/rules", {**base, "days": ["Mon", "mon"]}, "a"),
    ])
    outcomes, table = group_changes.load_access_rules(frame(spark, "access_rules", []), gs, reqs)
    got = {r.request_id: (r.status, r.invalid_days) for r in outcomes.collect()}
    assert got == {100: ("created", None), 101: ("invalid", None), 102: ("invalid", None), 103: ("bad_days", []),
                   104: ("bad_days", ["mon"])}
    assert table.first().start_time == "09:05:00"


def test_unknown_settings_id_changes_nothing(spark):
    settings = frame(spark, "attendance_settings", [
        {"id": 1, "work_start_time": "08:00:00", "work_end_time": "16:00:00", "weekly_holidays": [0], "is_active": True},
        {"id": 2, "work_start_time": "09:00:00", "work_end_time": "17:00:00", "weekly_holidays": [], "is_active": False}])
    reqs = requests(spark, [("PATCH", "/api/attendance-settings/9/status", {}, "a")])
    assert {r.id: r.is_active for r in settings_changes.activate_settings(settings, reqs).collect()} == {1: True, 2: False}


def test_attachment_delete_needs_the_uploader(spark):
    files = frame(spark, "purchase_order_files", [{"id": "f1", "uploaded_by": "owner", "file_url": "uploads/docs/f1.pdf"}])
    reqs = requests(spark, [("DELETE", "/api/upload/f1", None, "intruder"), ("DELETE", "/api/upload/f1", None, None),
                            ("DELETE", "/api/upload/f1", None, "owner"), ("DELETE", "/api/upload/f1", None, "owner")])
    outcomes, survivors = attachments.delete_attachments(files, reqs)
    got = sorted((r.request_id, r.status, r.purge_path) for r in outcomes.collect())
    assert got == [(100, "unauthorised", None), (101, "unauthenticated", None), (102, "deleted", "uploads/docs/f1.pdf"),
                   (103, "not_found", None)]
    assert survivors.count() == 0


def test_palm_payload_forms(spark):
    raw = bytes(range(40))
    std = base64.b64encode(raw).decode()
    url_safe = base64.urlsafe_b64encode(bytes([251, 255, 254] * 5)).decode().rstrip("=")
    users = frame(spark, "users", [
        user("a", sn="S", user_id="1", image_left="data:image/raw;base64," + std, image_right=url_safe),
        user("b", image_left="ab%cd", image_right=None),
    ])
    got = {(r.id, r.side): r for r in payloads.extract_palm_payloads(users, "2026-12-01 00:00:00").collect()}
    assert bytes(got[("a", "left")].payload) == raw and got[("a", "left")].file_name == "S_1_left_1796083200000.raw"
    assert bytes(got[("a", "right")].payload) == bytes([251, 255, 254] * 5)
    assert got[("b", "left")].reason == "undecodable" and got[("b", "left")].payload is None
    assert ("b", "right") not in got
    assert got[("b", "left")].file_name == "null_null_left_1796083200000.raw"


def test_long_chain_of_group_edits_takes_few_stages(spark):
    """Each group takes the name that the one before has just left; Spark's driver keeps track of every stage, so they must stay few."""
    n = 60
    groups_ = frame(spark, "access_groups", [{"id": f"g{i}", "group_name": f"n{i}", "device_id": f"d{i}", "is_active": True} for i in range(n)])
    devices_ = frame(spark, "devices", [{"id": f"d{i}", "sn": f"s{i}", "online_status": 0} for i in range(n)])
    edits = [("PUT", "/api/group/g0", {"group_name": "free"}, None)]
    edits += [("PUT", f"/api/group/g{i}", {"group_name": f" n{i - 1} "}, None) for i in range(1, n)]
    edits += [("PUT", "/api/group/g0", {"group_name": "n0"}, None), ("PUT", "/api/group/g0", {"group_name": f"n{n - 1}"}, None)]
    context = spark.sparkContext
    context.setJobGroup("group-edits", "a chain of group edits")
    outcomes, table = group_changes.patch_groups(groups_, devices_, requests(spark, edits))
    status = [r.status for r in outcomes.orderBy("request_id").collect()]
    names = {r.id: r.group_name for r in table.collect()}
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("group-edits") for s in tracker.getJobInfo(job).stageIds}
    context.setLocalProperty("spark.jobGroup.id", None)
    assert status == ["applied"] * n + ["name_taken", "applied"]
    assert names == {"g0": f"n{n - 1}"} | {f"g{i}": f"n{i - 1}" for i in range(1, n)}
    assert len(stages) < 300, len(stages)
