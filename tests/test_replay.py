"""Every table rebuilt from the request log equals a service that applies one request after the other.

The service below is written from the rules of each route over plain Python
rows. New rows get ids of their own there, so ids of new rows are compared by
what they stand for, not by value.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import re
from collections import Counter

import pandas as pd
import pytest
from test_changes import UUID, _body, _date, _rows, _text

from gatehouse.changes.replay import _copied, replay_request_log
from gatehouse.sources.tables import SCHEMAS, Tables

WEEKDAYS = {"Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"}
NAMES = ["devices", "users", "access_groups", "group_users", "device_users", "access_rules", "attendance_settings", "attendance_holidays"]


def _time(text, with_seconds=False):
    m = re.fullmatch(r"([01]?[0-9]|2[0-3]):([0-5][0-9])" + ("(:[0-5][0-9])?" if with_seconds else ""), text or "")
    return m and f"{int(m[1]):02}:{m[2]}" + ((m[3] if with_seconds else None) or ":00")


def _int(text):
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", (text or "").strip()) else None


class Service:
    def __init__(self, folder):
        self.t = {name: _rows(folder, name) if name != "device_users" else [] for name in NAMES}
        self.made = 0

    def new_id(self):
        self.made += 1
        return f"new-{self.made}"

    def one(self, table, **by):
        return next((r for r in self.t[table] if all(r[k] == v for k, v in by.items())), None)

    def add(self, table, **values):
        columns = [f.name for f in SCHEMAS[table].fields]
        row = {c: values.get(c) for c in columns}
        if "id" in columns and row["id"] is None:
            row["id"] = self.new_id()
        self.t[table].append(row)
        return row

    def drop(self, table, keep):
        self.t[table] = [r for r in self.t[table] if keep(r)]

    def apply(self, r):
        bare, _, query = r["path"].partition("?")
        last = bare.rsplit("/", 1)[-1]
        body, at = _body(r["body"]), r["received_at"]
        b = body or {}
        text = lambda k: _text(b.get(k))
        call = f"{r['method']} {bare}"
        under = lambda method, prefix: r["method"] == method and re.fullmatch(prefix + r"/[^/]+", bare)
        if call in ("POST /v1/connect", "POST /v1/device/updateStatus"):
            sn = b.get("sn")
            if not isinstance(sn, str) or not sn:
                return
            status, ip = 1, r["client_ip"]
            if ip and "::ffff:" in ip:
                ip = ip[ip.index("::ffff:") + 7:]
            if bare.endswith("updateStatus"):
                try:
                    status = float(text("online_status"))
                except (TypeError, ValueError):
                    return
                if status not in (0, 1):
                    return
                ip = text("device_ip") if "device_ip" in b else ""
            row = self.one("devices", sn=sn) or self.add("devices", sn=sn, firmware_version="1.0.0", created_at=at)
            row.update(online_status=int(status), device_ip=ip, last_connect_time=at, updated_at=at)
        elif under("PUT", "/v1/connect"):
            row = self.one("devices", id=last)
            sets = {f: b[f] for f in ("sn", "device_name", "device_ip", "firmware_version") if isinstance(b.get(f), str) and b[f]}
            if type(b.get("online_status")) is int:
                sets["online_status"] = b["online_status"]
            if row and sets and not ("sn" in sets and any(o["sn"] == sets["sn"] and o is not row for o in self.t["devices"])):
                row.update(sets, updated_at=at)
        elif under("DELETE", "/v1/connect"):
            self.drop("devices", lambda o: o["id"] != last)
        elif call == "POST /v1/add":
            sent = {k: text(k) for k in ("sn", "id", "name", "image_left", "image_right")}
            if all(sent.values()) and len(sent["sn"]) <= 50 and len(sent["name"]) <= 100 and len(sent["id"]) <= 100 \
                    and not self.one("users", sn=sent["sn"], user_id=sent["id"]):
                row = self.add("users", **{**sent, "id": None}, user_id=sent["id"], role="inmate", wiegand_flag=_int(text("wiegand_flag")) or 0,
                               admin_auth=_int(text("admin_auth")) or 0, created_at=at, updated_at=at)
                row["master_user_id"] = row["id"]
        elif call == "POST /v1/delete":
            if text("sn") and text("id"):
                self.drop("users", lambda u: (u["sn"], u["user_id"]) != (text("sn"), text("id")))
        elif call == "POST /api/auth":
            if text("name") and text("email") and text("role") in ("admin", "superadmin", "inmate", "staff", "guard") and not self.one("users", email=text("email")):
                self.add("users", name=text("name"), email=text("email"), role=text("role"), wiegand_flag=0, admin_auth=0, created_at=at, updated_at=at)
        elif call == "POST /api/group/add-group":
            ids = [_text(i) for i in b["group_ids"]] if isinstance(b.get("group_ids"), list) else []
            source = self.one("users", id=text("user_id"))
            devices = [self.one("devices", id=i) for i in ids]
            if source and ids and all(devices) and len(set(ids)) == len(ids):
                for d in devices:
                    if source["master_user_id"] is None or not self.one("users", master_user_id=source["master_user_id"], sn=d["sn"]):
                        self.add("users", **{**source, "id": None, "sn": d["sn"], "created_at": at, "updated_at": at})
        elif under("PUT", "/api/users/update-permission") or under("PUT", "/api/users/update-user"):
            row = self.one("users", id=last)
            named = "update-user" in bare
            if row and body is not None and not (named and not 0 < len(text("name") or "") <= 100):
                if named:
                    row["name"] = text("name")
                else:
                    row["wiegand_flag"] = _int(text("wiegand_flag"))
                row["updated_at"] = at
        elif under("DELETE", "/api/users") or under("DELETE", "/api/users/with-group"):
            self.drop("users", lambda u: u["id"] != last)
        elif under("DELETE", "/api/group/members"):
            who = dict(p.partition("=")[::2] for p in query.split("&")).get("user_id")
            self.drop("users", lambda u: not who or u["id"] != who)
        elif call == "POST /api/group":
            name, device = text("group_name"), text("device_id")
            if name and device and not self.one("access_groups", group_name=name) and self.one("devices", id=device) and not self.one("access_groups", device_id=device):
                self.add("access_groups", group_name=name, device_id=device, description=text("description") or None, is_active=True, created_at=at, updated_at=at)
        elif under("PUT", "/api/group"):
            row, sets = self.one("access_groups", id=last), {}
            if b.get("group_name") is not None:
                sets["group_name"] = text("group_name").strip()
            if "description" in b:
                sets["description"] = (text("description") or "").strip() or None
            if isinstance(b.get("is_active"), bool):
                sets["is_active"] = b["is_active"]
            if b.get("device_id") is not None:
                sets["device_id"] = text("device_id")
            taken = lambda f: f in sets and any(o[f] == sets[f] and o is not row for o in self.t["access_groups"])
            if row and sets and sets != {"description": None} and sets.get("group_name") != "" and not taken("group_name") and not taken("device_id") \
                    and ("device_id" not in sets or self.one("devices", id=sets["device_id"])):
                row.update(sets, updated_at=at)
        elif under("DELETE", "/api/group"):
            self.drop("access_groups", lambda g: g["id"] != last)
        elif call == "POST /api/group/members":
            gid, uid = text("group_id"), text("user_id")
            if UUID.match(gid or "") and UUID.match(uid or ""):
                group, user = self.one("access_groups", id=gid), self.one("users", id=uid)
                device = group and self.one("devices", id=group["device_id"])
                if device and user and not self.one("group_users", group_id=gid, user_id=uid):
                    self.add("group_users", group_id=gid, user_id=uid, is_allowed=True, created_at=at)
                    if not self.one("device_users", master_user_id=uid, device_sn=device["sn"]):
                        self.add("device_users", master_user_id=uid, device_sn=device["sn"], name=user["name"], wiegand_flag=user["wiegand_flag"],
                                 admin_auth=user["admin_auth"], created_at=at)
        elif under("PUT", "/api/group/members"):
            row, sets = self.one("group_users", id=last), {}
            if b.get("user_id") is not None:
                sets["user_id"] = text("user_id")
            if isinstance(b.get("is_allowed"), bool):
                sets["is_allowed"] = b["is_allowed"]
            if row and sets and not any(o is not row and (o["group_id"], o["user_id"]) == (row["group_id"], sets.get("user_id", row["user_id"])) for o in self.t["group_users"]):
                row.update(sets)
        elif call == "POST /api/group/rules" or under("PUT", "/api/group/rules"):
            self.rule(r, b, body, at, None if r["method"] == "POST" else last)
        elif call == "POST /api/attendance-settings":
            start, end, off = (_time(text("work_start_time"), True), _time(text("work_end_time"), True), b.get("weekly_holidays"))
            if start and end and isinstance(off, list) and all(type(d) is int for d in off):
                for s in self.t["attendance_settings"]:
                    s["is_active"] = False
                self.add("attendance_settings", id=1 + max((s["id"] for s in self.t["attendance_settings"]), default=0), work_start_time=start, work_end_time=end,
                         weekly_holidays=off, is_active=True, updated_at=at)
        elif r["method"] == "PATCH" and re.fullmatch(r"/api/attendance-settings/[0-9]+/status", bare):
            row = self.one("attendance_settings", id=int(bare.split("/")[3]))
            if row:
                for s in self.t["attendance_settings"]:
                    s["is_active"] = s is row
                row["updated_at"] = at
        elif call in ("POST /api/holiday", "POST /api/holiday/bulk"):
            items = [body] if call.endswith("holiday") else b.get("holidays")
            for item in items if isinstance(items, list) else []:
                day = _date((item or {}).get("holiday_date"))
                if day and not self.one("attendance_holidays", holiday_date=day):
                    self.add("attendance_holidays", holiday_date=day, reason=_text(item.get("reason")) or None, created_at=at)
        elif under("PUT", "/api/holiday"):
            row, day = self.one("attendance_holidays", id=_int(last)), _date(b.get("holiday_date"))
            given = b.get("holiday_date") is not None
            if row and body is not None and not (given and (not day or any(o["holiday_date"] == day and o is not row for o in self.t["attendance_holidays"]))):
                row["holiday_date"] = day if given else row["holiday_date"]
                row["reason"] = text("reason") if b.get("reason") is not None else row["reason"]
        elif under("DELETE", "/api/holiday"):
            self.drop("attendance_holidays", lambda h: h["id"] != _int(last))

    def rule(self, r, b, body, at, id_):
        text = lambda k: _text(b.get(k))
        start, end, days = _time(text("start_time")), _time(text("end_time")), b.get("days")
        known = lambda d: isinstance(d, list) and all(x in WEEKDAYS for x in d)
        if id_ is None:
            if text("rule_name") and start and end and (days is None or days and known(days)) and self.one("access_groups", id=text("group_id")):
                flag = lambda k, default: b[k] if isinstance(b.get(k), bool) else default
                self.add("access_rules", group_id=text("group_id"), rule_name=text("rule_name"), days=days, start_time=start, end_time=end,
                         allow_cross_midnight=flag("allow_cross_midnight", False), is_active=flag("is_active", True), created_at=at, updated_at=at)
            return
        row = self.one("access_rules", id=id_)
        fields = ["group_id", "rule_name", "days", "start_time", "end_time", "allow_cross_midnight", "is_active"]
        sets = {f: b[f] for f in fields if f in b}
        if not row or not sets or set(sets) == {"group_id"} or ("start_time" in sets and not start) or ("end_time" in sets and not end):
            return
        if (isinstance(days, list) and days and not known(days)) or ("group_id" in sets and not self.one("access_groups", id=text("group_id"))):
            return
        sets.update({k: v for k, v in (("start_time", start), ("end_time", end), ("days", days or None)) if k in sets})
        row.update(sets, updated_at=at)


def _shown(rows, stored):
    """Rows as comparable text; ids that are not stored ones only say that they are new."""
    def value(k, v):
        if k == "id" or k == "master_user_id":
            return v if v is None or v in stored or not isinstance(v, str) else "new"
        return str(v) if isinstance(v, (dt.date, dt.datetime)) else v
    return Counter(json.dumps({k: value(k, v) for k, v in r.items()}, sort_keys=True) for r in rows)


def _compare(spark, folder, out_dir):
    service = Service(folder)
    stored = {r[k] for name in NAMES if name != "device_users" for r in _rows(folder, name) for k in ("id", "master_user_id") if isinstance(r.get(k), str)}
    holidays = {r["id"] for r in _rows(folder, "attendance_holidays")}
    for r in {r["request_id"]: r for r in sorted(_rows(folder, "api_requests"), key=lambda r: r["request_id"])}.values():
        service.apply(r)
    tables = replay_request_log(spark, Tables(spark, folder), os.path.join(out_dir, "steps"))
    wrong = {}
    for name in NAMES:
        got = [r.asDict() for r in tables[name].collect()]
        want = service.t[name]
        if name == "attendance_holidays":
            got, want = ([{**r, "id": r["id"] if r["id"] in holidays else None} for r in rows] for rows in (got, want))
        g, w = _shown(got, stored), _shown(want, stored)
        if g != w:
            wrong[name] = {"extra": sorted((g - w).elements())[:3], "missing": sorted((w - g).elements())[:3]}
    assert not wrong


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables_equal_one_by_one(spark, scale, out_dir):
    _compare(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale), out_dir)


def _crowded_log(seed: int) -> dict[str, list[tuple]]:
    """Made-up tables of a few rows and a log in which nearly every request meets the effects of others."""
    rnd = random.Random(seed)
    at = dt.datetime(2026, 10, 1)
    uid = lambda kind, i: f"{kind}0000000-0000-4000-8000-{i:012}"
    some = lambda kind, n: uid(kind, rnd.randrange(n))
    serial, badge, email = (lambda: rnd.choice("ABCDEF")), (lambda: rnd.choice("123")), (lambda: rnd.choice(["a@x.org", "b@x.org"]))
    day = lambda: f"2026-12-{rnd.randrange(1, 6):02}"
    routes = [
        lambda: ("POST", "/v1/connect", {"sn": serial()}), lambda: ("POST", "/v1/connect", {"sn": serial()}),
        lambda: ("POST", "/v1/device/updateStatus", {"sn": serial(), "online_status": rnd.randrange(2), "device_ip": "ip"}),
        lambda: ("PUT", f"/v1/connect/{some('d', 4)}", rnd.choice([{"sn": serial()}, {"sn": serial()}, {"device_ip": "own"}, {"online_status": 0}])),
        lambda: ("DELETE", f"/v1/connect/{some('d', 12)}", None),
        lambda: ("POST", "/v1/add", {"sn": serial(), "id": badge(), "name": "n", "image_left": "x", "image_right": "y"}),
        lambda: ("POST", "/v1/delete", {"sn": serial(), "id": badge()}),
        lambda: ("POST", "/api/auth", {"name": "n", "email": email(), "role": "staff"}),
        lambda: ("POST", "/api/group/add-group", {"user_id": some("a", 5), "group_ids": list({some("d", 4) for _ in range(2)})}),
        lambda: ("PUT", f"/api/users/update-user/{some('a', 5)}", {"name": f"n{rnd.randrange(99)}"}),
        lambda: ("DELETE", f"/api/users/{some('a', 20)}", None),
        lambda: ("POST", "/api/group", {"group_name": rnd.choice("PQRS"), "device_id": some("d", 4)}),
        lambda: ("PUT", f"/api/group/{some('b', 3)}", rnd.choice([{"group_name": rnd.choice("PQRS")}, {"device_id": some("d", 4)}, {"is_active": False}])),
        lambda: ("DELETE", f"/api/group/{some('b', 12)}", None),
        lambda: ("POST", "/api/group/members", {"group_id": some("b", 3), "user_id": some("a", 5)}),
        lambda: ("PUT", f"/api/group/members/{some('c', 3)}", {"user_id": some("a", 5)}),
        lambda: ("POST", "/api/group/rules", {"group_id": some("b", 3), "rule_name": "r", "start_time": "08:00", "end_time": "9:00"}),
        lambda: ("POST", "/api/holiday/bulk", {"holidays": [{"holiday_date": day(), "reason": "x"}, {"holiday_date": day()}]}),
        lambda: ("PUT", f"/api/holiday/{rnd.randrange(1, 4)}", {"holiday_date": day()}), lambda: ("DELETE", f"/api/holiday/{rnd.randrange(1, 9)}", None),
        lambda: ("POST", "/api/attendance-settings", {"work_start_time": "9:00", "work_end_time": "17:00", "weekly_holidays": [0]}),
        lambda: ("PATCH", f"/api/attendance-settings/{rnd.randrange(1, 6)}/status", None),
    ]
    log = []
    for i in range(300):
        method, path, body = rnd.choice(routes)()
        log.append((i + 1, at + dt.timedelta(seconds=i), method, path, "10.0.0.1", None, body and json.dumps(body)))
    user = lambda i: (uid("a", i), f"n{i}", "a@x.org" if i == 0 else None, None, "ABC"[i % 3], str(1 + i % 3), None if i == 4 else uid("a", i // 2), "inmate",
                      "x", "y", 0, 0, at, at)
    return {
        "devices": [(uid("d", i), "ABCD"[i], None, None, 1, at, "1.0.0", at, at) for i in range(4)],
        "users": [user(i) for i in range(5)],
        "access_groups": [(uid("b", i), "PQR"[i], None, True, uid("d", i), at, at) for i in range(3)],
        "group_users": [(uid("c", i), uid("b", i), uid("a", i), True, at) for i in range(3)],
        "access_rules": [], "device_access_logs": [], "purchase_order_files": [], "system_info": [],
        "attendance_settings": [(1, "09:00:00", "17:00:00", [0], True, at)],
        "attendance_holidays": [(i, dt.date(2026, 12, i), None, at) for i in (1, 2, 3)], "api_requests": log,
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_crowded_logs_equal_one_by_one(spark, seed, out_dir):
    for name, rows in _crowded_log(seed).items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    _compare(spark, out_dir, out_dir)


def test_copies_of_many_people_in_one_batch():
    """Each person and device is free from its own moment on, whoever else is in the batch."""
    columns = ["request_id", "position", "master_user_id", "sn", "ends", "stored_until"]
    rows = [(1, 0, "a", "s", 5, -1), (2, 0, "b", "s", 9, 3), (3, 0, "a", "t", 9, -1), (4, 0, "a", "s", 5, -1), (4, 1, "b", "s", 9, 3), (6, 0, "a", "s", 9, -1),
            (7, 0, "b", "s", 9, 3)]
    kept = _copied(pd.DataFrame(rows[::-1], columns=columns))
    assert list(zip(kept["request_id"], kept["master_user_id"], kept["sn"])) == [(1, "a", "s"), (3, "a", "t"), (4, "b", "s"), (6, "a", "s")]
