"""People joined over several kinds of keys, and access decisions at the edges of rules."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from gatehouse.operators.access import audit_access_decisions
from gatehouse.operators.identity import unify_people, unify_people_job
from gatehouse.operators.unusual import flag_unusual_scans
from gatehouse.plans.components import contract
from gatehouse.sources.tables import SCHEMAS, Tables


def united(rows):
    """Persons of ``(id, name, email, badge, master)`` rows by joining sets one link at a time."""
    parent = {}

    def top(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for id_, name, email, badge, master in rows:
        plain = lambda v: (v or "").strip(" ").lower()
        keys = [("id", master or None), ("email", plain(email) or None), ("badge", (badge, plain(name)) if badge and plain(name) else None)]
        for kind, value in keys:
            if value is not None:
                parent[top(("id", id_))] = top((kind, value))
    members = defaultdict(list)
    for row in rows:
        members[top(("id", row[0]))].append(row[0])
    return Counter((row[0], min(members[top(("id", row[0]))]), len(members[top(("id", row[0]))])) for row in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_people_of_the_tables(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = [tuple(r) for r in Tables(spark, folder).users.select("id", "name", "email", "user_id", "master_user_id").collect()]
    assert Counter(map(tuple, unify_people_job(spark, folder).collect())) == united(rows)


def test_long_chain_and_shared_email(spark):
    """Made-up rows: a chain of 10,000 masters, and an email that 5,000 others share."""
    chain = [(f"c{i:05}", "x", None, None, f"c{i + 1:05}") for i in range(10_000)]
    shared = [(f"e{i:05}", "y", " Shared@X.org" if i % 2 else "shared@x.org ", None, None) for i in range(5_000)]
    odd = [("o1", "Ana", "", "", ""), ("o2", "ana ", "  ", "7", None), ("o3", " ANA", None, "7", None), ("o4", "Ana", None, "8", "gone"), ("o5", None, None, "8", "gone")]
    rows = chain + shared + odd
    users = spark.createDataFrame(rows, "id string, name string, email string, user_id string, master_user_id string").repartition(6)
    assert Counter(map(tuple, unify_people(users).collect())) == united(rows)


def test_links_without_nodes(spark):
    links = spark.createDataFrame([("a", "a"), (None, "b")], "a string, b string")
    assert sorted(map(tuple, contract(links).collect())) == [("a", "a")]
    assert contract(links.limit(0)).count() == 0


def test_decisions_at_the_edges(spark):
    """Made-up gates: A is open over midnight on Fridays, B all week, C on weekday mornings, D has a faulty rule."""
    day = dt.datetime(2026, 10, 1)
    T = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    devices = T("devices", [(f"d{s}", s, None, None, 1, None, None, day, day) for s in "ABCDE"])
    groups = T("access_groups", [(f"g{s}", s, None, s != "E", f"d{s}", day, day) for s in "ABCDE"])
    users = T("users", [(f"u{b}", "n", None, None, "A", b, None, "inmate", None, None, 0, 0, day, day) for b in "12"])
    members = T("group_users", [(f"m{s}{b}", f"g{s}", f"u{b}", b == "1", day) for s in "ABCDE" for b in "12"])
    rule = lambda s, days, a, b, over: (f"r{s}{a}", f"g{s}", "r", days, a, b, over, True, day, day)
    rules = T("access_rules", [rule("A", ["Fri"], "22:00:00", "02:00:00", True), rule("C", ["Mon", "Thu"], "08:00:00", "12:00:00", None),
                               rule("C", None, "09:00:00", "12:30:00", False), rule("D", None, "18:00:00", "06:00:00", False)])
    scans = {  # 2 October 2026 is a Friday.
        ("A", "1", "2026-10-02 22:00:00"): "allowed", ("A", "1", "2026-10-03 02:00:00"): "allowed", ("A", "1", "2026-10-03 02:00:00.001"): "outside_hours",
        ("A", "1", "2026-10-02 01:00:00"): "outside_hours", ("A", "2", "2026-10-02 22:00:00"): "not_permitted", ("A", "9", "2026-10-02 22:00:00"): "not_member",
        ("A", None, "2026-10-02 22:00:00"): "not_member", ("B", "1", "2026-10-02 03:00:00"): "allowed", ("C", "1", "2026-10-01 08:00:00"): "allowed",
        ("C", "1", "2026-10-02 08:00:00"): "outside_hours", ("C", "1", "2026-10-02 12:30:00"): "allowed", ("D", "1", "2026-10-02 20:00:00"): "outside_hours",
        ("E", "1", "2026-10-02 20:00:00"): "no_group", ("Z", "1", "2026-10-02 20:00:00"): "no_group",
    }
    logs = T("device_access_logs", [(str(i), sn, "n", badge, "left", dt.datetime.fromisoformat(at), day) for i, (sn, badge, at) in enumerate(scans)])
    out = audit_access_decisions(logs, devices, groups, members, users, rules).collect()
    assert {int(r.id): r.decision for r in out} == dict(enumerate(scans.values())) and len(out) == len(scans)


def test_planted_scans_rank_above_usual_ones(spark):
    """Made-up scans: 30 people with two doors and office hours each, and four scans out of place."""
    at = lambda day, hour: dt.datetime(2026, 10, 1 + day, hour, 5)
    usual = [(f"s{p}-{d}-{h}", f"door{p % 10 + h % 2}", "n", f"b{p}", "left", at(d, h), None) for p in range(30) for d in range(20) for h in (8, 17)]
    planted = [(f"odd{p}", f"door{(p + 5) % 10}", "n", f"b{p}", "left", at(3, 3), None) for p in range(4)]
    others = [("new", "door1", "n", "newcomer", "left", at(3, 3), None), ("none", "door1", "n", None, "left", at(3, 3), None)]
    out = {r.id: r for r in flag_unusual_scans(spark.createDataFrame(usual + planted + others, SCHEMAS["device_access_logs"])).collect()}
    assert len(out) == len(usual + planted + others)
    assert {i for i, r in out.items() if r.unusual} == {p[0] for p in planted}
    assert min(out[p[0]].score for p in planted) > max(out[u[0]].score for u in usual)
    assert out["none"].score == 0
