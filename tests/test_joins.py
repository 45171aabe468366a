"""Keys that a large part of all rows hold."""

from __future__ import annotations

import datetime as dt
import json
import random

from gatehouse.changes.groups import create_groups
from gatehouse.plans.joins import look_up, settle_claims
from gatehouse.sources.tables import SCHEMAS


def test_look_up_equals_a_left_join(spark):
    many = spark.createDataFrame([(i, "hot" if i % 3 == 0 else None if i % 7 == 0 else f"k{i % 2000}") for i in range(5000)], "n int, k string")
    one = spark.createDataFrame([("hot", 1), *[(f"k{i}", i) for i in range(0, 2000, 2)]], "k string, v int")
    assert sorted(map(repr, look_up(many, one, "k").select("n", "k", "v").collect())) == \
        sorted(map(repr, many.join(one, "k", "left").select("n", "k", "v").collect()))


def test_claims_are_settled_in_order(spark):
    rnd = random.Random(4)
    for size in (3, 40):
        claims = [(i, f"a{rnd.randrange(size)}" if rnd.random() < 0.6 else "hot", f"b{rnd.randrange(size)}") for i in range(300)]
        taken, expected = set(), []
        for claim in claims:
            if not taken.intersection(claim[1:]):
                taken.update(claim[1:])
                expected.append(claim)
        got = settle_claims(spark.createDataFrame(claims, "request_id long, a string, b string"), ["a", "b"])
        assert sorted(map(tuple, got.select("request_id", "a", "b").collect())) == expected


def test_a_third_of_the_requests_name_one_device(spark):
    """Made-up requests; no stage may give one task the requests of a single device."""
    at = dt.datetime(2026, 10, 1)
    body = lambda i: json.dumps({"group_name": f"Group {i % 1500}", "device_id": "d0" if i % 3 == 0 else f"d{i % 400}"})
    requests = spark.createDataFrame([(i, at, "POST", "/api/group", None, None, body(i)) for i in range(3000)], SCHEMAS["api_requests"])
    devices = spark.createDataFrame([(f"d{i}", f"s{i}", None, None, 1, None, None, at, at) for i in range(300)], SCHEMAS["devices"])
    outcomes, table = create_groups(spark.createDataFrame([], SCHEMAS["access_groups"]), devices, requests)
    names, held, expected = set(), set(), {}
    for i in range(3000):
        sent = json.loads(body(i))
        name, device = sent["group_name"], sent["device_id"]
        expected[i] = ("name_taken" if name in names else "device_not_found" if int(device[1:]) >= 300 else "device_has_group" if device in held else "created")
        if expected[i] == "created":
            names.add(name)
            held.add(device)
    assert {r.request_id: r.status for r in outcomes.collect()} == expected
    assert table.count() == len(names)
