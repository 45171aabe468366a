"""Streams drained across a stop and restart equal their batch counterparts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from oracle import rows_of_spark

from gatehouse.operators.presence import apply_heartbeats, device_presence, heartbeat_events, transitions
from gatehouse.sources.ingest import ingest_scans
from gatehouse.sources.tables import SCHEMAS, Tables
from gatehouse.streaming.attendance import missed_so_far, stream_missed_punch_ins
from gatehouse.streaming.heartbeats import current_devices, stream_apply_heartbeats
from gatehouse.streaming.presence import (
    live_devices, read_sessions, stream_device_presence, stream_live_presence, stream_live_presence_job,
)
from gatehouse.streaming.scans import read_stream_outcomes, stream_scans
from gatehouse.streaming.sources import table_stream


def _land(small_dir, landing, parts):
    """Split the request log into files; each part is (name, lo, hi) on request order."""
    table = pq.read_table(os.path.join(small_dir, "api_requests.parquet")).sort_by("request_id")
    n = table.num_rows
    for name, lo, hi in parts:
        pq.write_table(table.slice(int(lo * n), int((hi - lo) * n)), os.path.join(landing, f"api_requests_{name}.parquet"))


def _first_copy(small_dir, landing, name):
    """Land again one record of the first file, as at-least-once delivery does."""
    table = pq.read_table(os.path.join(small_dir, "api_requests.parquet")).sort_by("request_id")
    scans = table.filter(pc.equal(table["path"], "/v1/pass_list")).slice(0, 1)
    pq.write_table(scans, os.path.join(landing, f"api_requests_{name}.parquet"))


def _same(a, b):
    return sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


def test_scan_stream_survives_restart(spark, small_dir, out_dir):
    landing = os.path.join(out_dir, "landing")
    os.makedirs(landing)
    _land(small_dir, landing, [("a", 0, 0.5)])
    log, quarantine, ck = (os.path.join(out_dir, x) for x in ("log", "quarantine", "ck"))
    stream_scans(table_stream(spark, landing, "api_requests"), log, quarantine, ck)
    _land(small_dir, landing, [("b", 0.5, 1.0)])
    _first_copy(small_dir, landing, "c")
    stream_scans(table_stream(spark, landing, "api_requests"), log, quarantine, ck)
    got = read_stream_outcomes(spark, log, quarantine)
    want = ingest_scans(Tables(spark, small_dir).api_requests)
    assert got.count() == got.select("request_id").distinct().count()
    assert _same(got, want)


def test_heartbeat_stream_keeps_highest_request(spark, small_dir, out_dir):
    landing = os.path.join(out_dir, "landing")
    os.makedirs(landing)
    # The later half lands first, so the second batch holds lower request ids.
    _land(small_dir, landing, [("a", 0.5, 1.0)])
    t = Tables(spark, small_dir)
    table, ck = os.path.join(out_dir, "devices"), os.path.join(out_dir, "ck")
    stream_apply_heartbeats(t.devices, table_stream(spark, landing, "api_requests"), table, ck)
    _land(small_dir, landing, [("b", 0.0, 0.5)])
    stream_apply_heartbeats(t.devices, table_stream(spark, landing, "api_requests"), table, ck)
    assert _same(current_devices(spark, table), apply_heartbeats(t.devices, t.api_requests))


def test_presence_stream_joins_sessions_late(spark, small_dir, out_dir):
    landing = os.path.join(out_dir, "landing")
    os.makedirs(landing)
    sessions, ck = os.path.join(out_dir, "sessions"), os.path.join(out_dir, "ck")
    # Every other part lands first, so the second run fills gaps inside known sessions.
    _land(small_dir, landing, [(f"a{i}", i / 8, (i + 1) / 8) for i in range(0, 8, 2)])
    stream_device_presence(table_stream(spark, landing, "api_requests", max_files_per_trigger=1), sessions, ck)
    _land(small_dir, landing, [(f"b{i}", i / 8, (i + 1) / 8) for i in range(1, 8, 2)])
    stream_device_presence(table_stream(spark, landing, "api_requests", max_files_per_trigger=2), sessions, ck)
    requests = Tables(spark, small_dir).api_requests
    posts = requests.filter("method = 'POST' AND path = '/v1/connect'")
    assert _same(transitions(read_sessions(spark, sessions)), device_presence(heartbeat_events(posts)))


def _requests(spark, rows):
    """Made-up requests ``(request_id, time, path, body)`` of one day."""
    return spark.createDataFrame(
        [(i, dt.datetime.fromisoformat(f"2026-10-01 {at}"), "POST", path, "10.0.0.1", None, body) for i, at, path, body in rows],
        SCHEMAS["api_requests"])


def test_a_heartbeat_between_two_sessions_joins_them(spark, out_dir):
    landing, sessions, ck = (os.path.join(out_dir, x) for x in ("landing", "sessions", "ck"))
    beat = lambda i, at: (i, at, "/v1/connect", '{"sn":"A"}')
    seen = []
    for name, rows in [("a", [beat(1, "08:00:00"), beat(2, "08:00:16"), beat(3, "09:00:00")]), ("b", [beat(4, "08:00:08")])]:
        _requests(spark, rows).coalesce(1).write.parquet(f"{landing}/api_requests_{name}.parquet")
        stream_device_presence(table_stream(spark, landing, "api_requests"), sessions, ck)
        seen.append(sorted((r.state, str(r.at)[11:]) for r in transitions(read_sessions(spark, sessions)).collect()))
    assert seen[0] == [("offline", "08:00:10"), ("offline", "08:00:26"), ("online", "08:00:00"), ("online", "08:00:16"), ("online", "09:00:00")]
    assert seen[1] == [("offline", "08:00:26"), ("online", "08:00:00"), ("online", "09:00:00")]


def test_devices_go_offline_while_the_stream_runs(spark, out_dir):
    landing, table, ck = (os.path.join(out_dir, x) for x in ("landing", "table", "ck"))
    at = dt.datetime(2026, 9, 1)
    devices = spark.createDataFrame([("d1", "A", "Gate", None, 1, None, "1.0.0", at, at), ("d2", "B", None, None, 1, at, None, at, at)],
                                    SCHEMAS["devices"])
    steps = [
        [(1, "08:00:05", "/v1/connect", '{"sn":"A"}')],
        [(3, "08:01:00", "/v1/device/updateStatus", '{"sn":"C","online_status":1}')],
        [(2, "08:00:58", "/v1/connect", '{"sn":"A"}')],
        [(4, "08:02:00", "/other", None)],
    ]
    seen = []
    for i, rows in enumerate(steps):
        _requests(spark, rows).coalesce(1).write.parquet(f"{landing}/api_requests_{i}.parquet")
        stream_live_presence(devices, table_stream(spark, landing, "api_requests"), table, ck)
        seen.append({r.sn: (r.online_status, str(r.updated_at)[5:]) for r in live_devices(spark, table).collect()})
    # B was silent before the log starts, so the first minute in it is 08:01.
    assert seen[0] == {"A": (1, "10-01 08:00:05"), "B": (1, "09-01 00:00:00")}
    assert seen[1] == {"A": (0, "10-01 08:01:00"), "B": (0, "10-01 08:01:00"), "C": (1, "10-01 08:01:00")}
    assert seen[2] == {"A": (1, "10-01 08:00:58"), "B": (0, "10-01 08:01:00"), "C": (1, "10-01 08:01:00")}
    assert seen[3] == {"A": (0, "10-01 08:02:00"), "B": (0, "10-01 08:01:00"), "C": (0, "10-01 08:02:00")}


def test_live_presence_in_any_batches_equals_one_batch(spark, small_dir, out_dir):
    landing = os.path.join(out_dir, "landing")
    os.makedirs(landing)
    t = Tables(spark, small_dir)
    table, ck = os.path.join(out_dir, "table"), os.path.join(out_dir, "ck")
    for parts in ([("a", 0.6, 1.0), ("b", 0.0, 0.3)], [("c", 0.3, 0.6)]):
        _land(small_dir, landing, parts)
        stream_live_presence(t.devices, table_stream(spark, landing, "api_requests", max_files_per_trigger=1), table, ck)
    assert _same(live_devices(spark, table), stream_live_presence_job(spark, small_dir))


def test_missed_punch_ins_count_late_arrivals_before_the_cut_off(spark, out_dir):
    """Made-up scans of three people; work starts at nine."""
    landing, path, ck = (os.path.join(out_dir, x) for x in ("landing", "days", "ck"))
    at = lambda text: dt.datetime.fromisoformat(f"2026-10-{text}")
    settings = spark.createDataFrame([(1, "09:00:00", "17:00:00", [], True, at("01"))], SCHEMAS["attendance_settings"])
    users = spark.createDataFrame([(f"u{b}", b, f"{b}@x.org", None, "A", b, None, "staff", None, None, 0, 0, None, None) for b in "123"], SCHEMAS["users"])
    scan = lambda i, badge, made, arrived: (str(i), "A", "n", badge, "left", at(made), at(arrived))
    batches = [
        [scan(1, "1", "05 08:00", "05 08:00")],
        [scan(2, "2", "05 07:00", "05 09:00"), scan(3, "3", "05 08:00", "05 09:00:00.001")],
        [scan(4, "1", "06 08:00", "06 08:00")],
    ]
    seen = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["device_access_logs"]).coalesce(1).write.parquet(f"{landing}/device_access_logs_{i}.parquet")
        stream_missed_punch_ins(settings, table_stream(spark, landing, "device_access_logs"), path, ck)
        seen.append(sorted((r.day.day, r.id, r.closed) for r in missed_so_far(settings, users, path).collect()))
    assert seen == [[(5, "u2", False), (5, "u3", False)], [(5, "u3", True)], [(5, "u3", True), (6, "u2", False), (6, "u3", False)]]
