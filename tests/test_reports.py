from __future__ import annotations

import datetime as dt

from gatehouse.operators import reports
from gatehouse.sources.tables import SCHEMAS

def _logs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["device_access_logs"])


def _devices(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["devices"])


T0 = dt.datetime(2026, 10, 1, 9, 0, 0)


def test_report_bounds_and_unknown_serial(spark):
    logs = _logs(spark, [
        ("a", "SN1", "Ann", "1", "left", T0, T0),
        ("b", "SN9", "Bob", "2", "left", T0 + dt.timedelta(days=1), T0),  # unknown serial, exactly the end bound
        ("c", "SN1", "Cy", "3", "left", T0 + dt.timedelta(days=1, seconds=1), T0),
    ])
    devices = _devices(spark, [("d1", "SN1", "Door", None, 1, None, None, None, None)])
    out = reports.access_report(logs, devices, start="2026-10-01", end="2026-10-02 09:00:00").collect()
    assert {r.id: r.device_name for r in out} == {"a": "Door", "b": None}
    # One bound alone is ignored.
    assert reports.access_report(logs, devices, start="2026-10-05").count() == 3


def test_report_wildcards_and_paging(spark):
    logs = _logs(spark, [(f"id{i:02d}", "PV_A", f"N{i}", "1", "right", T0, T0 + dt.timedelta(seconds=i)) for i in range(12)])
    devices = _devices(spark, [])
    page = reports.access_report(logs, devices, sn="v_a", page=2, limit=5).collect()
    assert [r.position for r in page] == [6, 7, 8, 9, 10]
    assert {r.total for r in page} == {12}
    assert page[0].id == "id06"  # created_at descending


def test_recent_page_past_end(spark):
    logs = _logs(spark, [("x", "S", "N", "1", "left", T0, T0)])
    assert reports.recent_access_logs(logs, page=5, limit=10).count() == 0


def test_series_zero_fills(spark):
    logs = _logs(spark, [("x", "S", "N", "1", "left", T0, T0), ("y", "S", "N", "1", "left", T0, T0)])
    rows = {r.day.isoformat(): r.today_granted for r in reports.daily_dashboard_series(logs, "2026-09-30", "2026-10-02").collect()}
    assert rows == {"2026-09-30": 0, "2026-10-01": 2, "2026-10-02": 0}


def test_approx_people_within_two_percent(spark, mid_dir):
    from gatehouse.sources.tables import Tables

    users = Tables(spark, mid_dir).users
    exact = users.selectExpr("count(distinct coalesce(master_user_id, id)) n").first().n
    est = reports.approx_dashboard_people(users).first().approx_users
    assert abs(est - exact) <= 0.02 * exact
    assert est == reports.approx_dashboard_people(users).first().approx_users
