"""Plan shape checks: read paths stay in the JVM and never funnel raw rows into one task."""

from __future__ import annotations

import re

import pytest

from gatehouse.operators import attendance, groups, people, reports
from gatehouse.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _reads(spark, folder):
    t = Tables(spark, folder)
    return {
        "access_report_page": reports.access_report(t.device_access_logs, t.devices, palm_type="left", start="2026-10-05",
                                                    end="2026-10-11", page=2, limit=50),
        "recent_access_logs": reports.recent_access_logs(t.device_access_logs, page=3, limit=20),
        "missed_punch_ins": attendance.missed_punch_ins(t.users, t.device_access_logs, "2026-10-15", "09:00:00"),
        "search_users": people.search_users(t.users, search="a", page=1, limit=10),
        "person_directory": people.person_directory(t.users, t.devices, page=1, limit=20),
        "group_members": groups.group_members(t.group_users, t.access_groups, t.users, page=1, limit=20),
        "dashboard_kpis": reports.dashboard_kpis(t.users, t.devices, t.device_access_logs, "2026-10-15"),
    }


@pytest.mark.parametrize("name", ["access_report_page", "recent_access_logs", "missed_punch_ins", "search_users",
                                  "person_directory", "group_members", "dashboard_kpis"])
def test_read_plans(spark, small_dir, name):
    plan = _plan(_reads(spark, small_dir)[name])
    assert not any(node in plan for node in PYTHON_NODES)
    # A single-partition exchange may only carry partial aggregates or an already bounded top-k.
    for line in plan.splitlines():
        if "Exchange SinglePartition" in line:
            below = plan[plan.index(line):].splitlines()[1:3]
            assert any(re.search(r"HashAggregate|TakeOrderedAndProject|GlobalLimit|LocalLimit", b) for b in below), below


def test_day_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(_reads(spark, small_dir)["missed_punch_ins"])
    assert re.search(r"PushedFilters: \[[^\]]*device_date_time", plan)


def test_page_is_top_k(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(_reads(spark, small_dir)["recent_access_logs"])
