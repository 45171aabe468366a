"""Every job that has reference SQL beside it matches that SQL in DuckDB.

Jobs are found by naming convention: ``<name>_job`` with ``<NAME>_SQL`` in
the same module. Both scales are checked, including the table copy with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest
from oracle import diff, duck

MODULES = [
    "gatehouse.operators.reports", "gatehouse.operators.attendance", "gatehouse.operators.people",
    "gatehouse.operators.access", "gatehouse.operators.integrity", "gatehouse.sources.history", "gatehouse.operators.devices", "gatehouse.operators.groups", "gatehouse.operators.probes",
    "gatehouse.sources.ingest", "gatehouse.sources.conform", "gatehouse.sources.requests",
    "gatehouse.sources.attachments", "gatehouse.sources.payloads", "gatehouse.operators.presence", "gatehouse.changes.settings",
    "gatehouse.changes.holidays", "gatehouse.changes.users", "gatehouse.changes.devices",
    "gatehouse.changes.groups", "gatehouse.streaming.scans",
    "gatehouse.streaming.heartbeats", "gatehouse.streaming.presence", "gatehouse.streaming.dashboard", "gatehouse.streaming.attendance",
]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.endswith("_job"):
                sql = getattr(mod, attr[: -len("_job")].upper() + "_SQL", None)
                if sql is not None:
                    out.append(pytest.param(getattr(mod, attr), sql, id=attr[: -len("_job")]))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert diff(job(spark, folder), duck(folder), sql) is None
