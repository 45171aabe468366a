"""Admin device edits and deletes, in arrival order.

Serials are unique: an edit may take a serial another device has just given
up, so edits are replayed per group of interacting requests (see
:mod:`gatehouse.plans.sequence`); deletes only need the first request per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.changes.common import first_wins, path_requests, written
from gatehouse.plans.joins import kept
from gatehouse.plans.sequence import node, replay_components, value_or_none
from gatehouse.sources.requests import is_integer_field, is_json_object, is_string_field
from gatehouse.sources.tables import SCHEMAS, Tables

DEVICE_COLUMNS = [f.name for f in SCHEMAS["devices"].fields]
TEXT_FIELDS = ["sn", "device_name", "device_ip", "firmware_version"]
PATCH_OUTCOME = ("request_id bigint, id string, status string, sn string, device_name string, device_ip string, "
                 "online_status smallint, firmware_version string, updated_at timestamp_ntz")


def _patch_fold(pdf):
    import pandas as pd

    fields = ["sn", "device_name", "device_ip", "online_status", "firmware_version", "updated_at"]
    state, holders, static = {}, {}, {}
    for r in pdf.itertuples(index=False):
        if r.found and r.id not in state:
            state[r.id] = {f: value_or_none(getattr(r, f"init_{f}")) for f in fields}
            holders.setdefault(state[r.id]["sn"], set()).add(r.id)
        if r.set_sn:
            static[r.new_sn] = bool(r.static_taken)
    out = []
    for r in pdf.itertuples(index=False):
        if not r.found:
            out.append((r.request_id, r.id, "not_found", None, None, None, None, None, None))
            continue
        cur = state[r.id]
        sets_any = r.set_sn or r.set_device_name or r.set_device_ip or r.set_firmware_version or r.set_online_status
        if not r.ok or not sets_any:
            status = "invalid"
        elif r.set_sn and (static.get(r.new_sn) or holders.get(r.new_sn, set()) - {r.id}):
            status = "sn_taken"
        else:
            status = "applied"
            if r.set_sn:
                holders.get(cur["sn"], set()).discard(r.id)
                holders.setdefault(r.new_sn, set()).add(r.id)
            for f in ["sn", "device_name", "device_ip", "firmware_version", "online_status"]:
                if getattr(r, f"set_{f}"):
                    cur[f] = value_or_none(getattr(r, f"new_{f}"))
            cur["updated_at"] = r.received_at
        out.append((r.request_id, r.id, status, *[cur[f] for f in fields]))
    return pd.DataFrame(out, columns=["request_id", "id", "status", *fields])


def device_edits(requests: DataFrame) -> DataFrame:
    """What each device edit request sets."""
    reqs = path_requests(requests, "PUT", "/v1/connect").withColumnRenamed("path_id", "id")
    body = F.col("body")
    ok = is_json_object(body)
    cols = {"request_id": F.col("request_id"), "id": F.col("id"), "received_at": F.col("received_at"), "ok": ok}
    for f in TEXT_FIELDS:
        v = F.get_json_object(body, f"$.{f}")
        cols[f"set_{f}"] = ok & is_string_field(body, f) & F.coalesce(v != "", F.lit(False))
        cols[f"new_{f}"] = v
    cols["set_online_status"] = ok & is_integer_field(body, "online_status")
    cols["new_online_status"] = F.get_json_object(body, "$.online_status").try_cast("smallint")
    return reqs.select(*[c.alias(n) for n, c in cols.items()])


def apply_device_edits(devices: DataFrame, reqs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes of edits in arrival order, and the devices afterwards."""
    untouched = devices.join(reqs.select("id").dropDuplicates(), "id", "left_anti")
    rows = devices.select("id", *[F.col(f).alias(f"init_{f}") for f in
                                  ["sn", "device_name", "device_ip", "online_status", "firmware_version", "updated_at"]],
                          F.lit(True).alias("found"))
    reqs = reqs.join(rows, "id", "left").withColumn("found", F.coalesce("found", F.lit(False)))
    held = untouched.select(F.col("sn").alias("new_sn"), F.lit(True).alias("static_taken")).dropDuplicates()
    reqs = reqs.join(held, "new_sn", "left").withColumn("static_taken", F.coalesce("static_taken", F.lit(False)))
    values = [node("sn", "init_sn"), node("sn", "new_sn", "ok AND set_sn AND NOT static_taken")]
    outcomes = replay_components(reqs, values, _patch_fold, PATCH_OUTCOME)
    changed = ["sn", "device_name", "device_ip", "online_status", "firmware_version", "updated_at"]
    last = outcomes.filter(F.col("status") == "applied").groupBy("id").agg(
        F.max_by(F.struct(*changed), "request_id").alias("s"))
    table = devices.join(last, "id", "left").select(*[
        F.when(F.col("s").isNotNull(), F.col(f"s.{c}")).otherwise(F.col(c)).alias(c) if c in changed else F.col(c)
        for c in DEVICE_COLUMNS])
    return outcomes, table


def patch_devices(devices: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Device edits: non-empty text fields and an integer status; serials stay unique."""
    return apply_device_edits(devices, kept(device_edits(requests), "device_edits"))


def delete_devices(devices: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Device deletes by id; groups, enrolments and logs keep their references."""
    reqs = path_requests(requests, "DELETE", "/v1/connect").withColumnRenamed("path_id", "id")
    present = devices.select("id", F.lit(True).alias("_here"))
    r = first_wins(reqs.join(present, "id", "left"), ["id"], F.coalesce("_here", F.lit(False)))
    outcomes = r.select("request_id", "id", F.when(F.col("_first"), "deleted").otherwise("not_found").alias("status"))
    return outcomes, devices.join(outcomes.filter(F.col("status") == "deleted").select("id"), "id", "left_anti")


# ---------------------------------------------------------------- jobs

def _job(spark: SparkSession, name: str, outcomes: DataFrame, table: DataFrame) -> DataFrame:
    from gatehouse.session import run_folder

    folder = run_folder(spark, name)
    result = written(spark, outcomes, folder, "outcomes")
    written(spark, table, folder, "devices")
    return result


def patch_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _job(spark, "patch_devices", *patch_devices(t.devices, t.api_requests))


def delete_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _job(spark, "delete_devices", *delete_devices(t.devices, t.api_requests))


DELETE_DEVICES_SQL = """
WITH r AS (SELECT DISTINCT request_id, regexp_extract(split_part(path, '?', 1), '^/v1/connect/([^/?]+)$', 1) AS id
           FROM api_requests WHERE method = 'DELETE' AND regexp_matches(split_part(path, '?', 1), '^/v1/connect/[^/?]+$')),
f AS (SELECT r.*, min(CASE WHEN id IN (SELECT id FROM devices) THEN request_id END) OVER (PARTITION BY id) AS first FROM r)
SELECT request_id, id, CASE WHEN request_id = first THEN 'deleted' ELSE 'not_found' END AS status FROM f
"""
