"""Scanner fleet reads: device search, lookups and the firmware plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.text import search_any, where
from gatehouse.functions.versions import is_newer
from gatehouse.operators.people import lookup_by_keys
from gatehouse.plans.paging import clamp_page, order_by, ranked_page
from gatehouse.sources.tables import Tables

DEVICE_COLUMNS = ["id", "sn", "device_name", "device_ip", "online_status", "last_connect_time", "firmware_version",
                  "created_at", "updated_at"]
DEVICE_SORTS = ["sn", "device_name", "device_ip", "online_status", "updated_at", "last_connect_time", "created_at"]
DEFAULT_FIRMWARE = "1.0.0"


def search_devices(devices: DataFrame, search=None, status=None, page=None, limit=None, sort_by=None,
                   order=None) -> DataFrame:
    """The device listing: search on serial, name and address, status filter."""
    rows = where(devices.select(*DEVICE_COLUMNS), [
        search_any(["sn", "device_name", "device_ip"], search),
        None if status is None or status == "" else F.col("online_status") == F.lit(int(status)),
    ])
    keys = order_by(sort_by, order, DEVICE_SORTS, "created_at")
    return ranked_page(rows, keys, clamp_page(page, limit, 10)).select("position", *DEVICE_COLUMNS, "total")


def lookup_devices(devices: DataFrame, keys: DataFrame | None) -> DataFrame:
    return lookup_by_keys(devices, keys, "id", DEVICE_COLUMNS[1:])


def upgrade_decision(target: F.Column, current: F.Column, url: F.Column) -> tuple[F.Column, F.Column]:
    """``need`` and ``url`` for a current version against an optional target."""
    need = F.when(target.isNull(), F.lit(False)).otherwise(is_newer(target, current))
    return need, F.when(need, url).otherwise(F.lit(""))


def fleet_firmware_plan(devices: DataFrame, system_info: DataFrame) -> DataFrame:
    """Per device: stored version (NULL read as 1.0.0), its target, and whether to upgrade."""
    targets = system_info.select("sn", F.col("latest_firmware_version").alias("target"), "firmware_url")
    joined = devices.select("sn", F.coalesce("firmware_version", F.lit(DEFAULT_FIRMWARE)).alias("current")).join(
        targets, "sn", "left"
    )
    need, url = upgrade_decision(F.col("target"), F.col("current"), F.col("firmware_url"))
    return joined.select("sn", "current", "target", need.alias("need"), url.alias("url"))


# ---------------------------------------------------------------- jobs

def search_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online devices whose serial, name or address contains "0", by last contact."""
    return search_devices(Tables(spark, tables_dir).devices, search="0", status=1, page=1, limit=100,
                          sort_by="last_connect_time", order="desc")


def lookup_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices named by access groups, dangling ids included."""
    t = Tables(spark, tables_dir)
    keys = t.access_groups.select(F.col("device_id").alias("key")).filter(F.col("key").isNotNull())
    return lookup_devices(t.devices, keys)


def fleet_firmware_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fleet_firmware_plan(t.devices, t.system_info)


# ------------------------------------------------- reference SQL (DuckDB)

# Version parts as numbers: digits parse, '' is 0, anything else is NULL, and a
# NULL comparison counts as false.
_PART = """CASE WHEN coalesce(split_part({v}, '.', {i}), '') = '' THEN 0::DECIMAL(38,0)
     WHEN regexp_full_match(split_part({v}, '.', {i}), '[0-9]+') THEN split_part({v}, '.', {i})::DECIMAL(38,0) END"""


def _newer_sql(target: str, current: str) -> str:
    t = [_PART.format(v=target, i=i) for i in (1, 2, 3)]
    c = [_PART.format(v=current, i=i) for i in (1, 2, 3)]
    return (f"(coalesce(({t[0]}) > ({c[0]}), false) OR (coalesce(({t[0]}) = ({c[0]}), false) AND "
            f"coalesce(({t[1]}) > ({c[1]}), false)) OR (coalesce(({t[0]}) = ({c[0]}), false) AND "
            f"coalesce(({t[1]}) = ({c[1]}), false) AND coalesce(({t[2]}) > ({c[2]}), false)))")


SEARCH_DEVICES_SQL = """
WITH m AS (
  SELECT id, sn, device_name, device_ip, online_status, last_connect_time, firmware_version, created_at, updated_at
  FROM devices WHERE (sn ILIKE '%0%' OR device_name ILIKE '%0%' OR device_ip ILIKE '%0%') AND online_status = 1),
r AS (SELECT row_number() OVER (ORDER BY last_connect_time DESC NULLS FIRST, id) AS position, *,
             count(*) OVER () AS total FROM m)
SELECT * FROM r WHERE position <= 100
"""

LOOKUP_DEVICES_SQL = """
WITH k AS (SELECT DISTINCT device_id AS key FROM access_groups WHERE device_id IS NOT NULL)
SELECT k.key, d.id IS NOT NULL AS found, d.sn, d.device_name, d.device_ip, d.online_status, d.last_connect_time,
       d.firmware_version, d.created_at, d.updated_at
FROM k LEFT JOIN devices d ON d.id = k.key
"""

FLEET_FIRMWARE_PLAN_SQL = f"""
WITH j AS (
  SELECT d.sn, coalesce(d.firmware_version, '1.0.0') AS current, s.latest_firmware_version AS target, s.firmware_url
  FROM devices d LEFT JOIN system_info s ON s.sn = d.sn),
n AS (SELECT *, CASE WHEN target IS NULL THEN false ELSE {_newer_sql('target', 'current')} END AS need FROM j)
SELECT sn, current, target, need, CASE WHEN need THEN firmware_url ELSE '' END AS url FROM n
"""
