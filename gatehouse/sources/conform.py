"""Conform stored tables to their rules: type, fill defaults, split valid from rejected.

Each job keeps every input row and adds ``reason``: NULL for a valid row,
else the first rule it breaks, in a fixed order (required columns, lengths
in Unicode code points, allowed values, then uniqueness). Uniqueness is a
``row_number`` per key over a stated order, so all copies but the first are
rejected. Rows whose key is NULL never enter that window: a NULL key is
already rejected as missing, and keeping them out stops a mass of NULL keys
from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.text import too_long
from gatehouse.functions.times import ts_literal
from gatehouse.sources.tables import SCHEMAS, read_raw

ROLES = ["admin", "superadmin", "inmate", "staff", "guard"]
PALMS = ["left", "right"]
DEFAULT_FIRMWARE_URL = "https://example.com/firmware/default.tgz"
DEFAULT_BATCH_URL = "https://example.com/batch/default.csv"


def with_defaults(df: DataFrame, table: str, defaults: dict[str, Column]) -> DataFrame:
    """Cast to the declared schema; add missing columns with their default or NULL."""
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            default = defaults.get(field.name, F.lit(None))
            cols.append(default.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def first_of_key(df: DataFrame, key: str, order: list[Column], flag: str) -> DataFrame:
    """Add ``flag``: true on every row of a non-NULL ``key`` but the first in ``order``."""
    keyed = df.filter(F.col(key).isNotNull())
    w = Window.partitionBy(key).orderBy(*order)
    keyed = keyed.withColumn(flag, F.row_number().over(w) > 1)
    return keyed.unionByName(df.filter(F.col(key).isNull()).withColumn(flag, F.lit(False)))


def _reason(rules: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, name in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(name)) if expr is None else expr.when(c, F.lit(name))
    return expr


def _any_null(cols: list[str]) -> Column:
    out = None
    for c in cols:
        out = F.col(c).isNull() if out is None else out | F.col(c).isNull()
    return out


def conform_access_logs(logs: DataFrame, now) -> DataFrame:
    typed = with_defaults(logs, "device_access_logs", {"created_at": ts_literal(now)})
    ordered = first_of_key(typed, "id", [F.col("created_at").asc_nulls_last(), F.col("device_date_time").asc_nulls_last(),
                                         F.col("sn").asc_nulls_last()], "_dup_id")
    reason = _reason([
        (_any_null(["id", "sn", "name", "palm_type", "device_date_time"]), "null_required"),
        (too_long("sn", 50) | too_long("name", 100) | too_long("user_id", 100) | too_long("palm_type", 10), "too_long"),
        (~F.col("palm_type").isin(*PALMS), "bad_palm"),
        (F.col("_dup_id"), "duplicate_id"),
    ])
    return ordered.select(*[f.name for f in SCHEMAS["device_access_logs"].fields], reason.alias("reason"))


def conform_users(users: DataFrame, now) -> DataFrame:
    ts = ts_literal(now)
    typed = with_defaults(users, "users", {"role": F.lit("inmate"), "wiegand_flag": F.lit(0), "admin_auth": F.lit(0),
                                           "created_at": ts, "updated_at": ts})
    ordered = first_of_key(typed, "id", [F.col("created_at").asc_nulls_last(), F.col("updated_at").asc_nulls_last()],
                           "_dup_id")
    reason = _reason([
        (_any_null(["id", "name", "role"]), "null_required"),
        (too_long("name", 100) | too_long("email", 100) | too_long("user_id", 100) | too_long("master_user_id", 100)
         | too_long("sn", 50) | too_long("role", 20), "too_long"),
        (~F.col("role").isin(*ROLES), "bad_role"),
        (F.col("_dup_id"), "duplicate_id"),
    ])
    return ordered.select(*[f.name for f in SCHEMAS["users"].fields], reason.alias("reason"))


def conform_devices(devices: DataFrame, now) -> DataFrame:
    ts = ts_literal(now)
    typed = with_defaults(devices, "devices", {"online_status": F.lit(0), "firmware_version": F.lit("1.0.0"),
                                               "last_connect_time": ts, "created_at": ts, "updated_at": ts})
    order = [F.col("created_at").asc_nulls_last(), F.col("id").asc_nulls_last()]
    flagged = first_of_key(first_of_key(typed, "id", order, "_dup_id"), "sn", order, "_dup_sn")
    reason = _reason([
        (_any_null(["id", "sn", "online_status"]), "null_required"),
        (too_long("sn", 50) | too_long("device_name", 100) | too_long("device_ip", 50) | too_long("firmware_version", 20),
         "too_long"),
        (F.col("_dup_id"), "duplicate_id"),
        (F.col("_dup_sn"), "duplicate_sn"),
    ])
    return flagged.select(*[f.name for f in SCHEMAS["devices"].fields], reason.alias("reason"))


def conform_system_info(system_info: DataFrame, now) -> DataFrame:
    typed = with_defaults(system_info, "system_info", {
        "latest_firmware_version": F.lit("1.0.0"), "firmware_url": F.lit(DEFAULT_FIRMWARE_URL),
        "batch_import_url": F.lit(DEFAULT_BATCH_URL), "updated_at": ts_literal(now)})
    flagged = first_of_key(typed, "sn", [F.col("updated_at").asc_nulls_last(), F.col("firmware_url").asc_nulls_last()],
                           "_dup_sn")
    reason = _reason([
        (_any_null(["sn", "latest_firmware_version", "firmware_url", "batch_import_url"]), "null_required"),
        (too_long("sn", 50) | too_long("latest_firmware_version", 20) | too_long("firmware_url", 255)
         | too_long("batch_import_url", 255), "too_long"),
        (F.col("_dup_sn"), "duplicate_sn"),
    ])
    return flagged.select(*[f.name for f in SCHEMAS["system_info"].fields], reason.alias("reason"))


def write_conformed(conformed: DataFrame, clean_path: str, reject_path: str) -> None:
    """Valid rows to the clean table; rejected rows, by reason, to the reject folder."""
    conformed.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    conformed.filter(F.col("reason").isNotNull()).write.mode("overwrite").partitionBy("reason").parquet(reject_path)


# ---------------------------------------------------------------- jobs

NOW = "2026-12-01 00:00:00"


def _run(spark: SparkSession, tables_dir: str, table: str, fn) -> DataFrame:
    from gatehouse.session import run_folder

    conformed = fn(read_raw(spark, tables_dir, table), NOW).checkpoint(eager=True)
    folder = run_folder(spark, f"conform_{table}")
    write_conformed(conformed, f"{folder}/clean", f"{folder}/rejected")
    return conformed


def conform_access_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "device_access_logs", conform_access_logs)


def conform_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "users", conform_users)


def conform_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "devices", conform_devices)


def conform_system_info_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "system_info", conform_system_info)


# ------------------------------------------------- reference SQL (DuckDB)

CONFORM_ACCESS_LOGS_SQL = """
WITH r AS (SELECT *, CASE WHEN id IS NULL THEN 1 ELSE row_number() OVER (PARTITION BY id
             ORDER BY created_at NULLS LAST, device_date_time NULLS LAST, sn NULLS LAST) END AS rn FROM device_access_logs)
SELECT id, sn, name, user_id, palm_type, device_date_time, created_at,
       CASE WHEN id IS NULL OR sn IS NULL OR name IS NULL OR palm_type IS NULL OR device_date_time IS NULL THEN 'null_required'
            WHEN length(sn) > 50 OR length(name) > 100 OR length(user_id) > 100 OR length(palm_type) > 10 THEN 'too_long'
            WHEN palm_type NOT IN ('left', 'right') THEN 'bad_palm'
            WHEN rn > 1 THEN 'duplicate_id' END AS reason
FROM r
"""

CONFORM_USERS_SQL = """
WITH r AS (SELECT *, CASE WHEN id IS NULL THEN 1 ELSE row_number() OVER (PARTITION BY id
             ORDER BY created_at NULLS LAST, updated_at NULLS LAST) END AS rn FROM users)
SELECT id, name, email, password_hash, sn, user_id, master_user_id, role, image_left, image_right, wiegand_flag,
       admin_auth, created_at, updated_at,
       CASE WHEN id IS NULL OR name IS NULL OR role IS NULL THEN 'null_required'
            WHEN length(name) > 100 OR length(email) > 100 OR length(user_id) > 100 OR length(master_user_id) > 100
                 OR length(sn) > 50 OR length(role) > 20 THEN 'too_long'
            WHEN role NOT IN ('admin', 'superadmin', 'inmate', 'staff', 'guard') THEN 'bad_role'
            WHEN rn > 1 THEN 'duplicate_id' END AS reason
FROM r
"""

CONFORM_DEVICES_SQL = """
WITH r AS (SELECT *,
             CASE WHEN id IS NULL THEN 1 ELSE row_number() OVER (PARTITION BY id ORDER BY created_at NULLS LAST, id) END AS rn_id,
             CASE WHEN sn IS NULL THEN 1 ELSE row_number() OVER (PARTITION BY sn ORDER BY created_at NULLS LAST, id NULLS LAST) END AS rn_sn
           FROM devices)
SELECT id, sn, device_name, device_ip, online_status, last_connect_time, firmware_version, created_at, updated_at,
       CASE WHEN id IS NULL OR sn IS NULL OR online_status IS NULL THEN 'null_required'
            WHEN length(sn) > 50 OR length(device_name) > 100 OR length(device_ip) > 50 OR length(firmware_version) > 20
                 THEN 'too_long'
            WHEN rn_id > 1 THEN 'duplicate_id'
            WHEN rn_sn > 1 THEN 'duplicate_sn' END AS reason
FROM r
"""

CONFORM_SYSTEM_INFO_SQL = """
WITH r AS (SELECT *, CASE WHEN sn IS NULL THEN 1 ELSE row_number() OVER (PARTITION BY sn
             ORDER BY updated_at NULLS LAST, firmware_url NULLS LAST) END AS rn FROM system_info)
SELECT sn, latest_firmware_version, firmware_url, batch_import_url, updated_at,
       CASE WHEN sn IS NULL OR latest_firmware_version IS NULL OR firmware_url IS NULL OR batch_import_url IS NULL
                 THEN 'null_required'
            WHEN length(sn) > 50 OR length(latest_firmware_version) > 20 OR length(firmware_url) > 255
                 OR length(batch_import_url) > 255 THEN 'too_long'
            WHEN rn > 1 THEN 'duplicate_sn' END AS reason
FROM r
"""
