"""Declared schemas of the stored tables and readers for them.

Every table is read with an explicit schema, never inferred, so a job fails
fast on a drifted file instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, TS, I = T.StringType(), T.TimestampNTZType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "devices": _schema(
        ("id", S), ("sn", S), ("device_name", S), ("device_ip", S), ("online_status", T.ShortType()),
        ("last_connect_time", TS), ("firmware_version", S), ("created_at", TS), ("updated_at", TS),
    ),
    "system_info": _schema(
        ("sn", S), ("latest_firmware_version", S), ("firmware_url", S), ("batch_import_url", S), ("updated_at", TS),
    ),
    "users": _schema(
        ("id", S), ("name", S), ("email", S), ("password_hash", S), ("sn", S), ("user_id", S),
        ("master_user_id", S), ("role", S), ("image_left", S), ("image_right", S), ("wiegand_flag", I),
        ("admin_auth", I), ("created_at", TS), ("updated_at", TS),
    ),
    "device_access_logs": _schema(
        ("id", S), ("sn", S), ("name", S), ("user_id", S), ("palm_type", S), ("device_date_time", TS), ("created_at", TS),
    ),
    "access_groups": _schema(
        ("id", S), ("group_name", S), ("description", S), ("is_active", T.BooleanType()), ("device_id", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    "group_users": _schema(
        ("id", S), ("group_id", S), ("user_id", S), ("is_allowed", T.BooleanType()), ("created_at", TS),
    ),
    "access_rules": _schema(
        ("id", S), ("group_id", S), ("rule_name", S), ("days", T.ArrayType(S)), ("start_time", S), ("end_time", S),
        ("allow_cross_midnight", T.BooleanType()), ("is_active", T.BooleanType()), ("created_at", TS), ("updated_at", TS),
    ),
    "attendance_settings": _schema(
        ("id", I), ("work_start_time", S), ("work_end_time", S), ("weekly_holidays", T.ArrayType(I)),
        ("is_active", T.BooleanType()), ("updated_at", TS),
    ),
    "attendance_holidays": _schema(("id", I), ("holiday_date", T.DateType()), ("reason", S), ("created_at", TS)),
    "purchase_order_files": _schema(
        ("id", S), ("purchase_order_id", S), ("uploaded_by", S), ("file_url", S), ("file_type", S), ("remarks", S),
    ),
    "device_users": _schema(
        ("master_user_id", S), ("device_sn", S), ("name", S), ("wiegand_flag", I), ("admin_auth", I),
        ("image_left", S), ("image_right", S), ("created_at", TS),
    ),
    "api_requests": _schema(
        ("request_id", T.LongType()), ("received_at", TS), ("method", S), ("path", S), ("client_ip", S),
        ("actor_id", S), ("body", S),
    ),
}

# Columns listed by the report and user listings never carry the images.
USER_COLUMNS_NO_IMAGES = [
    "id", "name", "email", "role", "sn", "user_id", "master_user_id", "wiegand_flag", "admin_auth", "created_at", "updated_at",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed table as its file describes it, for the conform jobs."""
    return spark.read.parquet(table_path(tables_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


class Tables:
    """Lazy access to the stored tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
