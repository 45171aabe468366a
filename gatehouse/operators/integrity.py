"""References between the tables that point to nothing, as deletes do not cascade."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.sources.tables import Tables

# Column -> the column whose values it refers to.
REFERENCES = {
    "users.sn": "devices.sn", "device_access_logs.sn": "devices.sn", "system_info.sn": "devices.sn",
    "access_groups.device_id": "devices.id",
    "users.master_user_id": "users.id", "group_users.user_id": "users.id", "purchase_order_files.uploaded_by": "users.id",
    "device_access_logs.user_id": "users.user_id",
    "group_users.group_id": "access_groups.id", "access_rules.group_id": "access_groups.id",
}


def find_dangling_references(tables: dict[str, DataFrame], references: dict[str, str] = REFERENCES) -> DataFrame:
    """``(table_name, column_name, value, row_count)`` for each stored value that no row of its target column holds.

    Each table is read once and gives all its references and targets. They meet
    grouped by target column and value, counted in each task first, so a value
    that very many rows hold costs one row a task. NULL is no reference.
    """
    entries = []
    for name, table in tables.items():
        refers = [(target, column, column) for column, target in references.items() if column.startswith(f"{name}.")]
        targets = [(target, None, target) for target in sorted(set(references.values())) if target.startswith(f"{name}.")]
        held = F.array(*[F.struct(F.lit(target).alias("target"), F.lit(column).cast("string").alias("column"), F.col(source.split(".")[1]).alias("value"))
                         for target, column, source in refers + targets])
        entries.append(table.select(F.inline(held)))
    counted = reduce(DataFrame.unionByName, entries).filter("value IS NOT NULL").groupBy("target", "value", "column").agg(
        F.count(F.lit(1)).alias("row_count"))
    met = counted.groupBy("target", "value").agg(
        F.count_if(F.col("column").isNull()).alias("_held"), F.collect_list(F.when(F.col("column").isNotNull(), F.struct("column", "row_count"))).alias("by"))
    place = F.split("column", r"\.")
    return met.filter("_held = 0").select("value", F.inline("by")).select(
        place[0].alias("table_name"), place[1].alias("column_name"), "value", "row_count")


def find_dangling_references_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken references of all tables."""
    t = Tables(spark, tables_dir)
    names = {column.split(".")[0] for column in [*REFERENCES, *REFERENCES.values()]}
    return find_dangling_references({name: getattr(t, name) for name in sorted(names)})


FIND_DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a.split('.')[0]}' AS table_name, '{a.split('.')[1]}' AS column_name, {a} AS value, count(*) AS row_count FROM {a.split('.')[0]} "
    f"WHERE {a} IS NOT NULL AND {a} NOT IN (SELECT t.{b.split('.')[1]} FROM {b.split('.')[0]} t WHERE t.{b.split('.')[1]} IS NOT NULL) GROUP BY ALL"
    for a, b in REFERENCES.items())
