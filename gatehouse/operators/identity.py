"""Which users rows are one person, though enrolled or registered separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.plans.components import contract
from gatehouse.sources.tables import Tables


def _plain(column: str) -> Column:
    return F.lower(F.trim(F.col(column)))


def _link(users: DataFrame, kind: str, value: Column, filled: Column) -> DataFrame:
    """Each row linked to the value it holds, so that a value many rows share costs one link each."""
    return users.filter(filled).select(F.concat(F.lit("id:"), "id").alias("a"), F.concat(F.lit(f"{kind}:"), value).alias("b"))


def unify_people(users: DataFrame) -> DataFrame:
    """``(id, person_id, person_rows)`` for each users row.

    Rows are one person when they are linked, directly or through others, by
    their master id (or one is the other's master), their email, or their badge
    and name together. Emails and names are compared in lower case without
    surrounding spaces; nulls and empty values link nothing. ``person_id`` is the
    smallest id of the person's rows.
    """
    name, email = _plain("name"), _plain("email")
    links = (
        _link(users, "id", F.col("master_user_id"), F.col("master_user_id") != "")
        .unionByName(_link(users, "email", email, email != ""))
        .unionByName(_link(users, "badge", F.concat(F.length("user_id").cast("string"), F.lit(":"), "user_id", name),
                           (F.col("user_id") != "") & (name != "")))
    )
    people = contract(links)
    rows = users.select("id", F.concat(F.lit("id:"), "id").alias("node")).join(people, "node", "left").select(
        "id", F.coalesce("component", "node").alias("component"))
    persons = rows.groupBy("component").agg(F.min("id").alias("person_id"), F.count(F.lit(1)).alias("person_rows"))
    return rows.join(persons, "component").select("id", "person_id", "person_rows")


def unify_people_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind every users row."""
    return unify_people(Tables(spark, tables_dir).users)
