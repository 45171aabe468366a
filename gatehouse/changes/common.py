"""Shared pieces of the bulk change jobs.

A change job turns a route's landed requests into one outcome row per
request and the table as it stands after all of them, in ``request_id``
order. Where a request's fate depends on earlier ones only through "was this
key already taken", the first valid request per key (by ``request_id``) wins
and every later one sees it taken: one window per key, no sequential loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.sources.requests import route_requests


def path_requests(requests: DataFrame, method: str, prefix: str, suffix: str = "") -> DataFrame:
    """Requests whose path is ``prefix/<id>suffix``, with ``path_id`` as sent."""
    pattern = f"^{prefix}/([^/?]+){suffix}$"
    # The prefix test reaches the Parquet scan; the pattern then selects exactly.
    df = route_requests(requests.filter(F.col("path").startswith(prefix + "/")), method, path_pattern=pattern)
    return df.withColumn("path_id", F.regexp_extract(F.regexp_replace("path", r"\?.*$", ""), pattern, 1))


# The request that deletes a row which stays.
NEVER = (1 << 63) - 1


def with_gone(table: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
    """``table`` with ``gone``, the first of ``deletes (id, request_id)`` that names the row, or :data:`NEVER`."""
    if deletes is None:
        return table if "gone" in table.columns else table.withColumn("gone", F.lit(NEVER))
    first = deletes.groupBy("id").agg(F.min("request_id").alias("gone"))
    return table.join(first, "id", "left").fillna(NEVER, ["gone"])


def as_of(queries: DataFrame, key: str, versions: DataFrame, column: str) -> DataFrame:
    """``queries`` with ``column``, the newest value of ``versions (key, since, value)`` when the request came.

    Queries and versions of a key pass one task in order, so a key with many of
    both costs their sum. Without a version by then the value is NULL.
    """
    asked = queries.filter(F.col(key).isNotNull()).select(F.col(key).alias("_k"), F.col("request_id").alias("_at")).distinct()
    known = versions.select(F.col("key").alias("_k"), F.col("since").alias("_at"), F.struct("value").alias("_v"), F.lit(0).alias("_asks"))
    line = known.unionByName(asked.withColumn("_asks", F.lit(1)), allowMissingColumns=True)
    w = Window.partitionBy("_k").orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    answers = line.withColumn("_v", F.last("_v", ignorenulls=True).over(w)).filter("_asks = 1").select(
        F.col("_k").alias(key), F.col("_at").alias("request_id"), F.col("_v.value").alias(column))
    return queries.join(answers, [key, "request_id"], "left")


def first_wins(df: DataFrame, keys: list[str], eligible: Column, flag: str = "_first") -> DataFrame:
    """Flag the eligible request with the lowest ``request_id`` per key.

    The first id per key is a grouped ``min`` (pre-aggregated in each task),
    joined back on the key, so a key that a third of all requests share does
    not land in one task's window; adaptive execution can split that join.
    """
    tagged = df.drop("_first_rid").withColumn("_eligible", F.coalesce(eligible, F.lit(False)))
    renamed = {k: f"_fk_{i}" for i, k in enumerate(keys)}
    firsts = tagged.filter("_eligible").groupBy(*[F.col(k).alias(v) for k, v in renamed.items()]).agg(
        F.min("request_id").alias("_first_rid"))
    cond = [tagged[k].eqNullSafe(firsts[v]) for k, v in renamed.items()]
    joined = tagged.join(firsts, cond, "left").drop(*renamed.values())
    return joined.withColumn(flag, F.col("_eligible") & (F.col("request_id") == F.col("_first_rid"))).withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))).drop("_eligible")


def last_given(value: Column, given: Column, key: str, order: str = "request_id") -> Column:
    """The value of the latest request so far (per ``key``) that gave it, as a struct.

    The struct is NULL when no request so far gave the field, so a field
    given as NULL is told apart from one never given.
    """
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(F.when(given, F.struct(value.alias("v"))), ignorenulls=True).over(w)


def written(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to ``folder/name`` and read it back (cuts lineage)."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
