"""Joins and claims in which one key may hold a large part of all rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.session import run_folder

# A key that more than this part of all rows hold is joined by broadcast, so at most that many keys are.
HEAVY_KEYS = 1000


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that it is computed once."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def look_up(many: DataFrame, one: DataFrame, key: str) -> DataFrame:
    """``many`` left-joined with ``one``, which has one row for each ``key``, without sending a frequent key to one task.

    Rows without a key match nothing and are not shuffled. ``many`` is read
    several times, so it should be a stored table.
    """
    uses = many.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_uses"))
    total = many.select(F.count(F.lit(1))).scalar()
    heavy = kept(uses.filter(F.col("_uses") * HEAVY_KEYS > total).select(key), "heavy_keys")
    often = many.join(F.broadcast(heavy), key, "left_semi").join(F.broadcast(one.join(F.broadcast(heavy), key, "left_semi")), key, "left")
    seldom = many.filter(F.col(key).isNotNull()).join(F.broadcast(heavy), key, "left_anti").join(one, key, "left")
    never = many.filter(F.col(key).isNull()).select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in one.schema if f.name != key])
    return often.unionByName(seldom).unionByName(never)


def settle_claims(claims: DataFrame, keys: list[str]) -> DataFrame:
    """The claims ``(request_id, *keys)`` that win when each, in order of ``request_id``, takes its keys if all are free.

    In each round the claims that are the first for all their keys win
    together, and claims on keys they took are out. The first claim left always
    wins, and a key that very many claims name is gone after its first winner.
    """
    pending, won = kept(claims.select("request_id", *keys), "claims"), []
    while not pending.isEmpty():
        firsts = [pending.groupBy(k).agg(F.min("request_id").alias("request_id")) for k in keys]
        winners = kept(reduce(lambda a, b: a.join(b, "request_id"), firsts), "winners")
        won.append(winners)
        for k in keys:
            taken = winners.select(k, F.lit(True).alias("_taken"))
            pending = kept(look_up(pending, taken, k).filter("_taken IS NULL").drop("_taken"), "claims")
    return reduce(DataFrame.unionByName, won) if won else pending
