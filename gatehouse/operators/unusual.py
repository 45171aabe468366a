"""Scans that do not fit where and when their person usually scans.

From the whole log each badge gets a profile of scanners and hours. A scan's
score says how much rarer its scanner and its hour are for this person than
for everybody, as a sum of logarithms, with the scan itself left out. Shares of
people with few scans lean towards everybody's, so they rarely stand out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.sources.tables import Tables

# Everybody's habits count as this many scans in each person's profile.
PRIOR_SCANS = 5.0
# Scanner and hour together this many times rarer for the person than for everybody.
TIMES_RARER = 20.0


def flag_unusual_scans(logs: DataFrame, prior: float = PRIOR_SCANS, times_rarer: float = TIMES_RARER) -> DataFrame:
    """Each scan with its ``score`` and whether it is ``unusual``; without a badge the score is 0.

    Hours next to each other count together, so being a little early is not
    unusual. Scans are counted by badge, scanner and hour first, and all shares
    are worked out on these counts.
    """
    hour = F.hour("device_date_time")
    cells = logs.filter("user_id IS NOT NULL").groupBy("user_id", "sn", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    near = cells.select("user_id", "n", F.explode(F.array(*[F.pmod(F.col("hour") + d, F.lit(24)) for d in (-1, 0, 1)])).alias("hour"))
    total = cells.select(F.sum("n")).scalar()
    count = lambda df, name, *keys: df.groupBy(*keys).agg(F.sum("n").alias(name))
    profile = (cells.join(count(cells, "own", "user_id"), "user_id")
               .join(count(cells, "own_there", "user_id", "sn"), ["user_id", "sn"])
               .join(count(near, "own_then", "user_id", "hour"), ["user_id", "hour"])
               .join(count(cells, "all_there", "sn"), "sn").join(count(near, "all_then", "hour"), "hour"))

    def rarer(own: str, everybody: str) -> Column:
        share = F.col(everybody) / total
        return F.log(share / ((F.col(own) - 1 + prior * share) / (F.col("own") - 1 + prior)))

    scores = profile.select("user_id", "sn", "hour", (rarer("own_there", "all_there") + rarer("own_then", "all_then")).alias("score"))
    scored = logs.select("id", "sn", "user_id", "device_date_time", hour.alias("hour")).join(scores, ["user_id", "sn", "hour"], "left")
    score = F.coalesce("score", F.lit(0.0))
    return scored.select("id", "sn", "user_id", "device_date_time", score.alias("score"), (score >= F.log(F.lit(times_rarer))).alias("unusual"))


def flag_unusual_scans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scan of the access log, scored."""
    return flag_unusual_scans(Tables(spark, tables_dir).device_access_logs)
