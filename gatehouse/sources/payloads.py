"""Palm images: base64 text in ``users`` decoded into raw binary payloads.

Each enrolment has up to two images (left, right). The text may carry a
``data:...;base64,`` prefix, the URL-safe alphabet and no padding; anything
else (a space, ``%``, a line break) makes it undecodable. The decoder Spark
uses skips characters it does not know, so the text is validated by pattern
first and only clean text is decoded. A payload of 758,784 bytes is a full
768 x 988 single-channel frame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.sources.tables import Tables

FULL_FRAME_BYTES = 768 * 988
BASE64_BODY = r"^[A-Za-z0-9+/]*\z"


def _epoch_ms(now) -> int:
    t = now if isinstance(now, dt.datetime) else dt.datetime.fromisoformat(str(now))
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def extract_palm_payloads(users: DataFrame, now) -> DataFrame:
    """One row per enrolment and side with an image: file name, payload and checks."""
    sides = F.array(
        F.struct(F.lit("left").alias("side"), F.col("image_left").alias("text")),
        F.struct(F.lit("right").alias("side"), F.col("image_right").alias("text")),
    )
    rows = users.select("id", "sn", "user_id", F.explode(sides).alias("s")).select(
        "id", "sn", "user_id", "s.side", "s.text").filter(F.col("text").isNotNull())
    at = F.instr("text", "base64,")
    data = F.when(at > 0, F.expr("substring(text, instr(text, 'base64,') + 7)")).otherwise(F.col("text"))
    std = F.translate(data, "-_", "+/")
    body = F.regexp_replace(std, "={1,2}$", "")
    decodable = body.rlike(BASE64_BODY) & ((F.length(body) % 4) != 1) & \
        (F.length(std) - F.length(body) <= 2) & ~(std.rlike("=") & ((F.length(std) % 4) != 0))
    padded = F.rpad(body, ((F.length(body) + 3) / 4).cast("int") * 4, "=")
    payload = F.when(decodable, F.unbase64(padded))
    ms = _epoch_ms(now)
    name = F.concat_ws("_", F.coalesce("sn", F.lit("null")), F.coalesce("user_id", F.lit("null")), F.col("side"),
                       F.lit(str(ms)))
    return rows.select(
        "id", "side", F.concat(name, F.lit(".raw")).alias("file_name"), payload.alias("payload"),
    ).select(
        "id", "side", "file_name", "payload", F.length("payload").cast("int").alias("bytes"),
        F.coalesce(F.length("payload") == FULL_FRAME_BYTES, F.lit(False)).alias("is_full_frame"),
        F.when(F.col("payload").isNull(), F.lit("undecodable")).alias("reason"),
    )


def write_payloads(payloads: DataFrame, path: str) -> None:
    """Store payloads in a binary column of a Parquet table, by side."""
    payloads.write.mode("overwrite").partitionBy("side").parquet(path)


# ---------------------------------------------------------------- jobs

NOW = "2026-12-01 00:00:00"


def extract_palm_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gatehouse.session import run_folder

    path = run_folder(spark, "palm_payloads")
    write_payloads(extract_palm_payloads(Tables(spark, tables_dir).users, NOW), path)
    return spark.read.parquet(path).select("id", "side", "file_name", "payload", "bytes", "is_full_frame", "reason")


EXTRACT_PALM_PAYLOADS_SQL = r"""
WITH s AS (
  SELECT id, sn, user_id, 'left' AS side, image_left AS text FROM users WHERE image_left IS NOT NULL
  UNION ALL
  SELECT id, sn, user_id, 'right', image_right FROM users WHERE image_right IS NOT NULL),
d AS (SELECT *, translate(CASE WHEN strpos(text, 'base64,') > 0 THEN substr(text, strpos(text, 'base64,') + 7)
                               ELSE text END, '-_', '+/') AS std FROM s),
b AS (SELECT *, regexp_replace(std, '={1,2}$', '') AS body FROM d),
v AS (SELECT *, regexp_full_match(body, '[A-Za-z0-9+/]*') AND length(body) % 4 <> 1
                AND length(std) - length(body) <= 2 AND NOT (strpos(std, '=') > 0 AND length(std) % 4 <> 0) AS ok FROM b),
p AS (SELECT *, CASE WHEN ok THEN from_base64(rpad(body, CAST(ceil(length(body) / 4) * 4 AS INTEGER), '=')) END AS payload
      FROM v)
SELECT id, side, coalesce(sn, 'null') || '_' || coalesce(user_id, 'null') || '_' || side || '_1796083200000.raw' AS file_name,
       payload, CAST(octet_length(payload) AS INTEGER) AS bytes, coalesce(octet_length(payload) = 758784, false) AS is_full_frame,
       CASE WHEN payload IS NULL THEN 'undecodable' END AS reason
FROM p
"""
