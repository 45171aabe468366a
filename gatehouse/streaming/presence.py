"""Device presence while requests stream in.

``stream_device_presence`` keeps each device's sessions. Spark's keyed state
holds a device's newest session, so a batch joins its heartbeats to it without
reading earlier ones. Every session a batch touches is appended to a session
table as far as it is known; spans that overlap or lie close to each other are
one session, so a late heartbeat that fills a gap joins two earlier ones when
the table is read.

``stream_live_presence`` keeps the devices table itself. Each batch writes a new
version: the latest heartbeat or status report of each serial applied, and
devices that were silent at one of the minutes passed since then swept
offline. A sweep depends on the time span of the whole log, which keyed timers
do not see, so each version also carries what the device last reported; a sweep is
worked out anew from that and is undone by whatever arrives late.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gatehouse.operators.presence import (
    DEVICE_COLUMNS, DEVICE_PRESENCE_SQL, STREAM_LIVE_PRESENCE_SQL, heartbeat_events, heartbeat_posts, merge_sessions,
    status_report_events, status_report_posts, sweep_each_minute, transitions,
)
from gatehouse.plans.sequence import ship_by_value
from gatehouse.session import run_folder
from gatehouse.sources.tables import Tables
from gatehouse.streaming.heartbeats import LAST_APPLIED, apply_event_batch, committed_versions, version_path
from gatehouse.streaming.sources import batch_folder, run_until_drained, table_stream

EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


# ------------------------------------------------------------------ sessions

def session_spans(at: np.ndarray, gap: int, known: tuple[int, int] | None) -> list[tuple[int, int]]:
    """Runs of instants at most ``gap`` apart, in order, joined with the session ``known`` before."""
    at = np.unique(at)
    ends = np.flatnonzero(np.diff(at) > gap)
    spans = list(zip(at[np.r_[0, ends + 1]].tolist(), at[np.r_[ends, len(at) - 1]].tolist()))
    joined: list[tuple[int, int]] = []
    for first, last in sorted(spans + [known] if known else spans):
        if joined and first <= joined[-1][1] + gap:
            joined[-1] = joined[-1][0], max(last, joined[-1][1])
        else:
            joined.append((first, last))
    return joined


def session_updates(requests: DataFrame, timeout_s: int = 10) -> DataFrame:
    """A stream of ``(sn, first, last)``: the sessions that each batch's heartbeats belong to."""
    gap = timeout_s * 1_000_000

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        at = np.concatenate([f["at"].to_numpy() for f in frames])
        spans = session_spans(at, gap, state.get if state.exists else None)
        state.update(spans[-1])
        yield pd.DataFrame({"sn": key[0], "first": [s[0] for s in spans], "last": [s[1] for s in spans]})

    ship_by_value()
    posts = requests.filter((F.col("method") == "POST") & (F.col("path") == "/v1/connect"))
    beats = heartbeat_events(posts).select("sn", F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, received_at)").alias("at"))
    spans = beats.groupBy("sn").applyInPandasWithState(
        update, "sn string, first bigint, last bigint", "first bigint, last bigint", "append", GroupStateTimeout.NoTimeout)
    return spans.select("sn", *[F.expr(f"timestampadd(MICROSECOND, `{c}`, {EPOCH})").alias(c) for c in ("first", "last")])


def stream_device_presence(requests: DataFrame, sessions_path: str, checkpoint: str, timeout_s: int = 10) -> None:
    """Append the sessions of each batch to the session table until the stream is drained."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(sessions_path, batch_id))

    run_until_drained(session_updates(requests, timeout_s), keep, checkpoint)


def read_sessions(spark: SparkSession, sessions_path: str, timeout_s: int = 10) -> DataFrame:
    """All sessions so far; can be read while the stream runs."""
    spans = spark.read.schema("sn string, first timestamp_ntz, last timestamp_ntz, batch bigint").parquet(sessions_path)
    return merge_sessions(spans.select("sn", "first", "last"), timeout_s, ["sn"])


# ------------------------------------------------------------- live devices

HEARD = {"online_status": "heard_status", "updated_at": "heard_updated_at"}


def _sweep(heard: DataFrame, clock: DataFrame, timeout_s: int) -> DataFrame:
    """``heard`` with each device's last report kept beside what the sweeps made of it."""
    swept = heard.withColumns({kept: F.col(c) for c, kept in HEARD.items()})
    return sweep_each_minute(swept, clock.select("earliest").scalar(), clock.select("latest").scalar(), timeout_s)


def stream_live_presence(devices: DataFrame, requests: DataFrame, table_path: str, checkpoint: str, timeout_s: int = 10) -> None:
    """Write a new version of the devices table for each batch of ``requests`` until the stream is drained.

    Per serial the valid event with the highest ``request_id`` decides,
    whichever batch brings it. A batch that is run again writes its own version again.
    """
    spark = devices.sparkSession
    rows, clocks = f"{table_path}/devices", f"{table_path}/clock"
    if not committed_versions(spark, rows):
        start = devices.select(*DEVICE_COLUMNS, *[F.col(c).alias(kept) for c, kept in HEARD.items()])
        start.withColumn(LAST_APPLIED, F.lit(None).cast("bigint")).write.mode("overwrite").parquet(version_path(rows, -1))

    def step(batch: DataFrame, batch_id: int) -> None:
        before = max(v for v in committed_versions(spark, rows) if v < batch_id)
        span = batch.agg(F.min("received_at").alias("earliest"), F.max("received_at").alias("latest"))
        if before >= 0:
            span = span.unionByName(spark.read.parquet(version_path(clocks, before))).agg(
                F.min("earliest").alias("earliest"), F.max("latest").alias("latest"))
        span.write.mode("overwrite").parquet(version_path(clocks, batch_id))
        clock = spark.read.parquet(version_path(clocks, batch_id))
        last = spark.read.parquet(version_path(rows, before))
        heard = last.drop(*HEARD).withColumnsRenamed({kept: c for c, kept in HEARD.items()})
        events = heartbeat_events(heartbeat_posts(batch)).unionByName(status_report_events(status_report_posts(batch)))
        _sweep(apply_event_batch(heard, events), clock, timeout_s).write.mode("overwrite").parquet(version_path(rows, batch_id))

    run_until_drained(requests, step, checkpoint)


def live_devices(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete version of the devices table; can be read while the stream runs."""
    rows = f"{table_path}/devices"
    return spark.read.parquet(version_path(rows, max(committed_versions(spark, rows)))).select(*DEVICE_COLUMNS)


# ---------------------------------------------------------------------- jobs

def stream_device_presence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the request log, then write and return the presence transitions."""
    folder = run_folder(spark, "stream_presence")
    stream_device_presence(table_stream(spark, tables_dir, "api_requests"), f"{folder}/sessions", f"{folder}/checkpoint")
    transitions(read_sessions(spark, f"{folder}/sessions")).write.parquet(f"{folder}/presence")
    return spark.read.parquet(f"{folder}/presence")


def stream_live_presence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the request log through the live devices table."""
    folder = run_folder(spark, "live_presence")
    stream_live_presence(Tables(spark, tables_dir).devices, table_stream(spark, tables_dir, "api_requests"),
                         f"{folder}/table", f"{folder}/checkpoint")
    return live_devices(spark, f"{folder}/table")


# Drained, the streams equal the same sums over the whole log.
STREAM_DEVICE_PRESENCE_SQL = DEVICE_PRESENCE_SQL
