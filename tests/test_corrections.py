"""Bodies, numbers and tables at the edges of what the service accepts. All values are made up."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from gatehouse.changes.groups import delete_access_rules_job
from gatehouse.operators.attendance import missed_punch_outbox, read_outbox_day, write_outbox
from gatehouse.operators.people import lookup_by_keys
from gatehouse.sources.requests import is_json_object, query_param
from gatehouse.sources.tables import Tables
from gatehouse.streaming.heartbeats import stream_apply_heartbeats_job


def test_json_object_bodies(spark):
    bodies = {'{"a":1}\n': True, '{"a":1}\t ': True, " {}": True, '{"a":{"b":2}}': True, '{"a":1}}': False, '{"a":1} {"b":2}': False,
              '{"a":1': False, "[1]": False, '"x"': False, "": False, None: False, '{"a":1},"c":{}': False,
              "{'a':1}": False, '{"a":"line\nend"}': False, '{"a":1},"z":0}': False, '{"a":NaN}': False, '{"a":"x\\ny"}': True, '{}': True}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_json_object(F.col("body")).alias("ok")).collect()
    assert {r.body: r.ok for r in rows} == bodies


def test_query_begins_at_the_first_question_mark(spark):
    row = spark.createDataFrame([("/a?q=x?y&z=1",)], "p string").select(query_param(F.col("p"), "q").alias("q"), query_param(F.col("p"), "z").alias("z")).first()
    assert tuple(row) == ("x?y", "1")


def test_rules_with_a_group_survive(spark, small_dir):
    t = Tables(spark, small_dir)
    living = t.access_rules.join(t.access_groups.select(F.col("id").alias("group_id")), "group_id", "left_semi").select("id")
    deleted = delete_access_rules_job(spark, small_dir).filter("deleted").select("id")
    assert living.count() > 0 and deleted.join(living, "id").count() == 0


def test_a_rerun_day_keeps_no_old_alerts(spark, out_dir):
    missed = spark.createDataFrame([("u1", "A", "a@x"), ("u2", "B", "b@x")], "id string, name string, email string")
    for day in ("2026-10-14", "2026-10-15"):
        write_outbox(missed_punch_outbox(missed, day), out_dir + "/o", day)
    write_outbox(missed_punch_outbox(missed.limit(0), "2026-10-15"), out_dir + "/o", "2026-10-15")
    assert [read_outbox_day(spark, out_dir + "/o", d).count() for d in ("2026-10-14", "2026-10-15")] == [2, 0]


def test_no_keys_mean_all_rows(spark):
    table = spark.createDataFrame([("a", 1), ("b", 2)], "id string, n int")
    assert lookup_by_keys(table, spark.createDataFrame([], "key string"), "id", ["n"]).count() == 2


def test_streams_read_tables_of_several_files(spark, small_dir, out_dir):
    for name in ("devices", "api_requests"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).repartition(3).write.parquet(f"{out_dir}/{name}.parquet")
    rows = [sorted(map(str, stream_apply_heartbeats_job(spark, d).drop("id").collect())) for d in (small_dir, out_dir)]
    assert rows[0] == rows[1]
