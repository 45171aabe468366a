from __future__ import annotations

import hashlib
import os
import random

import pytest
from llm_tables import duck_documents
from oracle import diff

from gatehouse.llm.exact import EXACT_DUPLICATES_SQL, CuckooIndex, exact_duplicates, exact_duplicates_job, live_digests, digests


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert diff(exact_duplicates_job(spark, folder), duck_documents(folder), EXACT_DUPLICATES_SQL) is None


def test_index_inserts_deletes_and_resizes():
    index, live = CuckooIndex(buckets=2), {}
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    rng = random.Random(3)
    for key in rng.choices(keys, k=9000):
        if key in live and rng.random() < 0.4:
            assert index.delete(key)
            del live[key]
        elif key not in live:
            index.insert(key, live.setdefault(key, len(live)))
    assert {k: v for k, v in index.stored()} == live
    assert all((index.find(k) or [None, None])[1] == live.get(k) for k in keys)
    assert not index.delete(b"no such digest, made up")


def test_odd_rows(spark):
    rows = [(1, "a", 0), (3, "a", 0), (None, "a", 0), (2, None, 0), (4, "", 0), (5, "A", 0), (None, "b", 0), (6, "long " * 100_000, 0)]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, digest int")).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got], key=repr) == sorted([
        (1, 3, 3, False), (3, 3, 3, True), (None, 3, 3, False), (2, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True),
        (None, None, 1, True), (6, 6, 1, True)], key=repr)
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shards_agree(spark):
    docs = spark.range(5000).selectExpr("id doc_id", "cast(id % 1700 as string) text")
    keys = digests(docs)
    one, many = (sorted(map(tuple, live_digests(keys, n).collect())) for n in (10_000, 300))
    assert one == many and len(one) == 1700
