from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from gatehouse.llm import suffixes
from gatehouse.llm.suffixes import previous_factors, remove_repeated_passages, remove_repeated_passages_job, suffix_classes


def brute_force(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(hash(t[s:s + length]) for _, t in texts for s in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for s in range(len(t) - length + 1):
            if seen[hash(t[s:s + length])] > 1:
                gone[s:s + length] = b"\1" * length
        left = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables_match_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = remove_repeated_passages_job(spark, folder).collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == brute_force(rows, 400)
    assert all(r.n_kept == r.n_bytes - r.n_removed for r in got)


def test_shared_and_periodic_passages(spark):
    rng = random.Random(9)
    make = lambda n: "".join(rng.choices("abcdé fgh\n", k=n))
    shared, rows = make(150), []
    for i in range(25):
        rows.append((i, make(rng.randrange(90)) + shared[rng.randrange(40):rng.randrange(60, 150)] + make(rng.randrange(90))))
    rows += [(30, "ab" * 60), (31, "x" * 61), (32, "x" * 60), (33, None), (34, ""), (None, shared), (35, make(59)), (36, "start " + "loop it " * 9), (0, rows[0][1])]
    got = remove_repeated_passages(spark.createDataFrame([(*r, b"x") for r in rows], "doc_id long, text string, kept binary"), length=60).collect()
    assert sorted([(r[0], r[1], r[2], r[3], hashlib.sha256(r[4]).hexdigest()) for r in got], key=repr) == brute_force(rows, 60)
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_context_in_very_many_texts_is_split(spark, monkeypatch):
    rng = random.Random(5)
    make = lambda n: "".join(rng.choices("abcdefgh", k=n))
    notice, sort = make(90), suffixes.suffix_classes

    def bounded(content, depth):
        assert len(content) < 16000, "one task has too much text"
        return sort(content, depth)

    monkeypatch.setattr(suffixes, "SHARD_BYTES", 4000)
    monkeypatch.setattr(suffixes, "suffix_classes", bounded)
    rows = [(i, make(rng.randrange(60)) + rng.choice(["", "same ending "]) + notice[rng.randrange(8):] + rng.choice("xy") + make(rng.randrange(60))) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(50)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), length=60).collect()
    assert sorted([(r[0], r[1], r[2], r[3], hashlib.sha256(r[4]).hexdigest()) for r in got], key=repr) == brute_force(rows, 60)


def test_suffix_order():
    content = bytes(random.Random(2).choices(b"ab", k=600)) + b"abab" * 40
    places = suffix_classes(np.frombuffer(content, np.uint8), 50)[50]
    inner = range(len(content) - 50)
    by_text = sorted(inner, key=lambda i: content[i:i + 50])
    assert [content[i:i + 50] for i in sorted(inner, key=lambda i: places[i])] == [content[i:i + 50] for i in by_text]
    assert len({places[i] for i in inner}) == len({content[i:i + 50] for i in inner})


def test_longest_previous_factors():
    rng = random.Random(3)
    for content in (bytes(rng.choices(b"ab", k=150)) + b"abab" * 20, b"\0" * 90, bytes(rng.choices(b"abcd\0", k=250)) * 2):
        for positions in (range(len(content) - 49), sorted(rng.sample(range(len(content) - 49), 30))):
            length, source = previous_factors(suffix_classes(np.frombuffer(content, np.uint8), 50), np.array(positions))
            shared = lambda i, j: len(os.path.commonprefix([content[i:i + 50], content[j:j + 50]]))
            for k, i in enumerate(positions):
                assert length[k] == max([shared(i, j) for j in positions[:k]], default=0)
                assert source[k] == -1 if not length[k] else source[k] < k and shared(i, positions[source[k]]) == length[k]
