from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from gatehouse.llm.minhash import near_duplicates, near_duplicates_job, signatures


def shingle_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(len(found) - words, 0) + 1)} if found else set()


def brute_force(rows, words, percent=80):
    """Components of a plain comparison of all pairs."""
    sets = [(i, shingle_set(t, words)) for i, t in rows]
    head = {i: i for i, _ in sets}

    def top(i):
        while head[i] != i:
            i = head[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)) and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                head[high] = low
    return sorted((i, len(s), top(i), top(i) == i) for i, s in sets)


def result(df):
    return sorted(tuple(r) for r in df.select("doc_id", "n_shingles", "component_id", "kept").collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables_match_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert result(near_duplicates_job(spark, folder)) == brute_force(rows, 2)


def test_chains_and_groups_match_brute_force(spark):
    """Chains whose ends are unlike, and copies that only their origin links."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts, chain = [], rng.choices(words, k=120)
    for step in range(40):
        texts.append(" ".join(chain))
        for _ in range(2):
            chain[rng.randrange(120)] = rng.choice(words)
    origin = rng.choices(words, k=150)
    for _ in range(60):
        copy = list(origin)
        for at in rng.sample(range(150), 6):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(words, k=k)) for k in (1, 2, 3, 5, 8, 13, 500)] + [" ".join(origin).upper()]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    for n in (2, 5):
        assert result(near_duplicates(docs, words=n)) == brute_force(rows, n)


def test_odd_rows(spark):
    rows = [(3, "One two\tthree"), (1, "one TWO  three"), (None, "one two three"), (4, None), (5, ""), (6, " \n"), (7, "one"), (8, "ONE"),
            (9, "É é"), (10, "é é"), (11, "a b " * 50_000), (3, "One two\tthree")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2)
    assert sorted([tuple(r) for r in got.collect()], key=repr) == sorted([
        (3, 2, 1, False), (3, 2, 1, False), (1, 2, 1, True), (None, 2, None, True), (4, 0, 4, True), (5, 0, 5, True), (6, 0, 6, True),
        (7, 1, 7, True), (8, 1, 7, False), (9, 1, 9, True), (10, 1, 10, True), (11, 2, 11, True)], key=repr)
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_agree_as_often_as_sets():
    rng = np.random.default_rng(2)
    agree = []
    for size in (5, 40, 2000):  # fewer and more shingles than bins
        for _ in range(60):
            pool = rng.integers(0, 2**64, 10 * size // 5, np.uint64)[:size + size // 5]
            a, b = np.sort(pool[:size]), np.sort(pool[size // 5:])
            both = signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), 240)
            agree.append((both[0] == both[1]).mean())
    assert abs(np.mean(agree) - 4 / 6) < 0.02
