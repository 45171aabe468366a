from __future__ import annotations

import numpy as np

from gatehouse.llm.caps import ProductCode, near_vectors


def brute_force(ids, matrix, cosine=0.95):
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = unit @ unit.T >= cosine
    label = np.array(ids)
    while True:
        low = np.array([label[row].min() for row in linked])
        if (low == label).all():
            return sorted((int(i), int(row.sum()) - 1, int(c), bool(i == c)) for i, row, c in zip(ids, linked, label))
        label = low


def test_links_match_brute_force(spark):
    """Groups around the threshold, chains and many copies."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(60, 48))
    rows = [c + rng.normal(size=48) * s for c in centres for s in np.linspace(0.02, 0.3, 8)] + [centres[0]] * 50
    step = rng.normal(size=48)
    rows += [centres[1] + step * 0.25 * i for i in range(12)]
    matrix = np.array(rows)
    ids = rng.permutation(len(rows)).tolist()
    docs = spark.createDataFrame([(i, r.tolist(), 1) for i, r in zip(ids, matrix)], "vec_id long, embedding array<double>, a int")
    assert sorted(map(tuple, near_vectors(docs).collect())) == brute_force(ids, matrix)


def test_pairs_at_the_threshold_share_a_filter():
    rng = np.random.default_rng(8)
    x, y = rng.normal(size=(2, 1500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1, keepdims=True) * x
    y = 0.95 * x + np.sqrt(1 - 0.95**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    missed = np.ones(1500, bool)
    for seed in range(3):
        code = ProductCode(64, seed)
        missed &= [not len(np.intersect1d(code.decode(a), code.decode(b))) for a, b in zip(code.scores(x), code.scores(y))]
    assert missed.sum() <= 1


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0, 0.5]), (2, [2.0, 4.0, 1.0]), (3, None), (4, []), (5, [0.0, 0.0, 0.0]), (6, [nan, 1.0, 1.0]), (7, [1.0, None, 2.0]),
            (8, [inf, 1.0, 1.0]), (None, [1.0, 2.0, 0.5]), (9, [1.0, 2.0]), (1, [1.0, 2.0, 0.5])]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    alone = [(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8, 9)]
    assert sorted(map(tuple, got), key=repr) == sorted([(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 0, None, True), *alone], key=repr)
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
