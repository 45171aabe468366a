from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from gatehouse.llm.languages import PENALTY, ROUNDS, LanguageModel, identify_languages, identify_languages_job, train_languages
from gatehouse.llm.quality import FEATURES, THRESHOLD, fit, score_quality, score_quality_job, train_quality


def test_held_out_accuracy(spark, mid_dir):
    """Scores and languages of documents that neither model has learnt from."""
    read = lambda name: spark.read.parquet(os.path.join(mid_dir, name + ".parquet")).toPandas()
    scored = score_quality_job(spark, mid_dir).toPandas().merge(read("labels"), on="doc_id").query("held_out")
    assert (scored.predicted == scored.quality).mean() > 0.95 and scored.score.between(0, 1).all()
    named = identify_languages_job(spark, mid_dir).toPandas().merge(read("documents"), on="doc_id").query("held_out")
    assert (named.lang == named.lang_pred).mean() > 0.97 and named.score.between(0, 1).all()


def test_gradient_matches_differences():
    rng = np.random.default_rng(4)
    x, first, labels = rng.normal(size=(9, FEATURES)), np.array([0, 2, 3, 9]), np.array([1.0, 0.0, 1.0])
    model = fit(x, first, labels, steps=2)
    model.weights = {k: w.astype(float) for k, w in model.weights.items()}

    def loss():
        score = model._forward(x, first)["score"]
        return -(labels * np.log(score) + (1 - labels) * np.log(1 - score)).mean()

    for name, gradient in model.gradient(x, first, labels).items():
        where = tuple(0 for _ in np.shape(gradient))
        before, step = model.weights[name][where].copy(), 1e-5
        model.weights[name] = np.array(model.weights[name])
        sides = []
        for sign in (1, -1):
            model.weights[name][where] = before + sign * step
            sides.append(loss())
        model.weights[name][where] = before
        assert np.asarray(gradient)[where] == pytest.approx((sides[0] - sides[1]) / (2 * step), abs=1e-6)


def test_odd_texts(spark):
    # Made-up texts in two languages that share no words.
    learn = spark.createDataFrame([("xa", "foo bar baz " * 20), ("xb", "quux zip zorg " * 20), (None, "foo"), ("xa", None)], "lang string, text string")
    rows = [(1, "foo bar baz bar"), (2, None), (3, ""), (4, "12 !? 34"), (5, "zorg zip " * 50_000), (None, "foo " * 30 + "zorg " * 10), (1, "foo bar baz bar")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in identify_languages(docs, train_languages(learn)).collect()}
    assert {k: r.lang_pred for k, r in got.items()} == {1: "xa", 2: "und", 3: "und", 4: "und", 5: "xb", None: "xa"}
    assert got[None].languages == ["xa", "xb"] and got[None].score == pytest.approx(0.75, abs=0.02)
    assert {r.lang_pred for r in identify_languages(docs, train_languages(learn.limit(0))).collect()} == {"und"}
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 6)] + [(None, 1), (2, None)], "doc_id long, quality int")
    scores = score_quality(docs, train_quality(docs, labels)).collect()
    assert len(scores) == 7 and all(0 <= r.score <= 1 for r in scores)
    assert all(r.score >= THRESHOLD for r in score_quality(docs, train_quality(docs, labels.limit(0))).collect())
    assert score_quality(docs.limit(0), None).count() == identify_languages(docs.limit(0), train_languages(learn)).count() == 0


def test_mixtures_are_the_best_of_all_sizes_whatever_stands_beside_them():
    rng = np.random.default_rng(1)
    model = LanguageModel(pa.table({"lang": ["a", "b", "c", "d"], "cell": [0, 1, 2, 3], "n": [1, 1, 1, 1]}))
    for _ in range(40):
        count = rng.integers(1, 60, 12)
        first = np.append(0, np.cumsum(count))
        home = rng.integers(0, 4, (first[-1], 1))
        words = np.where(rng.random((first[-1], 4)) < 0.3, -3.0, -9.0) + 4.0 * (np.arange(4) == home) * (rng.random((first[-1], 1)) < 0.7)
        shares, values = model.mixtures(words, first)
        for i in range(len(count)):
            part = words[first[i]:first[i + 1]]
            alone, value = model.mixtures(part, np.array([0, len(part)]))
            assert shares[i] == pytest.approx(alone[0]) and values[i] == pytest.approx(value[0])
            assert value[0] == pytest.approx(_best_value(part))


def _best_value(words):
    """Expectation-maximisation for one text, with every number of languages tried."""

    def fitted(share):
        for _ in range(ROUNDS):
            joint = np.exp(words) * share
            share = (joint / joint.sum(1, keepdims=True)).mean(0)
        return share, np.log((np.exp(words) * share).sum(1)).sum()

    full, _ = fitted(np.full(4, 0.25))
    values = []
    for size in range(1, 5):
        start = np.zeros(4)
        start[np.argsort(-full, kind="stable")[:size]] = 1
        start *= full + 1e-6
        values.append(fitted(start / start.sum())[1] - PENALTY * size * np.log(len(words) + 1) / 2)
    return max(values)
