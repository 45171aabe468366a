from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, kept boolean, score string, tokens int"


def made_up_text(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: good and bad texts, copies, near copies, empty, null and long ones, and clashing columns."""
    rng, folder = random.Random(6), str(tmp_path_factory.mktemp("tables"))
    rows = [(i, made_up_text(rng, 60) if i % 2 else "buy now !!! " * 30 + made_up_text(rng, 3), "en", "web", 1) for i in range(1, 121)]
    good = rows[0][1]
    rows += [(200, good, "en", None, 1), (201, good, None, "web", 1), (202, good + " more", "en", "web", 1), (203, None, None, None, None), (204, "", "en", "web", 0),
             (205, made_up_text(rng, 40_000), "en", "books", 1), (None, made_up_text(rng, 50), "en", "web", 1), (206, made_up_text(rng, 50), "en", "web", 1)]
    rows.append(rows[-1])
    spark.createDataFrame([(*r, True, "x", 7) for r in rows], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(1, 121)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def kept_ids(frame):
    return sorted((r.doc_id for r in frame.select("doc_id").collect()), key=repr)


def test_filtering_stages_keep_whole_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages, every = dict(corpus_pipeline.STAGES), kept_ids(docs)
    for name in list(stages)[:-1]:
        left = stages[name](spark, docs, tables)
        assert left.columns == docs.columns
        assert left.exceptAll(docs).count() == 0, name
        ids = kept_ids(left)
        assert None in ids and ids.count(206) in (0, 2), name
        if name == "quality classifier":
            assert not {i for i in ids if i and i <= 120 and i % 2 == 0} and {i for i in ids if i} >= set(range(1, 121, 2))
        if name == "exact dedup":
            assert set(every) - set(ids) == {1, 200, 203}  # a null text equals an empty one
        if name == "near dedup":
            assert len({1, 200, 201, 202} & set(ids)) == 1
        assert stages[name](spark, docs.limit(0), tables).count() == 0


def test_packed_documents_are_those_that_were_kept(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).toPandas()
    ids = set(pieces.doc_id.dropna().astype(int))
    assert ids and len({1, 200, 201, 202} & ids) <= 1 and not {i for i in ids if i <= 120 and i % 2 == 0}
    assert (pieces.groupby("sequence_id").length.sum() <= 1024).all()
    whole = pieces[pieces.doc_id != 206].groupby("doc_id")
    assert (whole.length.sum() == whole.doc_tokens.first()).all()
