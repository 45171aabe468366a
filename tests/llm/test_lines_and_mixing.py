from __future__ import annotations

import random

import pytest

from gatehouse.llm.lines import line_windows, remove_repeated_lines, repeated_chunks
from gatehouse.llm.mixing import MARGINS, SHARES, mix_sources, rake

NOTICE = "\n".join(f"made-up notice line {i}" for i in range(60))


def test_repeated_runs_of_lines_go_but_the_first(spark):
    rows = [(1, f"one\n{NOTICE}\nend one"), (2, f"two\nother start\n{NOTICE}"), (3, "no repeats\nat all"), (4, None), (5, ""),
            (6, "made-up notice line 3"), (None, "x\ny"), (2, f"two\nother start\n{NOTICE}"), (7, "\n\n\n"), (8, "\n\n\n")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lines int")
    got = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    for i in (1, 3, 5, 6, None, 7, 8):
        assert got[i].text == dict(rows)[i] and got[i].n_removed == 0
    assert got[4].text == "" and got[4].n_lines == 1
    assert got[2].text == "two\nother start" and got[2].n_removed == 60
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_short_runs_and_the_ends_of_long_ones_go(spark):
    rng = random.Random(4)
    pool = [f"made-up line {i}" for i in range(300)] + ["", " ", "\t"] * 25
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 12)))) for i in range(150)]
    rows += [(200, "a\nb\n\n\n\n\nc"), (201, "x\na\nb\n\n\n\n\nc\ny"), (202, "b\n\n\n\n\nd"), (203, "k\nk\nk\nk")]
    seen, expected = set(), {}
    for i, text in rows:
        lines, gone = text.split("\n"), set()
        full = [k for k, line in enumerate(lines) if line.strip()]
        for a, b in sorted({(k, k + 1) for k in range(len(lines) - 1) if {k, k + 1} & set(full)} | {(a, b) for a, b in zip(full, full[1:]) if b - a > 3}):
            run = tuple(lines[a:b + 1])
            gone |= set(range(a, b + 1)) if run in seen else set()
            seen.add(run)
        expected[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    assert expected[201] == "x\ny"
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == expected


def test_copies_are_cut_at_the_same_lines(spark):
    notice = NOTICE.split("\n")
    rows = [(1, ["a", *notice, "b"]), (2, ["c", "d", "e", *notice]), (3, [*notice[20:40], "f"]), (4, ["g", *notice[30:]])]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in rows], "doc_id long, text string")
    chunks = {i: set() for i, _ in rows}
    for r in repeated_chunks(line_windows(docs)).collect():
        chunks[r.doc_id].add("\n".join(dict(rows)[r.doc_id][r.first - 1:r.last]))
    assert chunks[1] == chunks[2] and chunks[3] < chunks[1] and chunks[4] < chunks[1]
    assert 4 <= len(chunks[1]) < 15


def test_raking_meets_every_margin(spark):
    cells = spark.createDataFrame([(s, g, t, 1 + 7 * i * j + t) for i, s in enumerate("abc") for j, g in enumerate(["en", None]) for t in (0, 1)],
                                  "source string, lang string, topic long, tokens long")
    lang = spark.createDataFrame([("en", 3.0), (None, 1.0)], "lang string, share double")
    weights = rake(cells, {"lang": lang}).toPandas()
    tokens = cells.toPandas()
    assert weights.weight.sum() == pytest.approx(1, abs=1e-3)
    assert weights[weights.lang == "en"].weight.sum() == pytest.approx(0.75, abs=1e-3)
    for name in ("source", "topic"):
        share = tokens.groupby(name).tokens.sum() ** 0.7
        assert weights.groupby(name).weight.sum().to_dict() == pytest.approx((share / share.sum()).to_dict(), abs=1e-3)


def test_a_short_combination_leaves_its_excess_to_others(spark):
    cells = spark.createDataFrame([("a", "en", 0, 10), ("a", "de", 0, 300), ("b", "en", 0, 400), ("b", "de", 0, 290)], "source string, lang string, topic long, tokens long")
    lang = spark.createDataFrame([("en", 0.5), ("de", 0.5)], "lang string, share double")
    source = spark.createDataFrame([("a", 0.38), ("b", 0.62)], "source string, share double")
    got = rake(cells, {"lang": lang, "source": source}, keep_share=0.8).toPandas()
    assert (got.weight * 800 <= got.tokens * (1 + 1e-6)).all() and got.weight.sum() == pytest.approx(1, abs=2e-3)
    for name in ("source", "lang"):
        assert got.groupby(name).weight.sum().to_numpy() == pytest.approx(got.groupby(name)[f"{name}_target"].first().to_numpy(), abs=2e-3)
    most = spark.createDataFrame([("a", 0.9), ("b", 0.1)], "source string, share double")
    got = rake(cells, {"source": most}, keep_share=0.8).toPandas().set_index("source")
    assert got.weight.sum() == pytest.approx(1, abs=2e-3)
    assert got.source_target["a"].iloc[0] == pytest.approx(0.9) and got.source_share["a"].iloc[0] == pytest.approx(310 / 800, abs=2e-3)


def test_sample_follows_the_probabilities(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "repeat('word ', 20) || id text", "if(id % 10 = 0, null, 'big') source", "'en' lang", "1 tokens")
    got = mix_sources(docs, keep_share=0.5).toPandas()
    assert len(got) == 4000 and got.columns.tolist() == ["doc_id", *MARGINS, "tokens", "weight", "probability", "kept", *SHARES]
    for _, cell in got.groupby("probability"):
        assert cell.kept.mean() == pytest.approx(cell.probability.iloc[0], abs=0.08)
    assert got[got.source.isna()].probability.mean() > got[got.source == "big"].probability.mean()
    assert mix_sources(docs.limit(0)).count() == 0
