from __future__ import annotations

import random

import numpy as np
import pytest

from gatehouse.llm.pieces import MergePieces, PieceIds, decode_ids, default_model_file, encode_texts

# Made-up texts: odd spacing, scripts, piece names in the text, control characters, long runs.
TEXTS = [
    "the quick brown fox", "", None, " ", "  two  spaces ", "tab\t next\n line \r\n", "a <s> b <0x0A> <unk>", "naïve café 北京 и мир",
    "x" * 50_000, " " * 50_000, "word " * 5000, "▁already▁marked", "nul\0inside", "👩‍👩‍👧 family", "the quick brown fox", "ﬁ ligature Ａ",
]
ALPHABETS = ["a ", "aeinrst ", " ", "abcdefghijklmnopqrstuvwxyz  ", "▁a \n\t", "<0x0A>s/", "éèàß ünñ¿", "日本語中国的是不了ка и", "01234 ,.-"]


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=default_model_file())


@pytest.fixture(scope="module")
def pieces():
    with open(default_model_file(), "rb") as f:
        return PieceIds(f.read())


def ids_of(pieces, text):
    return np.frombuffer(pieces.of_text(text), np.int32).tolist()


def test_ids_equal_the_library_on_odd_texts(pieces, library):
    for text in TEXTS:
        assert ids_of(pieces, text) == library.encode(text or "")


def test_ids_equal_the_library_on_random_texts(pieces, library):
    rnd = random.Random(7)
    for _ in range(20_000):
        letters = rnd.choice(ALPHABETS)
        text = "".join(rnd.choice(letters) for _ in range(rnd.randrange(40)))
        assert ids_of(pieces, text) == library.encode(text), repr(text)


def test_cutting_equals_merging_in_small_vocabularies():
    """Dense made-up vocabularies make the search go back far more often than a real one."""
    rnd = random.Random(3)
    for _ in range(300):
        made = list("ab")
        for _ in range(rnd.randrange(1, 12)):
            made.append(rnd.choice(made) + rnd.choice(made))
        cutter = MergePieces({piece: -i for i, piece in enumerate(dict.fromkeys(made))})
        for _ in range(20):
            text = "".join(rnd.choice("abc") for _ in range(rnd.randrange(25)))
            assert cutter.cut(text) == cutter._merged(text), (made, text)


def test_tables_are_encoded_row_by_row(spark, library):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", "extra"), (0, TEXTS[0], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = decode_ids(encode_texts(docs, default_model_file()), default_model_file()).collect()
    expected = [(i, library.encode(t or "")) for i, t, _ in rows]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r.doc_id, r.ids) for r in out), key=key) == sorted(expected, key=key)
    assert all(r.text == (library.decode(r.ids) if r.ids else "") for r in out)
    assert encode_texts(docs.limit(0), default_model_file()).count() == 0
