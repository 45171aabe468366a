from __future__ import annotations

import numpy as np
import pytest

from gatehouse.llm.packing import Packer, TokenIds, default_tokenizer_file, pack_documents

# Made-up texts: odd spacing, scripts, a special string, long runs.
TEXTS = [
    "the quick brown fox", "", None, " ", "  two  spaces ", "tab\t next\n line \n", "don't we'll", "a <|endoftext|> b",
    "naïve café 北京 и мир", "x" * 3000, "word " * 5000, " leading", "trailing ", "  nbsp  em", "1234 56,7", "the quick brown fox",
]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer_file())


def test_ids_equal_the_tokenizer(tokenizer):
    tokens = TokenIds(open(default_tokenizer_file(), encoding="utf-8").read())
    for text in TEXTS:
        assert np.frombuffer(tokens.of_text(text), "<u4").tolist() == (tokenizer.encode(text, add_special_tokens=False).ids if text else [])


def test_pieces_restore_every_document(spark, tokenizer):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").coalesce(1)
    pieces = pack_documents(docs, default_tokenizer_file()).toPandas()
    for i, text, _ in rows:
        own = pieces[pieces.doc_id.isna() if i is None else pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == (tokenizer.encode(text, add_special_tokens=False).ids if text else []) + [0]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        size = sequence.length.sum()
        assert size <= 1024 and size & (size - 1) == 0


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer_file()).count() == 0


def test_level_minimises_the_sum_of_squares():
    rng = np.random.default_rng(1)
    packer = Packer(16, 0)
    for length in rng.integers(1, 16, 5000).tolist():
        def squares(level):
            after = packer.levels.copy()
            after[level] -= level > 0
            after[level + length] += 1
            return int((after[:16] ** 2).sum())

        levels = [h for h in range(16 - length + 1) if h == 0 or packer.levels[h]]
        assert squares(packer.best_level(length)) == min(map(squares, levels))
        list(packer.add(0, bytes(4 * length)))
    assert (packer.levels[:16] * np.arange(16)).sum() < 0.05 * 5000 * 8  # few tokens stay in open windows


def test_very_long_white_space(tokenizer):
    file = default_tokenizer_file()
    with open(file, encoding="utf-8") as f:
        ids = TokenIds(f.read())
    text = "a" + " \n" * 600_000 + "b"
    assert np.frombuffer(ids.of_text(text), "<u4").tolist() == ids.full.encode(text, add_special_tokens=False).ids
