"""Language identification as inference of a mixture of languages.

Each language has a table of byte-trigram probabilities, counted over all
labelled documents. A document is a mixture: every word comes from one of the
languages, and expectation-maximisation estimates their proportions from the
words' likelihoods. Sets of one, two and more languages are compared by
likelihood less a penalty for each language, so that a stray foreign word adds
none. The prediction is the language with the largest proportion in the best set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.common import map_arrow, read_text_table, text_blocks

CELLS = 1 << 15
UNKNOWN = "und"
ROUNDS = 12
# In units of half the logarithm of the number of words, as in the Bayesian information criterion.
PENALTY = 4.0

# Letters in lower case and bytes of other scripts; all else parts words.
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[ord("a"):ord("z") + 1] = _LETTERS[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_LETTERS[128:] = np.arange(27, 155)


def trigram_cells(content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, the table cell of the trigram that it ends, and whether it belongs to a word."""
    c = np.concatenate([np.zeros(2, np.uint32), _LETTERS[content].astype(np.uint32)])
    code = (c[:-2] * np.uint32(155) + c[1:-1]) * np.uint32(155) + c[2:]
    return ((code * np.uint32(2654435769)) >> np.uint32(17)).astype(np.int64), c[2:] > 0


def count_trigrams(docs: DataFrame) -> DataFrame:
    """``(lang, cell, n)`` over all rows of ``(lang, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for a, _, content, offsets in text_blocks(batch.column(1)):
                cells, inside = trigram_cells(content)
                for i, (x, y) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    table = counts.setdefault(langs[a + i], np.zeros(CELLS, np.int64))
                    table += np.bincount(cells[x:y][inside[x:y]], minlength=CELLS)
        for lang, table in counts.items():
            cell = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cell), pa.string()), pa.array(cell), pa.array(table[cell])], ["lang", "cell", "n"])

    return map_arrow(docs.select("lang", "text"), run, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log probabilities of trigrams by language."""

    def __init__(self, counts: pa.Table):
        self.names = sorted(set(counts["lang"].to_pylist()))
        table = np.full((CELLS, len(self.names)), 0.05)
        place = {n: i for i, n in enumerate(self.names)}
        table[counts["cell"].to_numpy(), [place[x] for x in counts["lang"].to_pylist()]] += counts["n"].to_numpy()
        self.log = np.log(table / table.sum(0)).astype(np.float32)

    def words(self, content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log likelihood of each word in each language, and each text's first word."""
        cells, inside = trigram_cells(content)
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = offsets[:-1][offsets[:-1] < len(content)]
        begins[heads] = inside[heads]
        at = np.flatnonzero(begins)
        if not len(at):
            return np.zeros((0, len(self.names)), np.float32), np.zeros(len(offsets), np.int64)
        return np.add.reduceat(self.log[cells] * inside[:, None], at), np.searchsorted(at, offsets)

    def mixtures(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's proportions in its best set of languages, and that set's value. Every text has a word.

        A text is left out of larger sets once no mixture at all could make up for their penalty.
        """
        count, bags = np.diff(first), first[:-1]
        top = words.max(1, keepdims=True)
        likely = np.exp(np.maximum(words - top, -60))
        base = np.add.reduceat(top[:, 0].astype(float), bags)

        def fitted(share: np.ndarray, some: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Proportions of ``some`` texts, their fit, and a bound on the fit of any mixture."""
            n = count[some]
            own, heads = likely[np.repeat(some, count)], np.cumsum(n) - n
            for _ in range(ROUNDS):
                joint = own * np.repeat(share, n, 0)
                total = joint.sum(1, keepdims=True) + 1e-300
                share = np.add.reduceat(joint / total, heads) / n[:, None]
            total = (own * np.repeat(share, n, 0)).sum(1, keepdims=True) + 1e-300
            fit = base[some] + np.add.reduceat(np.log(total[:, 0]), heads)
            # The logarithm is concave, so moving all weight to one language gains no more than this.
            gain = n * np.log(np.maximum((np.add.reduceat(own / total, heads) / n[:, None]).max(1), 1))
            return share, fit, fit + gain

        full, _, most = fitted(np.full((len(count), len(self.names)), 1 / len(self.names)), np.ones(len(count), bool))
        rank = np.argsort(np.argsort(-full, 1, kind="stable"), 1)
        best, value = full.copy(), np.full(len(count), -np.inf)
        for size in range(1, len(self.names) + 1):
            penalty = PENALTY * size * np.log(count + 1) / 2
            some = most - penalty > value
            if not some.any():
                break
            start = np.where(rank < size, full + 1e-6, 0)[some]
            share, fit, _ = fitted(start / start.sum(1, keepdims=True), some)
            fit -= penalty[some]
            better = fit > value[some]
            at = np.flatnonzero(some)[better]
            best[at], value[at] = share[better], fit[better]
        return best, value


def train_languages(docs: DataFrame) -> LanguageModel:
    """A model of every ``lang`` in ``docs``; its size depends on the number of languages alone."""
    return LanguageModel(count_trigrams(docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())).toArrow())


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score, languages)`` for each row of ``docs``.

    ``score`` is the share of words in ``lang_pred`` and ``languages`` the set
    that explains the text, largest share first. A text that is null or has no
    letter is ``und`` with score 0, as is every text if no language was learnt.
    """
    rows = docs.select(F.col(id_col), F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, content, offsets in text_blocks(batch.column(1)):
                words, first = model.words(content, offsets)
                some = np.flatnonzero(np.diff(first) > 0) if model.names else np.zeros(0, int)
                found = [(UNKNOWN, 0.0, [])] * (b - a)
                if len(some):
                    shares, _ = model.mixtures(words, np.append(first[some], first[-1]))
                    for i, share in zip(some.tolist(), shares):
                        order = [j for j in np.argsort(-share, kind="stable") if share[j] > 0.001]
                        found[i] = model.names[order[0]], min(float(share[order[0]]), 1.0), [model.names[j] for j in order]
                names, scores, sets = zip(*found)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(names), pa.array(scores), pa.array(sets, pa.list_(pa.string()))],
                                                 ["doc_id", "lang_pred", "score", "languages"])

    return map_arrow(rows, run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double, languages array<string>")


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from the labelled documents outside the held-out third."""
    docs = read_text_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return identify_languages(docs, train_languages(docs.filter(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
