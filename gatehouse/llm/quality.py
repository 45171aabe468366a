"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of which only the bag is labelled. Every passage
is encoded; a gated attention, learnt from the document labels alone, weights the
passages; the weighted mean of their encodings is scored. One bad passage in a
long document can so decide, without passage labels.

A passage is described by how often each kind of byte follows each other kind,
and by how much of its wording is repeated. Neither needs a vocabulary, so the
score carries over to languages and topics not seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.common import map_arrow, read_text_table, text_blocks
from gatehouse.llm.shingles import PowerTable, mix, word_hashes

PASSAGE_BYTES = 600
# The model is fitted on at most this many labelled documents, picked by a hash of their id.
TRAINING_DOCUMENTS = 6000
HIDDEN = 16
STEPS = 250
THRESHOLD = 0.3

_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:", "!?", "'\"()-", "<>/=&", "#$%*@^~_+|\\[]{}`"]
_KIND_OF = np.full(256, len(_KINDS), np.uint8)  # control characters
_KIND_OF[128:] = len(_KINDS) + 1
for _i, _chars in enumerate(_KINDS):
    _KIND_OF[list(_chars.encode())] = _i
KINDS = len(_KINDS) + 2
FEATURES = KINDS * KINDS + 4


def passage_features(content: np.ndarray, offsets: np.ndarray, table: PowerTable) -> tuple[np.ndarray, np.ndarray]:
    """A row for each passage of each text (an empty text has one), and each text's first passage."""
    count = np.maximum(-(-np.diff(offsets) // PASSAGE_BYTES), 1)
    first = np.concatenate([[0], np.cumsum(count)])
    out = np.zeros((first[-1], FEATURES), np.float32)
    if not len(content):
        return out, first
    text = np.repeat(np.arange(len(count)), np.diff(offsets))
    passage = first[text] + (np.arange(len(content)) - offsets[text]) // PASSAGE_BYTES
    size = np.maximum(np.bincount(passage, minlength=len(out)), 1)
    kind = _KIND_OF[content].astype(np.int64)
    pairs = passage[1:] * KINDS**2 + kind[:-1] * KINDS + kind[1:]
    out[:, :KINDS**2] = np.sqrt(np.bincount(pairs, minlength=len(out) * KINDS**2).reshape(len(out), -1) / size[:, None])
    words, at, begin = word_hashes(content, offsets, table)
    if len(words):
        owner, place = np.repeat(np.arange(len(count), dtype=np.uint64), np.diff(begin)), passage[at]
        n = np.maximum(np.bincount(place, minlength=len(out)), 1)
        after = np.append(words[1:], np.uint64(0))
        for column, key in enumerate((mix(words + place.astype(np.uint64)), mix(words * np.uint64(3) + after + owner))):
            _, where, copies = np.unique(key, return_inverse=True, return_counts=True)
            out[:, KINDS**2 + column] = np.bincount(place, copies[where] > 1, len(out)) / n
        out[:, KINDS**2 + 2] = np.log1p(size / n)
    out[:, KINDS**2 + 3] = np.log1p(np.repeat(np.diff(offsets), count)) / 10
    return out, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights: encoder ``w``, attention ``v``, ``u`` and ``a``, and scorer ``c``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p, bags = self.weights, first[:-1]
        count = np.diff(first)
        h = np.tanh(x @ p["w"] + p["b"])
        t, g = np.tanh(h @ p["v"]), _sigmoid(h @ p["u"])
        e = (t * g) @ p["a"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, bags), count))
        attention = e / np.repeat(np.add.reduceat(e, bags), count)
        z = np.add.reduceat(attention[:, None] * h, bags)
        return {"h": h, "t": t, "g": g, "attention": attention, "z": z, "score": _sigmoid(z @ p["c"] + p["d"])}

    def score(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A score for each document and an attention weight for each passage."""
        f = self._forward((features - self.mean) / self.scale, first)
        return f["score"], f["attention"]

    def gradient(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        p, f, count = self.weights, self._forward(x, first), np.diff(first)
        error = (f["score"] - labels) / len(labels)
        dz = np.repeat(error[:, None] * p["c"], count, 0)
        through = (dz * f["h"]).sum(1)
        mean = np.repeat(np.add.reduceat(f["attention"] * through, first[:-1]), count)
        de = f["attention"] * (through - mean)
        dt = de[:, None] * p["a"] * f["g"] * (1 - f["t"] ** 2)
        dg = de[:, None] * p["a"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["attention"][:, None] * dz + dt @ p["v"].T + dg @ p["u"].T) * (1 - f["h"] ** 2)
        return {"w": x.T @ dh, "b": dh.sum(0), "v": f["h"].T @ dt, "u": f["h"].T @ dg, "a": (f["t"] * f["g"]).T @ de,
                "c": f["z"].T @ error, "d": error.sum()}


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> AttentionModel:
    """Adam on the log loss of the documents' labels, with a small weight decay."""
    rng = np.random.default_rng(7)
    mean, scale = features.mean(0), features.std(0) + 1e-2
    shape = {"w": (features.shape[1], HIDDEN), "b": HIDDEN, "v": (HIDDEN, HIDDEN), "u": (HIDDEN, HIDDEN), "a": HIDDEN, "c": HIDDEN, "d": ()}
    model = AttentionModel(mean, scale, {k: np.asarray(rng.normal(0, 0 if k in "bd" else 0.3 if k != "w" else 0.08, s), np.float32) for k, s in shape.items()})
    x, moved, spread = (features - mean) / scale, {}, {}
    for step in range(1, steps + 1):
        for k, g in model.gradient(x, first, labels).items():
            g = g + 1e-4 * model.weights[k]
            moved[k] = 0.9 * moved.get(k, 0) + 0.1 * g
            spread[k] = 0.99 * spread.get(k, 0) + 0.01 * g * g
            change = 0.02 * (moved[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
            model.weights[k] = np.asarray(model.weights[k] - change, np.float32)
    return model


def held_out(doc_id: str | Column = "doc_id", parts: int = 5) -> Column:
    """Whether a document is kept for testing; its label is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> AttentionModel | None:
    """Fit on at most ``documents`` labelled documents; None without any label.

    Only the passages' features of this bounded sample leave the executors.
    """
    known = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(
        F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("quality", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PowerTable()
        for batch in batches:
            for a, b, content, offsets in text_blocks(batch.column(1)):
                features, first = passage_features(content, offsets, table)
                packed = [features[i:j].astype(np.float16).tobytes() for i, j in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a).cast(pa.int32()), pa.array(packed, pa.binary())], ["quality", "features"])

    found = map_arrow(rows, encode, "quality int, features binary").toArrow()
    if not len(found):
        return None
    bags = [np.frombuffer(x, np.float16).reshape(-1, FEATURES) for x in found["features"].to_pylist()]
    return fit(np.concatenate(bags).astype(np.float32), np.concatenate([[0], np.cumsum([len(b) for b in bags])]), found["quality"].to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, model: AttentionModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score, passages, top_passage)`` for each row of ``docs``.

    ``top_passage`` is the position of the passage with the largest weight. A
    null text counts as empty, which is one empty passage. Without a model every
    score is 1. Only the two named columns are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PowerTable()
        for batch in batches:
            for a, b, content, offsets in text_blocks(batch.column(1)):
                features, first = passage_features(content, offsets, table)
                score, attention = model.score(features, first) if model else (np.ones(b - a), np.ones(len(features)))
                top = [int(attention[i:j].argmax()) for i, j in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(score.astype(float)), pa.array(np.diff(first)), pa.array(top, pa.int64())],
                                                 ["doc_id", "score", "passages", "top_passage"])

    return map_arrow(docs.select(id_col, text_col), run,
                     f"doc_id {docs.schema[id_col].dataType.simpleString()}, score double, passages long, top_passage long")


def score_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality by a model learnt from the labels outside the held-out fifth."""
    docs = read_text_table(spark, tables_dir, "documents")
    model = train_quality(docs, read_text_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
                                             "passages", "top_passage")
