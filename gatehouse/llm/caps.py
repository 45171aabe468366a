"""Near-duplicate embeddings by spherical-cap filters.

Filters are directions from a random product code: the space is turned, cut into
four blocks, and every choice of one codeword for each block is a direction. That
makes millions of directions from a few hundred codewords, and those that a
vector lies close to are found by list decoding: sums of two blocks are paired,
and only those that can still reach the threshold are looked at. Vectors meet
where they exceed the same filter, and each pair that meets is verified.

A vector's threshold lies a fixed margin below its own best filter, since a
common one would leave some vectors without any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.common import map_arrow, read_text_table, written
from gatehouse.plans.sequence import connected_components

BLOCKS = 4
# With these, two of 10,000 pairs at a cosine of 0.95 share no filter at most.
CODEWORDS = 64
CODES = 3
MARGIN = 0.25


class ProductCode:
    """Filter directions of one random product code for vectors of one length."""

    def __init__(self, dimensions: int, seed: int, codewords: int = CODEWORDS):
        rng = np.random.default_rng([seed, dimensions])
        self.width = -(-dimensions // BLOCKS)
        self.turn = np.linalg.qr(rng.normal(size=(self.width * BLOCKS,) * 2))[0][:dimensions]
        words = rng.normal(size=(BLOCKS, codewords, self.width))
        self.words = words / np.linalg.norm(words, axis=2, keepdims=True) * np.sqrt(self.width)
        self.codewords = codewords

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Of each vector with each codeword, by block."""
        return np.einsum("nbd,bcd->nbc", (vectors @ self.turn).reshape(-1, BLOCKS, self.width), self.words)

    def decode(self, scores: np.ndarray, margin: float = MARGIN) -> np.ndarray:
        """All filters that one vector exceeds its threshold in."""
        threshold = scores.max(1).sum() - margin
        front, back = ((scores[i][:, None] + scores[i + 1]).ravel() for i in (0, 2))
        a = np.flatnonzero(front >= threshold - back.max())
        b = np.flatnonzero(back >= threshold - front.max())
        i, j = np.nonzero(front[a][:, None] + back[b] >= threshold)
        return a[i] * self.codewords**2 + b[j]


def cap_filters(vectors: DataFrame, codes: int = CODES) -> DataFrame:
    """``(a, filter)`` for every filter that a vector of ``(a, unit)`` exceeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[tuple[int, int], ProductCode] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, units = (c.to_pylist() for c in batch.slice(at, 500).columns)
                owners, found = [], []
                for size in sorted({len(u) for u in units}):
                    own = [i for i, u in enumerate(units) if len(u) == size]
                    matrix = np.array([units[i] for i in own])
                    for seed in range(codes):
                        if (size, seed) not in made:
                            made[size, seed] = ProductCode(size, seed)
                        code = made[size, seed]
                        for i, scores in zip(own, code.scores(matrix)):
                            filters = code.decode(scores) + ((size * codes + seed) << 32)
                            owners.append(np.full(len(filters), ids[i]))
                            found.append(filters)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(owners)), pa.array(np.concatenate(found))], ["a", "filter"])

    return map_arrow(vectors.select("a", "unit"), run, "a long, filter long")


def near_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors``.

    Vectors of equal length are linked when their cosine is at least ``cosine``.
    A vector that is null, empty, zero or holds a null or non-finite component is
    linked with nothing, as is a row without an id, which has no component and is
    kept. Equal vectors are compared once, so any number of copies costs no
    pairs. Rows that repeat an id count as links of their own. Other columns are
    not read.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    sound = F.col("vec_id").isNotNull() & F.coalesce((norm > 0) & (norm < float("inf")), F.lit(False))
    classes = written(
        rows.filter(sound).withColumn("norm", norm).groupBy("vector").agg(F.min("vec_id").alias("a"), F.count("*").alias("size"), F.first("norm").alias("norm"))
        .select("a", "size", "vector", F.transform("vector", lambda x: x / F.col("norm")).alias("unit")), "cap_classes")
    met = written(cap_filters(classes), "cap_filters")
    pairs = met.join(met.withColumnRenamed("a", "b"), "filter").filter("a < b").select("a", "b").distinct()
    side = lambda name: classes.select(F.col("a").alias(name), F.col("unit").alias(f"unit_{name}"), F.col("size").alias(f"size_{name}"))
    dot = F.aggregate(F.zip_with("unit_a", "unit_b", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    links = written(pairs.join(side("a"), "a").join(side("b"), "b").filter((F.size("unit_a") == F.size("unit_b")) & (dot >= cosine))
                    .select("a", "b", "size_a", "size_b"), "cap_links")
    others = links.select("a", F.col("size_b").alias("n")).unionAll(links.select("b", "size_a")).groupBy("a").agg(F.sum("n").alias("others"))
    components = connected_components(links.select("a", "b")).withColumnRenamed("node", "a")
    found = classes.join(others, "a", "left").join(components, "a", "left").select(
        "vector", (F.col("size") - 1 + F.coalesce("others", F.lit(0))).alias("_links"), F.coalesce("component", "a").alias("_component"))
    return rows.withColumn("vector", F.when(sound, F.col("vector"))).join(found, "vector", "left").select(
        "vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("_component", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with their number of near-duplicates and their component."""
    return near_vectors(read_text_table(spark, tables_dir, "embeddings"))
