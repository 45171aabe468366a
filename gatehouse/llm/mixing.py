"""Mix sources, languages and topics to target shares of tokens.

The tokens of every combination of source, language and topic form a table whose
margins are raked to the targets by iterative proportional fitting: each margin
in turn is scaled to its target until none changes. No combination gets more than
all its tokens; what it cannot give comes from others. Every document is then taken
with the probability that its combination needs, drawn from a hash of the
document, so that a repeated run takes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.llm.common import map_arrow, read_text_table, text_blocks, written
from gatehouse.llm.packing import default_tokenizer_file, ids_in_tasks
from gatehouse.llm.shingles import PowerTable, word_hashes

MARGINS = ("source", "lang", "topic")
SHARES = tuple(f"{name}_{what}" for name in MARGINS for what in ("target", "share"))
TOPICS = 8
TOPIC_ROUNDS = 20
DIMENSIONS = 256
# Without given targets, a value's share is its share of tokens to this power.
TEMPERING = 0.7
SWEEPS = 4
TOLERANCE = 1e-3
KEEP_SHARE = 0.8
# Combinations raked by one task; a table that fits in one is raked without a shuffle.
CELLS_PER_TASK = 1 << 20


def _word_profiles(content: np.ndarray, offsets: np.ndarray, table: PowerTable) -> np.ndarray:
    """Each text's hashed word counts on a logarithmic scale, a byte for each."""
    words, _, first = word_hashes(content, offsets, table)
    count = np.diff(first)
    cell = np.repeat(np.arange(len(count)), count) * DIMENSIONS + (words % np.uint64(DIMENSIONS)).astype(np.int64)
    counts = np.bincount(cell, minlength=len(count) * DIMENSIONS).reshape(-1, DIMENSIONS)
    return np.minimum(np.rint(np.log1p(counts) * 16), 255).astype(np.uint8)


def _unit_vectors(profiles: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(profiles), np.uint8).reshape(-1, DIMENSIONS).astype(np.float64)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def document_profiles(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, source, lang, draw, tokens, profile)``: the token count and the word profile of each document."""
    draw = F.pmod(F.xxhash64(F.lit(17), "doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    ids_here = ids_in_tasks(docs.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, ids = PowerTable(), ids_here()
        for batch in batches:
            for a, b, content, offsets in text_blocks(batch.column(4)):
                tokens = [len(ids.of_text(text)) // 4 for text in batch.column(4).slice(a, b - a).to_pylist()]
                profiles = [row.tobytes() for row in _word_profiles(content, offsets, table)] or [bytes(DIMENSIONS)] * (b - a)
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(a, b - a) for i in range(4)), pa.array(tokens, pa.int64()), pa.array(profiles, pa.binary())],
                                                 ["doc_id", "source", "lang", "draw", "tokens", "profile"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", F.col("source").cast("string"), F.col("lang").cast("string"), draw.alias("draw"), "text"), run,
                     f"doc_id {kind}, source string, lang string, draw double, tokens long, profile binary")


def topic_centres(profiles: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Spherical k-means over the word profiles of all documents.

    In each round, tasks sum their profiles by nearest centre, and only these
    sums are merged. They are whole numbers, so that their order does not matter.
    """
    # One profile for each range of hashes: the start is the same in every run, and copies count once.
    key = F.xxhash64("profile")
    start = profiles.groupBy(F.pmod(key, F.lit(topics)).alias("part")).agg(F.min_by("profile", key).alias("profile")).orderBy("part").collect()
    if not start:
        return np.zeros((1, DIMENSIONS))
    centres = _unit_vectors([row.profile for row in start])
    for _ in range(TOPIC_ROUNDS):

        def run(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(centres.shape, np.int64)
            for batch in batches:
                points = _unit_vectors(batch.column(0).to_pylist())
                np.add.at(sums, (points @ centres.T).argmax(1), np.rint(points * (1 << 20)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "total"])

        found = map_arrow(profiles.select("profile"), run, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        sums = np.zeros(centres.size)
        sums[found["cell"].to_numpy()] = found["total"].to_numpy()
        sums = sums.reshape(centres.shape)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        before, centres = centres, np.where(size > 0, sums / np.maximum(size, 1), centres)
        if np.abs(centres - before).max() < TOLERANCE:
            break
    return centres


def with_topics(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """``profiles`` with the nearest centre as ``topic`` instead of the profile."""
    names = [c for c in profiles.columns if c != "profile"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic = (_unit_vectors(batch.column(len(names)).to_pylist()) @ centres.T).argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(topic)], [*names, "topic"])

    kinds = ", ".join(f"{c} {profiles.schema[c].dataType.simpleString()}" for c in names)
    return map_arrow(profiles.select(*names, "profile"), run, f"{kinds}, topic long")


def _aims(cells: DataFrame, name: str, own: DataFrame | None, tempering: float) -> DataFrame:
    """``(_value, <name>_target, _<name>)``: each value's target, and the part of all weight it can get.

    What a value has no room for is shared out among the others in proportion.
    """
    room = cells.groupBy(F.col(name).alias("_value")).agg(F.sum("_most").alias("_room"), F.pow(F.sum("tokens"), F.lit(tempering)).alias("share"))
    all_ = Window.partitionBy()
    target = F.coalesce(F.try_divide(F.col("share").cast("double"), F.sum("share").over(all_)), F.lit(0.0)).alias("_target")
    if own is None:
        room = room.select("_value", "_room", target)
    else:
        own = own.select(F.col(name).alias("_own"), target)
        room = room.drop("share").join(own, F.col("_value").eqNullSafe(F.col("_own"))).drop("_own")
    # Values fill up in this order; the factor for the rest grows until the first that does not.
    order = Window.orderBy(F.col("_room") / F.col("_target"), "_value")
    full = F.coalesce(F.sum("_room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("_target").over(order.rowsBetween(0, Window.unboundedFollowing))
    room = room.filter("_target > 0").withColumn("_factor", (1 - full) / rest)
    return room.select("_value", F.col("_target").alias(f"{name}_target"), F.least("_room", F.col("_target") * F.max("_factor").over(all_)).alias(f"_{name}"))


def rake(cells: DataFrame, targets: dict[str, DataFrame] | None = None, tempering: float = TEMPERING, keep_share: float = 0.0) -> DataFrame:
    """``cells`` (``MARGINS`` and ``tokens``) with ``weight``, whose margins are the targets.

    ``targets`` maps a margin to a frame of its value and ``share``; a value
    without a share gets none. Other margins are tempered. Weights sum to 1. If
    ``keep_share`` of all tokens are to be taken, no weight asks for more tokens
    than its combination has. Targets that this rules out are met as far as
    possible: ``<margin>_target`` and ``<margin>_share`` tell what was asked and
    reached. ``cells`` is read several times, so it should be a written table.
    """
    count, tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    tasks, tokens = count // CELLS_PER_TASK + 1, float(tokens or 1)
    # No weight is above 1, so a bound of 2 is none.
    cells = cells.coalesce(tasks).withColumn("_most", F.col("tokens") / F.lit(keep_share * tokens) if keep_share else F.lit(2.0))
    for name in MARGINS:
        own = _aims(cells, name, (targets or {}).get(name), tempering)
        cells = cells.join(own, F.col(name).eqNullSafe(F.col("_value")), "left").drop("_value").fillna(0.0, [f"_{name}", f"{name}_target"])
    cells = written(cells.withColumn("weight", F.least(F.col("tokens") / F.lit(tokens), "_most")), "mixing_cells")
    while True:
        cells = cells.coalesce(tasks).withColumn("_before", F.col("weight"))
        for _ in range(SWEEPS):
            for name in MARGINS:
                same, aim, weight = Window.partitionBy(name), F.col(f"_{name}"), F.col("weight")
                is_full = weight >= F.col("_most") * (1 - 1e-9)
                total, free = F.sum("weight").over(same), F.sum(F.when(is_full, 0.0).otherwise(weight)).over(same)
                cells = cells.withColumn("_total", total).withColumn("_free", free).withColumn("weight", F.when(
                    F.col("_total") >= aim, F.coalesce(weight * F.try_divide(aim, F.col("_total")), F.lit(0.0))).when(is_full, weight).otherwise(
                    F.least("_most", F.coalesce(weight * F.try_divide(aim - F.col("_total") + F.col("_free"), F.col("_free")), F.lit(0.0)))))
        cells = written(cells.drop("_total", "_free"), "mixing_cells")
        moved = cells.agg(F.sum(F.abs(F.col("weight") - F.col("_before"))), F.sum("_before")).first()
        if not moved[1] or moved[0] <= TOLERANCE:
            break
    all_ = F.sum("weight").over(Window.partitionBy())
    reached = [F.coalesce(F.try_divide(F.sum("weight").over(Window.partitionBy(name)), all_), F.lit(0.0)).alias(f"{name}_share") for name in MARGINS]
    return cells.coalesce(tasks).select(*MARGINS, "tokens", "weight", *(f"{name}_target" for name in MARGINS), *reached)


def mix_sources(docs: DataFrame, targets: dict[str, DataFrame] | None = None, keep_share: float = KEEP_SHARE,
                tokenizer_file: str | None = None) -> DataFrame:
    """For each row of ``docs``: its combination, the probability it is taken with, and whether it is.

    About ``keep_share`` of all tokens are taken, counted with ``tokenizer_file``
    (by default the one that documents are packed with). No document is taken twice, so
    a combination short of its target is taken whole and others of its source,
    language and topic give the rest. The target and the reached share of each
    margin stand beside the row. Null sources and languages
    are values of their own. A document without text has no weight to spend and
    is taken as its combination's others are. Rows equal in id and text share
    their draw. Columns other than ``doc_id``, ``text``, ``source`` and ``lang``
    are not read.
    """
    profiles = written(document_profiles(docs, tokenizer_file or default_tokenizer_file()), "mixing_profiles")
    rows = written(with_topics(profiles, topic_centres(profiles)), "mixing_documents")
    cells = rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"))
    weights = rake(written(cells, "mixing_counts"), targets, keep_share=keep_share)
    total = weights.agg(F.sum("tokens")).first()[0] or 0
    chance = F.when(F.col("_tokens") > 0, F.least(F.lit(1.0), F.lit(float(keep_share * total)) * F.col("weight") / F.col("_tokens"))).otherwise(1.0)
    weights = weights.select(*(F.col(c).alias(f"_{c}") for c in (*MARGINS, "tokens")), chance.alias("probability"), "weight", *SHARES)
    same = F.lit(True)
    for name in MARGINS:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    return rows.join(weights, same).select("doc_id", *MARGINS, "tokens", "weight", "probability", (F.col("draw") < F.col("probability")).alias("kept"), *SHARES)


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling decisions that even out sources, languages and topics."""
    return mix_sources(read_text_table(spark, tables_dir, "documents"))
