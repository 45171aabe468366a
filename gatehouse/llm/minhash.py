"""Near-duplicate documents by one-permutation MinHash and exact confirmation.

One hash of each shingle both picks a bin and competes in it, so a signature
costs one pass whatever its length. An empty bin borrows from a bin that a hash
sequence of its own names, the same one in every document (optimal
densification), which keeps agreement as likely as the Jaccard similarity.
Signatures are cut into bands; documents that share a band meet in its bucket.

Documents with equal shingle sets are one class from the start. In a bucket,
classes are first compared with one hub only, so a bucket of n classes gives n
edges, not n * n. The hub is the member that meets the most others over all its
buckets: of edited copies that is their origin. Each candidate is confirmed on
the full shingle sets. A member that is not similar enough to the hub may still
be linked to another member. Two such members must differ from the hub in the
same shingles, so they are found by a join on the rarest of those differences
instead of a comparison with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.common import map_arrow, read_text_table, text_blocks, written
from gatehouse.llm.shingles import PowerTable, mix, powers, shingle_sets
from gatehouse.plans.sequence import connected_components

# At a similarity of 0.8 a pair shares no band of 6 in 40 with a chance of 5 in a million.
BANDS = 40
ROWS = 6


def densify(signature: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first filled bin in that bin's own hash sequence."""
    bins = signature.shape[1]
    out, own = signature.copy(), np.arange(bins, dtype=np.uint64)
    rows = np.flatnonzero(~filled.all(1) & filled.any(1))
    missing = ~filled[rows]
    attempt = 0
    while len(rows):
        attempt += 1
        source = (mix(own * np.uint64(0x9E3779B97F4A7C15) + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)
        found = missing & filled[rows][:, source]
        row, column = np.nonzero(found)
        out[rows[row], column] = signature[rows[row], source[column]]
        missing &= ~found
        left = missing.any(1)
        rows, missing = rows[left], missing[left]
    return out


def signatures(shingles: np.ndarray, begin: np.ndarray, bins: int) -> np.ndarray:
    """A row of ``bins`` minima for each set of sorted shingle hashes; zeros for an empty set.

    A hash's high bits name its bin, so in sorted order the first hash of a bin
    is its minimum.
    """
    sets = len(begin) - 1
    place = np.repeat(np.arange(sets), np.diff(begin)) * bins + ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.ones(len(place), bool)
    first[1:] = place[1:] != place[:-1]
    out, filled = np.zeros(sets * bins, np.uint64), np.zeros(sets * bins, bool)
    out[place[first]] = shingles[first]
    filled[place[first]] = True
    return densify(out.reshape(sets, bins), filled.reshape(sets, bins))


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    cut = signature.reshape(len(signature), bands, -1)
    key = (cut * powers(cut.shape[2] + 1, 0xD6E8FEB86659FD93)[1:]).sum(2, dtype=np.uint64)
    return mix(key + np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _sum_of_sets(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return (total[begin[1:]] - total[begin[:-1]]).view(np.int64)


def sketch(docs: DataFrame, words: int, bands: int, rows: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: its number of shingles, a 128-bit key of its set, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PowerTable()
        for batch in batches:
            for first, last, content, offsets in text_blocks(batch.column(1)):
                shingles, begin = shingle_sets(content, offsets, words, table)
                keys = band_keys(signatures(shingles, begin, bands * rows), bands)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), pa.array(np.diff(begin)),
                    pa.array(_sum_of_sets(mix(shingles + np.uint64(1)), begin)), pa.array(_sum_of_sets(mix(shingles + np.uint64(2)), begin)),
                    pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * bands, keys.ravel())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return map_arrow(docs.select(F.col(id_col).cast("long"), text_col), run,
                     "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def shingle_table(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, shingles)``: the distinct shingle hashes of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PowerTable()
        for batch in batches:
            for first, last, content, offsets in text_blocks(batch.column(1)):
                shingles, begin = shingle_sets(content, offsets, words, table)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.ListArray.from_arrays(begin.astype(np.int32), shingles.view(np.int64))],
                    ["doc_id", "shingles"])

    return map_arrow(docs.select(F.col(id_col).cast("long"), text_col), run, "doc_id long, shingles array<long>")


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` with ``linked``: whether their full sets are at least ``percent`` % similar."""
    common = F.size(F.array_intersect("in_a", "in_b"))
    both = F.size("in_a") + F.size("in_b") - common
    return _with_sets(pairs, sets).withColumn("linked", 100 * common >= percent * both).drop("in_a", "in_b")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"in_{side}")), side)
    return pairs


def pairs_past_hubs(stars: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of one hub's members that may be similar and are in different components.

    ``stars`` has each hub as ``a``, each member as ``b`` and ``linked``. Let
    D(x) be the shingles that only one of x and the hub has. With
    q = (100 - percent) / (100 + percent), x and y are similar if and only if
    D(x) and D(y) share at least e(x) + e(y) shingles, where
    e(x) = (size of D(x) - q * size of x) / 2. If x is not linked to the hub,
    e(x) > q * size of hub / 2, so the sum is above zero for every y. With each D
    ordered from its rarest shingle on, the first shared one then stands early
    in both, with enough shingles behind it. Only pairs that meet in such a
    shingle are returned, and no similar pair is missed.
    """
    q = (100 - percent) / (100 + percent)
    labelled = stars.join(components.select(F.col("node").alias("b"), "component"), "b", "left").withColumn("component", F.coalesce("component", "b"))
    mixed = labelled.groupBy("a").agg(F.min("component").alias("_low"), F.max("component").alias("_high"), F.min("linked").alias("_all")).filter("_low < _high and not _all")
    differences = written(
        _with_sets(labelled.join(mixed.select("a"), "a"), sets).select(
            F.col("a").alias("hub"), "b", "linked", "component", (F.size("in_a") * q / 2).alias("half"), (F.size("in_b") * q / 2).alias("own"),
            F.concat(F.array_except("in_b", "in_a"), F.array_except("in_a", "in_b")).alias("shingles")), "minhash_differences")
    spread = differences.withColumn("shingle", F.explode("shingles")).withColumn("size", F.size("shingles")).drop("shingles")
    counts = written(spread.groupBy("hub", "shingle").agg(F.count("*").alias("documents")), "minhash_counts")
    ordered = spread.join(counts, ["hub", "shingle"]).groupBy("hub", "b", "linked", "component", "half", "own", "size").agg(
        F.sort_array(F.collect_list(F.struct("documents", "shingle"))).alias("shingles"))
    excess = F.col("size") / 2 - F.col("own")
    # The last place at which the first shared shingle can stand, seen from a member that is not linked to the hub, and from any other.
    last = lambda least: F.col("size") - F.greatest(F.lit(1), F.ceil(least - 1e-9))
    places = written(
        ordered.select("hub", "b", "linked", "component", "size", excess.alias("excess"), last(excess - F.col("half") + (1 - q) / 2).alias("from_last"),
                       last(excess + F.col("half")).alias("to_last"), F.posexplode("shingles").alias("place", "_at"))
        .filter("place <= to_last or (not linked and place <= from_last)")
        .select("hub", F.col("_at.shingle").alias("shingle"), "b", "linked", "component", "excess", (F.col("size") - F.col("place")).alias("behind"),
                (~F.col("linked") & (F.col("place") <= F.col("from_last"))).alias("starts"), (F.col("place") <= F.col("to_last")).alias("ends")), "minhash_places")
    one = places.filter("starts").select("hub", "shingle", F.col("b").alias("a"), F.col("component").alias("component_a"), F.col("excess").alias("_excess"), F.col("behind").alias("_behind"))
    return one.join(places.filter("ends"), ["hub", "shingle"]).filter(
        "component_a <> component and (linked or a < b) and least(behind, _behind) >= excess + _excess - 1e-9").select(
        "a", "b", "component_a", F.col("component").alias("component_b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``.

    Two documents are linked when their sets of distinct ``words``-word
    shingles, lower-cased in A-Z, are at least ``percent`` % similar. A component
    is named after its smallest ``doc_id``, whose row is kept. A text with fewer
    words is one shingle. A null, empty or blank text has none and is linked
    with nothing. Rows that repeat an id are one document. A row without an id
    is linked with nothing, has no component and is kept. Other columns are not
    read.
    """
    all_sets = written(sketch(docs, words, bands, rows, id_col, text_col), "minhash_sketch")
    linkable = all_sets.filter("n_shingles > 0 and doc_id is not null")
    classes = linkable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("a"), F.first("bands").alias("bands"))
    buckets = classes.select("a", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = written(buckets.join(shared, "bucket"), "minhash_buckets")
    found = members.select(F.col("a").alias("doc_id")).distinct()
    sets = written(shingle_table(docs.join(found.withColumnRenamed("doc_id", id_col), id_col, "left_semi"), words, id_col, text_col)
                   .dropDuplicates(["doc_id"]), "minhash_sets")

    met = members.groupBy("a").agg(F.sum("size").alias("met"))
    hubs = members.join(met, "a").groupBy("bucket").agg(F.max(F.struct("met", (-F.col("a")).alias("id"))).alias("top")).select("bucket", (-F.col("top.id")).alias("hub"))
    stars = members.join(hubs, "bucket").filter("hub <> a").select(F.col("hub").alias("a"), F.col("a").alias("b")).distinct()
    stars = written(compared(stars, sets, percent), "minhash_stars")
    components = connected_components(stars.filter("linked").select("a", "b"))
    more = written(compared(pairs_past_hubs(stars, components, sets, percent), sets, percent).filter("linked"), "minhash_links")
    joined = connected_components(more.select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))).select(
        F.col("node").alias("component"), F.col("component").alias("_joined"))

    nodes = components.select(F.col("node").alias("a"), "component")
    classes = linkable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("a")).join(nodes, "a", "left").withColumn(
        "component", F.coalesce("component", "a")).join(joined, "component", "left").select("set_a", "set_b", F.coalesce("_joined", "component").alias("_class"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_class", "doc_id"))
    return all_sets.drop("bands").join(classes, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, component).otherwise(F.col("doc_id")).alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share at least 80 % of their two-word shingles, by component."""
    return near_duplicates(read_text_table(spark, tables_dir, "documents"), words=2)
