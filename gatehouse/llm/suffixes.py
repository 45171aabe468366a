"""Remove long passages that occur more than once, by suffix order.

A passage matters if it repeats for at least ``length`` bytes. Every window of
that length has an anchor, the first of its short grams with the smallest hash,
and holds about half a window of text that begins or ends with the anchor. That
context owns the window. Equal windows have the same owner wherever they stand,
and the windows of one owner are neighbours in a text. Only stretches whose owner
is met again are looked at. Stretches that are equal as a whole are counted, not
compared. For the others, a suffix array is built for each shard of owners, to
the depth of a window. An owner with more text than a shard takes is split into
blocks of windows instead, and only blocks that differ are compared, window by
window, over all tasks. In suffix order, the previous and the next smaller position
of a suffix tell its longest earlier match. Where that has the length of a window,
the window and the place it was first met at are both repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.common import map_arrow, read_text_table, text_blocks, written
from gatehouse.llm.shingles import PowerTable, mix
from gatehouse.plans.sequence import ship_by_value

LENGTH = 400
GRAM = 32
# Bytes of stretches in one suffix array; small ones sort faster, as they stay in the processor's cache.
SHARD_BYTES = 1 << 19
# Texts are cut into stretches in blocks of about this size, as each byte needs some twenty 64-bit values.
CUT_BYTES = 1 << 18
# Windows in one block of an owner that is too large for a suffix array.
BLOCK_WINDOWS = 14


def stretches(content: np.ndarray, offsets: np.ndarray, length: int, table: PowerTable) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: their text, first window, number, owner and a hash of their bytes.

    No two windows of a run are equal, since their anchor stands elsewhere in each.
    """
    n, reach = len(content), length - GRAM + 1
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(np.arange(n) + length <= offsets[1:][text]) if n else np.zeros(0, int)
    if not len(starts):
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "windows", "lead", "owner", "stretch")}
    up, down = table.reach(n + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((content.astype(np.uint64) + np.uint64(1)) * up[:n])])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[:n - GRAM + 1])
    # A gram's hash above its place: the smallest such value names the anchor.
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    # Smallest value in each window: running minima from both sides of fixed blocks.
    padded = np.full(-(-len(ranked) // reach) * reach + reach, np.iinfo(np.uint64).max)
    padded[:len(ranked)] = ranked
    blocks = padded.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[starts], ahead[starts + reach - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    context = (length + GRAM) // 2
    early = anchor - starts <= length - context
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (early[1:] != early[:-1])
    first = np.flatnonzero(new)
    windows, begin, early = np.diff(np.append(first, len(starts))), starts[first], early[first]
    at = np.where(early, anchor[first], anchor[first] + GRAM - context)
    owner = mix((sums[at + context] - sums[at]) * down[at] + early.astype(np.uint64))
    end = begin + windows + length - 1
    return {"text": text[begin], "start": begin - offsets[text[begin]], "windows": windows, "lead": anchor[first] - begin, "owner": owner.view(np.int64),
            "stretch": mix((sums[end] - sums[begin]) * down[begin] + windows.astype(np.uint64)).view(np.int64)}


def window_blocks(content: np.ndarray, begin: np.ndarray, windows: np.ndarray, lead: np.ndarray, length: int, table: PowerTable) -> dict[str, np.ndarray]:
    """Blocks of windows by their distance to the anchor, which is ``lead`` bytes behind the first window.

    For each block: its stretch, first window and end in ``hashes`` (one for each
    window), a hash of the bytes that all windows at these distances cover, and
    one of the block as a whole. Equal windows lie in blocks that cover the same.
    """
    up, down = table.reach(len(content) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((content.astype(np.uint64) + np.uint64(1)) * up[:len(content)])])
    hashed = lambda a, b, salt: mix((sums[b] - sums[a]) * down[a] + salt.astype(np.uint64)).view(np.int64)
    row = np.repeat(np.arange(len(windows)), windows)
    place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    at, away = begin[row] + place, lead[row] - place
    width = min(BLOCK_WINDOWS, length)
    block = away // width
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (block[1:] != block[:-1])
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(row))
    covered = (begin + lead)[row[first]] - block[first] * width
    return {"row": row[first], "first": place[first], "end": end, "covered": hashed(covered, covered + length - width + 1, block[first]),
            "whole": hashed(at[first], at[end - 1] + length, away[first] * (width + 1) + end - first), "hashes": hashed(at, at + length, away)}


def suffix_classes(content: np.ndarray, depth: int) -> dict[int, np.ndarray]:
    """Each suffix's place in suffix order to 1, 2, 4, ... and at last ``depth`` bytes; suffixes equal that far share a place.

    Prefix doubling from eight bytes on; suffixes that are already apart from
    all others are not sorted again.
    """
    n = len(content)
    padded = np.concatenate([content, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for j in range(8):
        key = (key << np.uint64(8)) | padded[j:j + n]
    order = np.argsort(key)
    head = np.ones(n, bool)
    head[1:] = key[order][1:] != key[order][:-1]
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    rank[n] = -1
    open_ = order[~(head & np.append(head[1:], True))]
    known = 8
    levels = {size: key >> np.uint64(64 - 8 * size) for size in (1, 2, 4)} | {8: rank[:n].astype(np.int32)}
    while known < depth:
        step = min(known, depth - known)
        pair = (rank[open_] << 32) | (rank[np.minimum(open_ + step, n)] + 1)
        by = np.argsort(pair)
        open_, pair = open_[by], pair[by]
        major, place = pair >> 32, np.arange(len(open_))
        group, head = np.ones(len(open_), bool), np.ones(len(open_), bool)
        group[1:] = major[1:] != major[:-1]
        head[1:] = pair[1:] != pair[:-1]
        rank[open_] = major + np.maximum.accumulate(np.where(head, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        open_ = open_[~(head & np.append(head[1:], True))]
        known += step
        levels[known] = rank[:n].astype(np.int32)
    return levels


def common_lengths(levels: dict[int, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, up to the depth of ``levels``, which both must reach."""
    depth = max(levels)
    shared = np.where(levels[depth][a] == levels[depth][b], depth, 0)
    rest = np.flatnonzero(shared == 0)
    a, b, found = a[rest], b[rest], np.zeros(len(rest), np.int64)
    for size in sorted(levels, reverse=True)[1:]:
        places = levels[size]
        found += size * (places[a + found] == places[b + found])
    shared[rest] = found
    return shared


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each value, the index of the nearest smaller one before it; -1 if there is none.

    All values look back at once. One that meets a larger value goes on from
    where that one has got to, as nothing between is smaller.
    """
    found = np.arange(-1, len(values) - 1)
    open_ = np.flatnonzero(values[found] > values) if len(values) else found
    open_ = open_[found[open_] >= 0]
    while len(open_):
        at = found[found[open_]]
        found[open_] = at
        open_ = open_[(at >= 0) & (values[at] > values[open_])]
    return found


def previous_factors(levels: dict[int, np.ndarray], positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The length of each position's longest earlier match, and which of ``positions`` it starts at (-1: none).

    ``positions`` ascend and have the full depth behind them; only matches that
    start at one of them count. Of all earlier positions, the nearest ones on
    both sides in suffix order share most.
    """
    n = len(positions)
    order = np.argsort((levels[max(levels)][positions].astype(np.int64) << 32) | np.arange(n))
    length, source = np.zeros(n, np.int64), np.full(n, -1)
    for side in (order, order[::-1]):
        smaller = nearest_smaller(side)
        some = smaller >= 0
        own, other = side[some], side[smaller[some]]
        shared = common_lengths(levels, positions[own], positions[other])
        longer = shared > length[own]
        length[own[longer]], source[own[longer]] = shared[longer], other[longer]
    return length, source


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"first": int(a), "last": int(b) - 1} for a, b in edges.reshape(-1, 2)]


def _repeated_in_large(parts: DataFrame, length: int) -> DataFrame:
    """``(owner, stretch, runs)`` for stretches of owners with too much text for one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PowerTable()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = part.column(4).to_pylist()
                begin = np.cumsum([0, *map(len, texts)])[:-1]
                found = window_blocks(np.frombuffer(b"".join(texts), np.uint8), begin, part.column(2).to_numpy(), part.column(3).to_numpy(), length, table)
                row, ends = pa.array(found["row"]), pa.array(np.append(0, found["end"]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(row), part.column(1).take(row), *(pa.array(found[c]) for c in ("first", "covered", "whole")),
                     pa.ListArray.from_arrays(ends, pa.array(found["hashes"]))], ["owner", "stretch", "first", "covered", "whole", "hashes"])

    blocks = written(map_arrow(parts.select("owner", "stretch", "windows", "lead", "bytes"), run,
                               "owner long, stretch long, first long, covered long, whole long, hashes array<long>"), "suffix_blocks")
    met = blocks.groupBy("covered").agg((F.min("whole") < F.max("whole")).alias("differ"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    blocks = written(blocks.join(met, "covered"), "suffix_met_blocks")
    equal = blocks.filter("not differ").select("owner", "stretch", "first", (F.col("first") + F.size("hashes") - 1).alias("last"))
    single = blocks.filter("differ").select("owner", "stretch", "first", F.posexplode("hashes").alias("place", "hash"))
    again = single.groupBy("hash").agg(F.count("*").alias("_n")).filter("_n > 1").select("hash")
    place = F.col("first") + F.col("place")
    runs = equal.unionAll(single.join(again, "hash").select("owner", "stretch", place.alias("first"), place.alias("last")))
    return runs.groupBy("owner", "stretch").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def repeated_windows(docs: DataFrame, length: int = LENGTH, text_col: str = "text") -> DataFrame:
    """``(digest, runs)``: for each text with repeated windows, the runs of their starts."""
    keyed = docs.select(F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)).alias("digest"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PowerTable()
        for batch in batches:
            for a, b, content, offsets in text_blocks(batch.column(1), CUT_BYTES):
                found = stretches(content, offsets, length, table)
                owners = batch.column(0).slice(a, b - a).take(pa.array(found.pop("text")))
                yield pa.RecordBatch.from_arrays([owners, *(pa.array(c) for c in found.values())],
                                                 ["digest", *found])

    all_ = written(map_arrow(keyed, run, "digest binary, start long, windows long, lead long, owner long, stretch long"), "suffix_stretches")
    kinds = all_.groupBy("owner", "stretch").agg(F.count("*").alias("copies"), F.min(F.struct("digest", "start", "windows", "lead")).alias("at"))
    met = all_.groupBy("owner").agg((F.min("stretch") < F.max("stretch")).alias("mixed"), F.count("*").alias("_n")).filter("_n > 1")
    kinds = written(kinds.join(met.select("owner", "mixed"), "owner"), "suffix_kinds")

    compared = kinds.filter("mixed")
    size = F.col("at.windows") + length - 1
    large = written(compared.groupBy("owner").agg(F.sum(size).alias("size")).filter(F.col("size") > SHARD_BYTES).withColumn("large", F.lit(True)), "suffix_owners")
    compared = compared.join(large, "owner", "left").withColumn("large", F.col("large").isNotNull())
    wanted = compared.groupBy("at.digest").agg(F.collect_list(F.struct("owner", "stretch", "large", "at.start", "at.windows", "at.lead")).alias("parts"))
    # One row for each text, however many copies it has.
    texts = keyed.groupBy("digest").agg(F.first("text").alias("text"))
    cut = written(texts.join(wanted, "digest").select(F.col("text").cast("binary").alias("bytes"), F.explode("parts").alias("p")).select(
        "p.owner", "p.stretch", "p.large", "p.windows", "p.lead",
        F.expr(f"substring(bytes, cast(p.start + 1 as int), cast(p.windows + {length - 1} as int))").alias("bytes")), "suffix_parts")
    small = cut.filter("not large")
    total = small.agg(F.sum(F.length("bytes"))).first()[0] or 0

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        content = np.frombuffer(b"".join(rows.bytes), np.uint8)
        begin = np.concatenate([[0], np.cumsum(rows.bytes.str.len())])[:-1]
        count = rows.windows.to_numpy()
        at = np.concatenate([[0], np.cumsum(count)])
        own = np.arange(at[-1]) + np.repeat(begin - at[:-1], count)
        factors, source = previous_factors(suffix_classes(content, length), own)
        again = factors >= length
        again[source[again]] = True
        return pd.DataFrame({"owner": rows.owner, "stretch": rows.stretch, "runs": [_runs(again[a:b]) for a, b in zip(at, at[1:])]})

    ship_by_value()
    pair = "array<struct<first:long,last:long>>"
    shard = F.pmod(F.xxhash64("owner"), F.lit(total // SHARD_BYTES + 1))
    partly = small.groupBy(shard.alias("shard")).applyInPandas(compare, f"owner long, stretch long, runs {pair}")
    whole = kinds.filter("copies > 1").select("owner", "stretch", F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("at.windows") - 1).alias("last"))).cast(pair).alias("runs"))
    partly = partly.filter(F.size("runs") > 0).unionAll(_repeated_in_large(cut.filter("large"), length))
    found = written(whole.unionAll(partly), "suffix_runs")
    return all_.select("digest", "start", "owner", "stretch").join(found, ["owner", "stretch"]).select("digest", "start", F.explode("runs").alias("r")).select(
        "digest", F.struct((F.col("start") + F.col("r.first")).alias("first"), (F.col("start") + F.col("r.last")).alias("last")).alias("r")).groupBy("digest").agg(
        F.collect_set("r").alias("runs"))


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each row of ``docs``; ``kept`` is the rest of its UTF-8 bytes.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    anywhere else, in the same text or another. A null text counts as empty.
    Rows are judged one by one, so repeated rows are copies of each other. Other
    columns are not read.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    joined = rows.join(written(repeated_windows(docs, length, text_col), "suffix_repeats"), "digest", "left").select("doc_id", F.col("text").cast("binary"), "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, out = batch.slice(at, 500), []
                for content, runs in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    kept, end, spans = [], 0, 0
                    for first, last in sorted((r["first"], r["last"]) for r in runs or []):
                        if first > end or not spans:
                            kept.append(content[end:first])
                            spans += 1
                        end = max(end, last + length)
                    left = b"".join(kept) + content[end:]
                    out.append((len(content), len(content) - len(left), spans, left))
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c) for c in zip(*out))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_arrow(joined, cut, f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats for 400 bytes or more, and a digest of the rest."""
    return remove_repeated_passages(read_text_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.octet_length("kept").cast("long").alias("n_kept"))
