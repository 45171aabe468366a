"""Exact duplicates through a sharded cuckoo-filter index of live digests.

The index is a set of shards, each small enough for one task. A shard has a
cuckoo filter over the digests that are live in it and the bucketed keys
themselves: SHA-256 digest, byte length, the document that stays and the number
of copies. A digest that the filter has not seen is new without a look at any
key. A hit is verified against the keys in the two buckets that the filter names.
A filter that overflows is rebuilt at twice its size from the stored keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.common import map_arrow, read_text_table, written
from gatehouse.plans.sequence import ship_by_value

SLOTS = 4
MAX_MOVES = 200
# Documents by shard; a shard's filter and keys are held by one task.
SHARD_ROWS = 50_000


class CuckooIndex:
    """Live keys of one shard, found through a cuckoo filter.

    A key is a digest of at least 16 bytes. Each has two buckets, and its
    fingerprint and stored entry lie in one of them.
    """

    def __init__(self, buckets: int = 1024):
        self.mask = buckets - 1
        self.filter: list[list[int]] = [[] for _ in range(buckets)]
        self.entries: list[list[list]] = [[] for _ in range(buckets)]  # beside the fingerprints

    def _places(self, key: bytes) -> tuple[int, int, int]:
        print_ = int.from_bytes(key[-4:], "little")
        first = int.from_bytes(key[-12:-4], "little") & self.mask
        return print_, first, first ^ self._step(print_)

    def _step(self, print_: int) -> int:
        return (print_ * 0x5BD1E995 >> 7) & self.mask

    def find(self, key: bytes) -> list | None:
        """The stored entry ``[key, value]``, or None. Keys are read only where the filter hits."""
        print_, first, second = self._places(key)
        for bucket in (first, second):
            if print_ in self.filter[bucket]:
                for entry in self.entries[bucket]:
                    if entry[0] == key:
                        return entry
        return None

    def insert(self, key: bytes, value) -> None:
        self._put([key, value])

    def _put(self, entry: list) -> None:
        print_, bucket, second = self._places(entry[0])
        if len(self.filter[bucket]) >= SLOTS > len(self.filter[second]):
            bucket = second
        for move in range(MAX_MOVES):
            if len(self.filter[bucket]) < SLOTS:
                self.filter[bucket].append(print_)
                self.entries[bucket].append(entry)
                return
            out = move % SLOTS
            print_, self.filter[bucket][out] = self.filter[bucket][out], print_
            entry, self.entries[bucket][out] = self.entries[bucket][out], entry
            bucket ^= self._step(print_)
        self._resize(entry)

    def _resize(self, homeless: list) -> None:
        stored = [*self.stored(), homeless]
        self.__init__(2 * (self.mask + 1))
        for entry in stored:
            self._put(entry)

    def delete(self, key: bytes) -> bool:
        """Forget a live key; only stored keys are removed, so no other key loses its fingerprint."""
        for bucket in self._places(key)[1:]:
            for i, entry in enumerate(self.entries[bucket]):
                if entry[0] == key:
                    del self.entries[bucket][i], self.filter[bucket][i]
                    return True
        return False

    def stored(self) -> Iterator[list]:
        for bucket in self.entries:
            yield from bucket


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, digest)`` of every row; a null text counts as empty."""
    return docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)).alias("digest"))


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies within a batch become one row, so that a text with very many copies stays small on its way to a shard."""
    for batch in batches:
        found = pa.Table.from_batches([batch]).group_by(["shard", "digest"], use_threads=False).aggregate(
            [("doc_id", "max"), ("copies", "sum")])
        found = found.select(["shard", "digest", "doc_id_max", "copies_sum"]).rename_columns(["shard", "digest", "doc_id", "copies"])
        yield from found.combine_chunks().to_batches()


def _fold_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Insert a shard's rows one by one; of equal digests the largest doc_id replaces the live one."""
    index = CuckooIndex()
    for digest, doc_id, copies in zip(rows.digest, rows.doc_id.astype("Int64"), rows.copies):
        doc_id = None if doc_id is pd.NA else doc_id
        live = index.find(digest)
        if live is None:
            index.insert(digest, (doc_id, copies))
            continue
        kept, before = live[1]
        live[1] = (max((x for x in (kept, doc_id) if x is not None), default=None), before + copies)
    stored = list(index.stored())
    return pd.DataFrame({"digest": [k for k, _ in stored], "keep_id": pd.array([v[0] for _, v in stored], "Int64"),
                         "group_size": [v[1] for _, v in stored]})


def live_digests(keys: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The index's content for ``keys``: one row for each distinct digest, with the document that stays."""
    shards = keys.count() // shard_rows + 1
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards))
    rows = map_arrow(keys.select(shard.alias("shard"), "digest", F.col("doc_id").cast("long").alias("doc_id"), F.lit(1).cast("long").alias("copies")),
                     _combine, "shard long, digest binary, doc_id long, copies long")
    ship_by_value()
    return rows.groupBy("shard").applyInPandas(_fold_shard, "digest binary, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: the document that stays of its equal texts, their number, and whether it is this one.

    Texts are equal when their bytes are. A null text equals an empty one. Of
    equal texts the largest ``doc_id`` stays; rows that repeat that id stay
    together. A row without an id never wins over one with an id; where no copy
    has an id, ``keep_id`` is null and all of them are kept. Other columns are
    not read.
    """
    keys = written(digests(docs, id_col, text_col), "exact_digests")
    live = written(live_digests(keys), "exact_live")
    return keys.join(live, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    return exact_duplicates(read_text_table(spark, tables_dir, "documents"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
