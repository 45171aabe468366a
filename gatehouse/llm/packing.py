"""Pack tokenised documents into fixed windows by the sum-of-squares rule.

Each document's tail goes to the open window, or to a new one, that leaves the
smallest sum of squared counts of equally filled windows. Keeping those counts
even keeps a fitting window at hand for whatever length comes next, so hardly
any window stays partly filled, without sorting or looking ahead.

The rule works on a stream, so every task packs its own partition in one pass
and nothing is shuffled. What is still open at a partition's end is cut into
full windows, and the last of it into windows of power-of-two lengths, which
need no padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.common import kept_by_worker, map_arrow, read_text_table

END_ID = 0
WINDOW = 1024
# White space of this many characters in a row goes to ``tokenizers``; ``tiktoken`` overflows its stack at about a million.
LONG_SPACE = 100_000
# How the vocabulary's pre-tokenizer splits text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_SCHEMA = "doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TokenIds:
    """Token ids of a text as little-endian 32-bit integers.

    The vocabulary runs in ``tiktoken``, which gives the same ids in about an
    eighth of the time; ``tokenizers`` takes the texts that hold a special
    string or very much white space in a row.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        described = json.loads(tokenizer_json)
        self.special = [t["content"] for t in described["added_tokens"]]
        self.full = Tokenizer.from_str(tokenizer_json)
        byte_of = _bytes_by_symbol()
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in described["model"]["vocab"].items()
                 if token not in self.special}
        self.fast = tiktoken.Encoding("ids", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def of_text(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(s in text for s in self.special) or _has_long_space(text):
            ids = self.full.encode(text, add_special_tokens=False).ids
        else:
            ids = self.fast.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


def ids_in_tasks(spark: SparkSession, tokenizer_file: str) -> Callable[[], TokenIds]:
    """Gives a task its worker's :class:`TokenIds`; the file (a few MB) is read once and broadcast."""
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    return lambda: kept_by_worker(f"token ids {tokenizer_file}", lambda: TokenIds(vocabulary.value))


def _has_long_space(text: str) -> bool:
    return len(text) >= LONG_SPACE and any(m.end() - m.start() >= LONG_SPACE for m in re.finditer(r"\s+", text))


def _bytes_by_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Packer:
    """Windows being filled by one task; pieces come out when their window is full.

    A piece is ``(doc_id, start, ids, doc_tokens)`` with ids as bytes.
    """

    def __init__(self, window: int, first_sequence: int):
        self.window = window
        self.next_sequence = first_sequence
        self.levels = np.zeros(window + 1, np.int64)  # open windows by fill
        self.open: list[list[list[tuple]]] = [[] for _ in range(window)]

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            length = len(ids) // 4
            yield doc_id, start, length, ids, doc_tokens, self.next_sequence, offset
            offset += length
        self.next_sequence += 1

    def best_level(self, length: int) -> int:
        """The fill (0: a new window) that minimises the sum of squared counts after placing."""
        counts = self.levels[:self.window - length + 1]
        change = np.where(counts > 0, 1 - 2 * counts, np.iinfo(np.int64).max // 2)
        change[0] = 0
        after = 2 * self.levels[length:self.window + 1] + 1
        after[-1] = 0  # a full window is not counted
        # Of equal choices the fullest window wins.
        total = (change + after)[::-1]
        return len(total) - 1 - int(total.argmin())

    def add(self, doc_id, ids: bytes) -> Iterator[tuple]:
        tokens, step = len(ids) // 4, self.window * 4
        full = len(ids) // step * step
        for at in range(0, full, step):
            yield from self._close([(doc_id, at // 4, ids[at:at + step], tokens)])
        length = (len(ids) - full) // 4
        if not length:
            return
        level = self.best_level(length)
        pieces = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        pieces.append((doc_id, full // 4, ids[full:], tokens))
        if level + length == self.window:
            yield from self._close(pieces)
        else:
            self.open[level + length].append(pieces)
            self.levels[level + length] += 1

    def finish(self) -> Iterator[tuple]:
        """Cut what is still open into full windows, then windows of power-of-two lengths."""
        left = int((self.levels * np.arange(self.window + 1)).sum())
        room, pieces = 0, []
        for doc_id, start, ids, tokens in (p for level in reversed(self.open) for w in level for p in w):
            while ids:
                room = room or min(self.window, 1 << (left.bit_length() - 1))
                part = ids[:room * 4]
                pieces.append((doc_id, start, part, tokens))
                taken = len(part) // 4
                ids, start, room, left = ids[room * 4:], start + taken, room - taken, left - taken
                if not room:
                    yield from self._close(pieces)
                    pieces = []


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of tokenised documents and their place in sequences of at most ``window`` tokens.

    Each document is its ids and ``end_id``; a null or empty text is ``end_id``
    alone. Every id lies in exactly one piece. ``ids`` holds the piece's ids as
    little-endian 32-bit integers. Rows are packed one by one, so repeated rows
    and null ids are packed as they are; an empty table gives no pieces. Other
    columns of ``docs`` are not read.

    ``window`` must be a power of two.
    """
    ids_here = ids_in_tasks(docs.sparkSession, tokenizer_file)
    end = int(end_id).to_bytes(4, "little")
    schema = PIECE_SCHEMA.format(id_type=docs.schema[id_col].dataType.simpleString())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ids_here()
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        types = None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                              ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for at in range(0, batch.num_rows, 200):
                part, rows = batch.slice(at, 200), []
                for doc_id, ids in zip(part.column(0).to_pylist(), map(tokens.of_text, part.column(1).to_pylist())):
                    rows += packer.add(doc_id, ids + end)
                if rows:
                    yield batch_of(rows)
        if rows := list(packer.finish()):
            yield batch_of(rows)

    return map_arrow(docs.select(id_col, text_col), pack, schema)


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into windows of 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_text_table(spark, tables_dir, "documents"), default_tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
