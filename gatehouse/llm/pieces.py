"""SentencePiece ids of texts, and texts of ids, for merge-type (BPE) models.

A text's pieces are found from left to right, by trying the longest piece at
each place and taking shorter ones, or going back, where a piece cannot follow
the one before it. Two pieces can stand side by side when merging their joined
characters gives the same two pieces again; a text all of whose neighbours can
do so is cut exactly as merging it whole would cut it. An Aho-Corasick pass
over the reversed text gives the longest piece at every place, and a bit for
each place from which no way leads on keeps the search linear.

No piece goes over the start of white space (written as U+2581), nor, in most
vocabularies, from letters to other characters. Texts are cut there first, and
each Python worker keeps the ids of the parts it has met.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.common import kept_by_worker, map_arrow, read_text_table

SPACE = "▁"
# Ids of words and checks of neighbours that one Python worker remembers.
REMEMBERED = 500_000
# Texts are handed on in batches of about this many characters.
BATCH_CHARS = 1 << 20


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class _Remembered(dict):
    """Results by key, forgotten all at once when there are too many."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.make(key)
        return value


class MergePieces:
    """Cuts texts into the pieces of a merge-type vocabulary with byte fallback.

    ``scores`` gives each piece's merge score; the highest merges first, and of
    equal ones the leftmost. A character that is no piece is cut out alone.
    """

    def __init__(self, scores: dict[str, float]):
        import ahocorasick

        self.scores = scores
        self.longest = ahocorasick.Automaton()
        for piece in scores:
            self.longest.add_word(piece[::-1], piece)
        self.longest.make_automaton()
        self.shorter = {piece: self._shorter(piece) for piece in scores}
        self.fits = _Remembered(lambda pair: self._merged("".join(pair)) == [p for p in pair if p])

    def _merged(self, text: str) -> list[str]:
        """The pieces that merging leaves of a short text."""
        parts = list(text)
        while True:
            best = None
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best[0]):
                    best = score, i
            if best is None:
                return parts
            i = best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _shorter(self, piece: str) -> str | None:
        """The longest proper prefix of ``piece`` that is a piece or one character."""
        for end in range(len(piece) - 1, 0, -1):
            if end == 1 or piece[:end] in self.scores:
                return piece[:end]
        return None

    def cut(self, text: str) -> list[str]:
        last = len(text) - 1
        # Matches that end at the same place come longest first, so the last one to be set is the longest.
        found = dict([*self.longest.iter(text[::-1])][::-1])
        failed = None
        fits, shorter = self.fits, self.shorter
        pieces: list[str] = []
        before, at = "", 0
        piece = found.get(last, text[:1])
        while at <= last:
            while piece:
                end = at + len(piece)
                if fits[before, piece] and not (failed and failed[end >> 3] & 1 << (end & 7)):
                    break
                piece = shorter.get(piece)
            if piece:
                pieces.append(piece)
                before, at = piece, end
                piece = found.get(last - at) or text[at:at + 1]
            else:
                failed = failed or bytearray(len(text) // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(before)
                piece = shorter.get(pieces.pop())
                before = pieces[-1] if pieces else ""
        return pieces


class PieceIds:
    """Ids of whole texts as 32-bit integers, equal to the library's own."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(self.model.get_piece_size())
        self.byte_ids = {int(self.model.id_to_piece(i)[3:5], 16): i for i in numbers if self.model.is_byte(i)}
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no byte pieces for characters outside its vocabulary")
        self.ids = {self.model.id_to_piece(i): i for i in numbers
                    if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the model has pieces that go over white space")
        self.cutter = MergePieces({piece: self.model.get_score(i) for piece, i in self.ids.items()})
        self.words = re.compile(self._parts())
        self.of_word = _Remembered(self._of_word)

    def _parts(self) -> str:
        """A pattern for parts of a text that no piece goes beyond.

        Parts start before white space, and where letters and the characters
        that share pieces with them meet any other character.
        """
        bare = [piece.lstrip(SPACE) for piece in self.ids]
        letters = {c for piece in bare if len(piece) > 1 and any(map(str.isalpha, piece)) for c in piece}
        if any(letters.intersection(piece) and not letters.issuperset(piece) for piece in bare):
            return f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"
        inside = "".join(map(re.escape, sorted(letters)))
        return f"{SPACE}*(?:[{inside}]+|[^{inside}{SPACE}]+)|{SPACE}+"

    def _of_word(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.cutter.cut(word):
            number = self.ids.get(piece)
            if number is not None:
                ids.append(number)
            else:
                ids.extend(self.byte_ids[b] for b in piece.encode())
        return array("i", ids).tobytes()

    def of_text(self, text: str | None) -> bytes:
        words = self.words.findall(self.model.normalize(text)) if text else []
        # A very long word is met once; only short ones are worth remembering.
        return b"".join([self.of_word[w] if len(w) <= 64 else self._of_word(w) for w in words])


def _pieces_of_worker(name: str, model) -> PieceIds:
    return kept_by_worker(f"piece ids {name}", lambda: PieceIds(model.value))


def _slices(batch: pa.RecordBatch, sizes: list[int], bound: int) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows whose sizes add up to about ``bound``."""
    first = total = 0
    for at, size in enumerate(sizes):
        if total and total + size > bound:
            yield batch.slice(first, at - first)
            first, total = at, 0
        total += size
    if first < len(sizes):
        yield batch.slice(first)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)``: the piece ids of each whole text, without begin or end ids.

    The ids are those that ``sentencepiece`` gives for the model, which must be
    of the merge type and have byte pieces. A null or empty text has no ids.
    Rows are encoded one by one, so repeated rows and null ids stay as they
    are; an empty table gives none. Other columns are not read.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())  # one model file, under a MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces_of_worker(model_file, model)
        for batch in batches:
            lengths = [n or 0 for n in pa.compute.utf8_length(batch.column(1)).to_pylist()]
            for part in _slices(batch, lengths, BATCH_CHARS):
                ids = [pieces.of_text(text.as_py()) for text in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)], ["doc_id", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_arrow(docs.select(id_col, text_col), encode, f"doc_id {id_type}, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``text``, what the model makes of ``ids``; no ids give an empty text."""
    with open(model_file, "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _pieces_of_worker(model_file, model).model
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("ids"))
            sizes = [n or 0 for n in pa.compute.list_value_length(column).to_pylist()]
            for part in _slices(batch, sizes, BATCH_CHARS):
                lists = part.column(part.schema.get_field_index("ids"))
                texts = [processor.decode(ids.values.to_pylist()) if ids.is_valid and len(ids.values) else "" for ids in lists]
                yield part.append_column("text", pa.array(texts, pa.string()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return map_arrow(encoded, decode, f"{fields}, text string")


def encode_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of its ids and of the decoded text."""
    docs = read_text_table(spark, tables_dir, "documents")
    restored = decode_ids(encode_texts(docs, default_model_file()), default_model_file())
    return restored.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"))
