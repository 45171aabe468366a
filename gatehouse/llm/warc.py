"""WARC archives as a Spark data source, and the job that archives web pages.

Archives are written by Spark's text writer (a record is UTF-8 text, two line
ends apart), so they can go to any store that Spark writes to. They are read by
a Python data source: whole files are dealt to partitions by size, a record's
headers are parsed first, filters on its type and headers are decided there, and
a payload that no column asks for is passed over without being decoded.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull
from pyspark.sql.types import StructType

from gatehouse.llm.common import read_text_table
from gatehouse.plans.sequence import ship_by_value
from gatehouse.session import run_folder

LINE = "\r\n"
PUSHDOWN_KEY = "spark.sql.python.filterPushdown.enabled"
# Files are gathered into partitions of about this size.
PARTITION_BYTES = 64 << 20
# Rows go to Spark in batches of about this many payload bytes.
BATCH_BYTES = 4 << 20
HEADER_COLUMNS = {
    "record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "warc_date": "warc-date",
    "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADER_COLUMNS) + ", payload_bytes long, payload binary"


def store_uri(path: str) -> str:
    """The path as Arrow knows it; ``s3a`` and ``s3n`` are Hadoop's names for ``s3``."""
    return re.sub("^s3[an]://", "s3://", path)


class FileGroup(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path = path
        self.columns = columns
        self.wanted: dict[str, set | None] = {}  # header: its allowed values, or None for any

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            header = HEADER_COLUMNS.get(".".join(f.attribute)) if isinstance(f, (EqualTo, In, IsNotNull)) else None
            if header is None:
                yield f  # Spark decides it
                continue
            values = None if isinstance(f, IsNotNull) else {f.value} if isinstance(f, EqualTo) else set(f.value)
            before = self.wanted.get(header)
            self.wanted[header] = values if before is None else before if values is None else before & values

    def partitions(self) -> list[FileGroup]:
        store, root = fs.FileSystem.from_uri(store_uri(self.path))
        info = store.get_file_info(root)
        found = [info] if info.is_file else store.get_file_info(fs.FileSelector(root, recursive=True))
        groups, room = [[]], PARTITION_BYTES
        for f in sorted((f for f in found if f.is_file and f.base_name[0] not in "._"), key=lambda f: f.path):
            if groups[-1] and f.size > room:
                groups.append([])
                room = PARTITION_BYTES
            groups[-1].append(f.path)
            room -= f.size
        return [FileGroup(g) for g in groups]

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(store_uri(self.path))
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(c, types.get(c, pa.string())) for c in self.columns])
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_stream(path, compression=None) as raw, \
                    (gzip.open(raw) if path.endswith(".gz") else raw) as stream:
                for record in self._records(stream):
                    rows.append(record)
                    size += 500 + len(record.get("payload") or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, stream) -> Iterator[dict]:
        lines = _Lines(stream)
        while (first := lines.line()) is not None:
            if not first:
                continue  # between records
            if not first.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {first[:40]!r}")
            headers = lines.headers()
            length = int(headers["content-length"])
            if not all(h in headers and (v is None or headers[h] in v) for h, v in self.wanted.items()):
                lines.skip(length)
                continue
            record = {c: headers.get(h) for c, h in HEADER_COLUMNS.items()}
            if headers.get("content-type", "").startswith("application/http"):
                start = lines.taken
                lines.line()
                http = lines.headers()
                length -= lines.taken - start
                record["payload_bytes"] = int(http.get("content-length", length))
            else:
                record["payload_bytes"] = length
            if "payload" in self.columns and record["record_type"] != "revisit":
                record["payload"] = lines.read(length)
            else:
                lines.skip(length)
            yield record


class _Lines:
    """Lines and blocks of a byte stream, with a count of the bytes taken."""

    def __init__(self, stream, chunk: int = 1 << 18):
        self.stream, self.chunk, self.held, self.at, self.taken = stream, chunk, b"", 0, 0

    def _more(self) -> bool:
        new = self.stream.read(self.chunk)
        self.held, self.at = self.held[self.at:] + new, 0
        return bool(new)

    def line(self) -> bytes | None:
        """The next line without its end; None at the end of the stream."""
        while (end := self.held.find(b"\n", self.at)) < 0:
            if not self._more():
                return None
        line = self.held[self.at:end]
        self.taken += end + 1 - self.at
        self.at = end + 1
        return line.rstrip(b"\r")

    def headers(self) -> dict[str, str]:
        found = {}
        while line := self.line():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.strip().lower()] = value.strip()
        return found

    def read(self, length: int) -> bytes:
        parts, left = [], length
        while left:
            part = self.held[self.at:self.at + left]
            parts.append(part)
            self.at += len(part)
            left -= len(part)
            if left and not self._more():
                raise EOFError("a WARC record ends before its length")
        self.taken += length
        return b"".join(parts)

    def skip(self, length: int) -> None:
        left = length
        while left:
            step = min(left, len(self.held) - self.at)
            self.at += step
            left -= step
            if left and not self._more():
                raise EOFError("a WARC record ends before its length")
        self.taken += length


class WarcSource(DataSource):
    """``spark.read.format("warc").schema(columns).load(folder)``; columns: any of :data:`SCHEMA`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)


def read_warc(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """Records of one archive or of all below a folder.

    ``payload`` is null for revisits, whose ``payload_bytes`` tells the length
    of the payload that they refer to.
    """
    ship_by_value()
    spark.dataSource.register(WarcSource)
    spark.conf.set(PUSHDOWN_KEY, "true")
    return spark.read.format("warc").schema(columns).load(path)


def base32_sha1(content: Column) -> Column:
    """A bare upper-case base32 SHA-1; ten hexadecimal digits make eight of base 32."""
    digits = F.sha1(content)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit(""))


def archive_pages(pages: DataFrame, path: str, revisit_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> None:
    """Write a WARC record for each page, with its html as payload (null: empty).

    Of equal payloads of at least ``revisit_bytes`` bytes, the one with the
    smallest page id is a response and the others revisit it. Rows that repeat
    that id are responses too, as is a page without an id if no equal page has
    one. A page without a url has no target in its record.
    """
    html = F.coalesce(html_col, F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"), F.col(url_col).alias("url"), html.alias("html"),
                        F.octet_length(html).cast("long").alias("size"), base32_sha1(html).alias("digest"))
    first = pages.select(F.col(id_col).alias("order"), base32_sha1(html).alias("digest")).groupBy("digest").agg(F.min("order").alias("first"))
    revisit = (F.col("size") >= revisit_bytes) & ~F.col("order").eqNullSafe(F.col("first"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("size").cast("string"), F.lit(LINE * 2))
    named = lambda c: F.concat(F.lit("<urn:page:"), c, F.lit(">"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", named(F.coalesce("id", F.lit("")))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Refers-To", F.when(revisit, named(F.col("first").cast("string")))),
        _header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit(f"Content-Type: application/http; msgtype=response{LINE}"),
        _header("Content-Length", F.octet_length(block).cast("string")), F.lit(LINE), block)
    rows.join(first, "digest").select(record).write.option("lineSep", LINE * 2).option("compression", "gzip").text(path)


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then report each record as it is read back.

    A response's length and digest are taken from the payload that was read.
    """
    pages, path = read_text_table(spark, tables_dir, "pages"), run_folder(spark, "warc")
    archive_pages(pages, path)
    page_of = lambda c: F.regexp_extract(c, "^<urn:page:(.*)>$", 1).try_cast(pages.schema["page_id"].dataType)
    return read_warc(spark, path).select(
        page_of("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(base32_sha1(F.col("payload")), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page_of("refers_to").alias("refers_to"))
