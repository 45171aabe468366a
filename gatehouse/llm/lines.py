"""Remove runs of lines that repeat across documents.

A window of two neighbouring lines rolls over every document, and the hashes of all
windows are counted. Runs of windows that are met again are cut into chunks where
their content says so: where copies begin to differ, that is, where a window does not
always have the same neighbour, and at windows whose hash is a multiple of
``CHUNK_WINDOWS``, which keeps chunks short. All copies of a run are thus cut at the
same lines, whatever stands around them and however far each reaches. Chunks are
compared by their text and removed everywhere but at their first occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.llm.common import read_text_table, written

# Windows in a chunk on average, where a run is longer.
CHUNK_WINDOWS = 32

def _split(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(text_col, F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text).alias("row_key"), F.split(text, "\n").alias("lines"))


def line_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, row_key, first, last, window)``: every two neighbouring lines that are not both blank, with their text.

    Two lines with three or more blank ones between them are a window too, so
    that a run which holds such a gap goes as a whole.
    """
    rows = _split(docs, id_col, text_col).filter(F.size("lines") > 1)
    rows = rows.withColumn("full", F.filter(F.transform("lines", lambda x, i: F.when(F.trim(F.translate(x, "\r\t", "  ")) != "", i + 1)), lambda i: i.isNotNull()))
    span = lambda first, last: F.struct(first.alias("first"), last.alias("last"))
    # Each line with text opens the window behind it, and the one before it if the line there is blank.
    spans = F.flatten(F.transform("full", lambda i, k: F.filter(F.array(
        F.when((i > 1) & (F.coalesce(F.get("full", k - 1), F.lit(0)) < i - 1), span(i - 1, i)),
        F.when(i < F.size("lines"), span(i, i + 1)),
        F.when(F.get("full", k + 1) > i + 3, span(i, F.get("full", k + 1)))), lambda s: s.isNotNull())))
    windows = F.transform("spans", lambda s: F.struct(
        s["first"].alias("first"), s["last"].alias("last"), F.array_join(F.slice("lines", s["first"], s["last"] - s["first"] + 1), "\n").alias("window")))
    return rows.withColumn("spans", spans).select("doc_id", "row_key", F.explode(windows).alias("w")).select("doc_id", "row_key", "w.*")


def repeated_chunks(windows: DataFrame) -> DataFrame:
    """``(doc_id, row_key, first, last)``: the chunks of all runs of ``windows`` that are met again."""
    hashed = windows.select("doc_id", "row_key", "first", "last", F.xxhash64("window").alias("hash"))
    again = hashed.groupBy("hash").agg(F.count("*").alias("_n")).filter("_n > 1").select("hash")
    # Rows that repeat a document count once.
    document = Window.partitionBy("doc_id", "row_key").orderBy("first", "last")
    found = hashed.join(again, "hash").dropDuplicates(["doc_id", "row_key", "first", "last"])
    beside = lambda step: F.coalesce(F.when(
        F.lead("first", step).over(document) <= F.col("last") if step > 0 else F.lead("last", step).over(document) >= F.col("first"),
        F.xxhash64(F.lead("hash", step).over(document), F.lead("first", step).over(document) - F.col("first"), F.lead("last", step).over(document) - F.col("last"))), F.lit(0))
    found = written(found.withColumn("before", beside(-1)).withColumn("behind", beside(1)), "line_windows")
    same = lambda c: (F.min(c) == F.max(c)) & (F.min(c) != 0)
    kinds = found.groupBy("hash").agg(same("before").alias("one_before"), same("behind").alias("one_behind"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    goes_on = F.col("one_before") & F.lag("one_behind", 1, False).over(document) & (F.pmod("hash", F.lit(CHUNK_WINDOWS)) != 0)
    return found.drop("before", "behind").join(kinds, "hash").withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn(
        "_chunk", F.sum("_new").over(document)).groupBy("doc_id", "row_key", "_chunk").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_chunk")


def _with_spans(rows: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """``rows`` with the sorted ``(first, last)`` pairs that ``spans`` has for their document."""
    spans = spans.groupBy(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key")).agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"))
    return rows.join(spans, (F.col("row_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), how).drop("_id", "_key")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_lines, n_removed, text)`` for each row of ``docs``, with the text that is left.

    Every line goes that lies in a run of two or more lines which an earlier
    place has. The first occurrence is the one with the smallest ``doc_id`` (null
    before all others), then the smallest line. Rows equal in id and text are one
    document. Blank lines alone are no run. A null text counts as empty.
    """
    rows = _split(docs, id_col, text_col)
    text = F.array_join(F.slice("lines", F.col("s.first"), F.col("s.last") - F.col("s.first") + 1), "\n")
    chunks = _with_spans(rows, repeated_chunks(line_windows(docs, id_col, text_col)), "inner")
    chunks = written(chunks.select("doc_id", "row_key", "lines", F.explode("spans").alias("s")).select("doc_id", "row_key", "s.*", text.alias("chunk")), "line_chunks")
    place = F.struct("doc_id", "row_key", "first")
    origins = chunks.groupBy("chunk").agg(F.min(place).alias("origin"), F.max(place).alias("_last")).filter("origin < _last").drop("_last")
    removed = chunks.join(origins, "chunk").filter(place != F.col("origin"))
    # What is left are the lines between one removed window and the next.
    behind = lambda k: F.coalesce(F.get("spans", k - 1)["last"], F.lit(0))
    end = F.struct((F.size("lines") + 1).alias("first"), (F.size("lines") + 1).alias("last"))
    between = F.flatten(F.transform(F.concat("spans", F.array(end)), lambda s, k: F.slice("lines", behind(k) + 1, F.greatest(s["first"] - behind(k) - 1, F.lit(0)))))
    return _with_spans(rows, removed, "left").withColumn("left", F.when(F.col("spans").isNull(), F.col("lines")).otherwise(between)).select(
        "doc_id", F.size("lines").alias("n_lines"), (F.size("lines") - F.size("left")).alias("n_removed"), F.array_join("left", "\n").alias("text"))


def remove_repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document has."""
    return remove_repeated_lines(read_text_table(spark, tables_dir, "documents"))
