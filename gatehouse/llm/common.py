"""Helpers shared by the training-data operators."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from gatehouse.plans.sequence import ship_by_value
from gatehouse.session import run_folder
from gatehouse.sources.tables import table_path

# Text is hashed in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 1 << 20


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage, survives lost executors, and gives later joins the
    table's true size.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with this package's functions shipped by value."""
    ship_by_value()
    return df.mapInArrow(function, schema)


def kept_by_worker(name: str, make: Callable[[], object]) -> object:
    """A value that a Python worker keeps from task to task.

    Functions are shipped by value, so a module's own globals last for one
    task only.
    """
    held = sys.__dict__.setdefault("_gatehouse_held", {})
    if name not in held:
        held[name] = make()
    return held[name]


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, bytes, offsets)`` for runs of whole texts; null counts as empty.

    A run holds about ``size`` bytes, or one text if that is longer.
    """
    texts = pc.fill_null(column, "").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64, n + 1, texts.offset * 8)
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last, content[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last
