"""Streaming sources and the exactly-once write pattern shared by the streams.

Sources are Parquet file streams over a landing folder, read with the
declared table schema. Sinks are written from ``foreachBatch`` into one
folder per micro-batch id, overwritten on a retry, so a batch that is re-run
after a failure or restart replaces its own output instead of adding to it;
the checkpoint records which batches are committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gatehouse.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of ``table`` rows landing in ``folder``.

    ``file_glob`` selects this table when the folder holds others too (by
    default ``<table>*.parquet``), be it single files or folders of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob or table + '*.parquet'}")


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id}"


def run_until_drained(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "append") -> None:
    """Process everything available now, then stop; resumable from ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
