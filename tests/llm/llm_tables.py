"""The text tables as DuckDB views."""

from __future__ import annotations

import os

import duckdb


def duck_documents(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("documents", "pages", "embeddings", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}.parquet')")
    return con
