"""Deterministic identifiers for rows a job creates.

A random ``uuid()`` would change each time a stage is recomputed after a lost
executor, so a re-run task could hand out a different id than the first
attempt. Instead an id is the MD5 of a namespace and the request key, laid
out as a version-4 UUID (version digit 4, variant digit 8), which keeps it
valid for the UUID checks applied to ids elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from(namespace: str, *keys: Column | str) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.md5(F.concat_ws(":", F.lit(namespace), *[c.cast("string") for c in cols]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(F.lit("8"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def is_uuid(col: Column) -> Column:
    return F.coalesce(col.rlike(UUID_PATTERN), F.lit(False))
