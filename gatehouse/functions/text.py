"""Text matching used by every search box.

A search term is matched as ``column ILIKE '%term%'``: case-insensitive
containment in which ``%`` and ``_`` typed by the user keep their wildcard
meaning. All of it stays inside Catalyst (``Like`` over ``lower``), so it is
code-generated and needs no Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_term(term: str | None, trim: bool = True) -> str | None:
    """A search parameter as applied: ``None`` when it should be skipped."""
    if term is None:
        return None
    value = term.strip() if trim else term
    return value or None


def contains_pattern(term: str) -> str:
    # A backslash is the LIKE escape character in Spark; double it so a typed
    # backslash is matched literally instead of failing the query.
    return "%" + term.replace("\\", "\\\\") + "%"


def contains_ci(col: Column | str, term: str) -> Column:
    """Case-insensitive containment with user wildcards kept."""
    c = F.col(col) if isinstance(col, str) else col
    return c.ilike(contains_pattern(term))


def search_any(columns: list[str], term: str | None, trim: bool = True) -> Column | None:
    """OR of :func:`contains_ci` over columns, or ``None`` for an empty term."""
    value = clean_term(term, trim)
    if value is None:
        return None
    return reduce(lambda a, b: a | b, [F.coalesce(contains_ci(c, value), F.lit(False)) for c in columns])


def all_of(conditions: list[Column | None]) -> Column | None:
    present = [c for c in conditions if c is not None]
    if not present:
        return None
    return reduce(lambda a, b: a & b, present)


def where(df, conditions: list[Column | None]):
    cond = all_of(conditions)
    return df if cond is None else df.filter(cond)


def equals_if_given(col: str, value) -> Column | None:
    """Exact match for an optional filter; an empty value is skipped."""
    if value is None or value == "":
        return None
    return F.col(col) == F.lit(value)


def too_long(col: str, limit: int) -> Column:
    """Longer than ``limit`` Unicode code points (NULL is not too long)."""
    return F.coalesce(F.char_length(F.col(col)) > limit, F.lit(False))


def non_empty(col: Column) -> Column:
    return col.isNotNull() & (col != "")
