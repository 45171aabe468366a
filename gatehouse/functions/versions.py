"""Firmware version comparison.

A version is split on dots and read as three parts, missing parts padded
with 0 and extra parts dropped. A part of digits is its number, an empty
part is 0, and any other text is not a number: every comparison with it is
false, so ``1.x.0`` never looks older than ``1.5.0`` but does look older than
``2.0.0`` because the first part already decides.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_part(version: Column, index: int) -> Column:
    """Part ``index`` (0-based), NULL when it is not a number.

    A number is its count of digits without leading zeros, then those digits:
    they compare as numbers do, whatever their length.
    """
    part = F.coalesce(F.get(F.split(version, r"\."), index), F.lit("0"))
    digits = F.regexp_replace(part, "^0+", "")
    return F.when(part.rlike(r"^[0-9]*\z"), F.struct(F.length(digits).alias("size"), digits.alias("digits")))


def is_newer(target: Column, current: Column) -> Column:
    """True when ``target`` is strictly newer than ``current``."""
    t = [version_part(target, i) for i in range(3)]
    c = [version_part(current, i) for i in range(3)]
    cond = (
        F.coalesce(t[0] > c[0], F.lit(False))
        | (F.coalesce(t[0] == c[0], F.lit(False)) & F.coalesce(t[1] > c[1], F.lit(False)))
        | (
            F.coalesce(t[0] == c[0], F.lit(False))
            & F.coalesce(t[1] == c[1], F.lit(False))
            & F.coalesce(t[2] > c[2], F.lit(False))
        )
    )
    return cond
