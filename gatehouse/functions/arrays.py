"""Ordering of nested result arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_structs(arr: Column, fields: list[str]) -> Column:
    """Sort an array of structs ascending by ``fields``, NULL values last."""

    def compare(a: Column, b: Column) -> Column:
        chain = None
        for f in fields:
            steps = [
                (a[f].isNull() & b[f].isNotNull(), 1),
                (a[f].isNotNull() & b[f].isNull(), -1),
                (a[f] < b[f], -1),
                (a[f] > b[f], 1),
            ]
            for cond, value in steps:
                chain = F.when(cond, value) if chain is None else chain.when(cond, value)
        return chain.otherwise(0)

    return F.array_sort(arr, compare)
