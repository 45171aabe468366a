"""Arrival-order changes with uniqueness rules, decided exactly and in parallel.

Some edits depend on earlier edits to *other* rows: a holiday may move to a
date another holiday has just left, a device may take a serial another has
just given up. Such requests cannot be decided by a per-key window. They can
only interact through a row they edit or a unique value that two edited rows
have or ask for, so the requests are split into independent parts: the
connected components of the edited rows. Most rows share no value with another
one and need no search. Each part is replayed in ``request_id`` order by a small
pandas fold. Values held by rows that no request touches never change, so they
are looked up with a join before the fold instead of being shipped to it.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.plans.components import contract
from gatehouse.plans.joins import kept
from gatehouse.session import checkpoint_root

BATCH_ROWS = 2000


def connected_components(edges: DataFrame, jumps: int = 1) -> DataFrame:
    """``(node, component)`` for every node of an undirected edge list ``(a, b)``.

    Each round every node takes the smallest label among itself and its
    neighbours, then follows its label's label (labels are node names), which
    cuts the rounds a long chain needs. Each extra jump doubles the round's
    plan, so one is the default. Each round is checkpointed
    to the shared folder, which keeps the plan from growing round over round,
    and carries the previous label so that "did anything change" is a scan of
    that checkpoint. It stops when a round changes nothing.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))).dropDuplicates().checkpoint(eager=True)
    labels = links.select(F.col("src").alias("node")).distinct().withColumn("component", F.col("node"))
    while True:
        offered = links.join(labels.select(F.col("node").alias("dst"), F.col("component").alias("_l")), "dst").groupBy(
            "src").agg(F.min("_l").alias("_l"))
        step = labels.join(offered.withColumnRenamed("src", "node"), "node", "left").select(
            "node", F.col("component").alias("_before"), F.least("component", F.coalesce("_l", "component")).alias("component"))
        for _ in range(jumps):
            hop = step.select(F.col("node").alias("component"), F.col("component").alias("_next"))
            step = step.join(hop, "component", "left").select(
                "node", "_before", F.least("component", F.coalesce("_next", "component")).alias("component"))
        nxt = step.checkpoint(eager=True)
        labels = nxt.select("node", "component")
        if nxt.filter(F.col("_before") != F.col("component")).limit(1).count() == 0:
            return labels


def row_links(requests: DataFrame, values: list[Column]) -> DataFrame:
    """Links ``(a, b)`` between the ids of edited rows that have or ask for the same value.

    All rows with a value are linked to the first of them, so a value that many rows want costs one link for each.
    """
    touched = kept(requests.filter("found").select(
        F.col("id").cast("string").alias("row"), F.explode(F.array_compact(F.array(*values))).alias("value")).distinct(), "touched_values")
    shared = touched.groupBy("value").agg(F.min("row").alias("first"), F.max("row").alias("last")).filter("first <> last")
    return touched.join(shared, "value").filter("row <> first").select(F.col("row").alias("a"), F.col("first").alias("b"))


def replay_components(requests: DataFrame, values: list[Column], fold: Callable[[pd.DataFrame], pd.DataFrame],
                      schema: T.StructType | str) -> DataFrame:
    """Run ``fold`` over every set of interacting requests, ordered by ``request_id``, several whole sets at a time.

    ``requests`` needs ``request_id``, the ``id`` of the row to edit and whether
    it was ``found``; ``values`` are the unique values (see :func:`node`) that its
    row has at first and that the request asks for, NULL where there is none.
    """
    # Stored once, as the links and the fold both read it.
    requests = kept(requests, "edits")
    comps = contract(row_links(requests, values)).withColumnRenamed("node", "_row")
    tagged = requests.withColumn("_row", F.col("id").cast("string")).join(comps, "_row", "left").withColumn(
        "component", F.coalesce("component", "_row", F.col("request_id").cast("string"))).drop("_row")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fold(pdf.sort_values("request_id", kind="stable").reset_index(drop=True))

    ship_by_value()
    # Stored so that the outcome rows and the table built from them reuse one replay.
    return kept(tagged.groupBy(batch_of(requests, "component")).applyInPandas(run, schema), "edit_outcomes")


def batch_of(stored: DataFrame, *keys: str) -> Column:
    """A number that puts all rows with equal ``keys`` in one batch of about :data:`BATCH_ROWS` of the rows of ``stored``.

    A call of a pandas function costs some ten milliseconds, so one for each of many small groups would take minutes.
    """
    return F.pmod(F.xxhash64(*keys), F.lit(stored.count() // BATCH_ROWS + 1)).alias("batch")


def ship_by_value() -> None:
    """Serialise this package's functions by value into Python tasks.

    Executors then need only PySpark, pandas and pyarrow, not an installed
    copy of this package (shipping it with ``--py-files`` works as well).
    """
    import gatehouse
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(gatehouse)


def node(prefix: str, col: Column | str, asked: Column | str | None = None) -> Column:
    """The unique value ``prefix:value``, NULL when the value is NULL or ``asked`` does not hold."""
    value = F.concat(F.lit(f"{prefix}:"), (F.col(col) if isinstance(col, str) else col).cast("string"))
    if asked is None:
        return value
    return F.when(F.expr(asked) if isinstance(asked, str) else asked, value)


def value_or_none(v):
    """A pandas cell as a plain Python value (NaN/NaT become ``None``)."""
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        return v
    return v
