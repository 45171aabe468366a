"""Sorting, ranking and paging plans shared by every listing.

Three shapes, chosen by what bounds the result:

* :func:`ranked_page` - one page of a global order. The rows before the page
  end are a known bound (``page * limit``), so Spark plans a
  ``TakeOrderedAndProject``: each task keeps only its own top rows and one
  small merge ranks them. The true total comes from a separate aggregate,
  attached as a scalar subquery, never from an unpartitioned window.
* :func:`rank_all` - a position for every row of an unbounded result. Rows
  are range-partitioned on the sort key, sorted within partitions and
  checkpointed; the per-partition counts (one row per partition) give each
  partition's start. No step moves more than one partition's rows through
  one task.
* :func:`ranked_page_per_key` - a page per key (per device, per person). The
  ``row_number`` filter lets Spark push a partial per-key limit below the
  shuffle, so even a hot key ships at most ``page * limit`` rows per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.session import checkpoint_root

# Beyond this many rows before a page's end, a page is cut from a full
# distributed ranking instead of a single top-k merge.
TOP_K_BOUND = 100_000


def sort_key(col: str | Column, ascending: bool) -> Column:
    """Ascending puts NULLs last and descending first, as the service did."""
    c = F.col(col) if isinstance(col, str) else col
    return c.asc_nulls_last() if ascending else c.desc_nulls_first()


def order_by(sort_by: str | None, order: str | None, allowed: list[str], default: str,
             default_order: str = "desc", tie: str = "id") -> list[Column]:
    """Order for a listing: an unknown column or direction falls back."""
    column = sort_by if sort_by in allowed else default
    direction = (order or "").lower()
    if direction not in ("asc", "desc"):
        direction = default_order
    keys = [sort_key(column, direction == "asc")]
    if column != tie:
        keys.append(F.col(tie).asc())
    return keys


@dataclass(frozen=True)
class Page:
    page: int
    limit: int

    @property
    def first(self) -> int:
        return (self.page - 1) * self.limit + 1

    @property
    def last(self) -> int:
        return self.page * self.limit


def clamp_page(page, limit, default_limit: int, max_limit: int | None = 100) -> Page:
    """Page below 1 is 1; limit defaults, and is clamped to 1..max_limit."""
    p = 1 if page is None or int(page) < 1 else int(page)
    lim = default_limit if limit is None else int(limit)
    lim = max(lim, 1)
    if max_limit is not None:
        lim = min(lim, max_limit)
    return Page(p, lim)


def total_of(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def rank_all(df: DataFrame, order: list[Column], key: str | None = None, partitions: int | None = None) -> DataFrame:
    """Every row with ``position``, its 1-based rank in ``order`` (per ``key``).

    Rows are range-partitioned on ``(key, order)``, so a hot key is split over
    several tasks rather than sorted in one. Each partition then holds sorted
    runs of keys; counting each run (one row per partition and key) gives the
    rank at which it starts. ``order`` must be a total order (end it with a
    unique column), which keeps the plan deterministic and therefore safe to
    recompute after a lost executor.
    """
    spark = df.sparkSession
    mask = (1 << 33) - 1
    full = ([F.col(key).asc_nulls_first()] if key else []) + order
    checkpoint_root(spark)
    # Range bounds are sampled with a seed that changes per evaluation, so the
    # sorted partitions are checkpointed once: both branches below, and any
    # recomputation after a lost executor, then see the same layout.
    # Without a fixed count, adaptive execution may merge small neighbouring
    # ranges, which keeps them in order; the checkpoint then fixes the layout.
    ranged = df.repartitionByRange(partitions, *full) if partitions else df.repartitionByRange(*full)
    sorted_parts = ranged.sortWithinPartitions(*full).checkpoint(eager=True)
    numbered = (
        sorted_parts
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(mask)))
    )
    group = ["_part"] + ([key] if key else [])
    runs = numbered.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    w = (Window.partitionBy(key) if key else Window).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_start", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    if key:
        runs = runs.withColumnRenamed(key, "_run_key")
        cond = (numbered["_part"] == runs["_part"]) & numbered[key].eqNullSafe(runs["_run_key"])
        # Runs number at most partitions + distinct keys.
        joined = numbered.join(runs, cond).drop(runs["_part"]).drop("_run_key")
    else:
        # One row per partition: bounded by the partition count.
        joined = numbered.join(F.broadcast(runs), "_part")
    return joined.withColumn("position", F.col("_start") + F.col("_local") - F.col("_first") + 1).drop(
        "_mid", "_part", "_local", "_first", "_start"
    )


def ranked_page(df: DataFrame, order: list[Column], page: Page | None) -> DataFrame:
    """Rows of one page with ``position`` and the true ``total``.

    Without a page every row is ranked and returned.
    """
    total = total_of(df)
    if page is None or page.last > TOP_K_BOUND:
        ranked = rank_all(df, order)
        if page is not None:
            ranked = ranked.filter(F.col("position").between(page.first, page.last))
        return ranked.withColumn("total", total)
    head = df.orderBy(*order).limit(page.last)
    # At most page.last rows remain, so one ordered window over them is bounded.
    ranked = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.filter(F.col("position") >= page.first).withColumn("total", total)


def ranked_page_per_key(df: DataFrame, key: str, order: list[Column], page: Page) -> DataFrame:
    """One page per value of ``key``, with per-key ``position`` and ``total``.

    Deep pages (beyond :data:`TOP_K_BOUND` rows) are cut from a distributed
    per-key ranking instead, so no key's rows are sorted in one task.
    """
    totals = df.groupBy(key).agg(F.count(F.lit(1)).alias("total"))
    if page.last > TOP_K_BOUND:
        ranked = rank_all(df, order, key=key)
    else:
        w = Window.partitionBy(key).orderBy(*order)
        ranked = df.withColumn("position", F.row_number().over(w).cast("bigint"))
    rows = ranked.filter((F.col("position") <= page.last) & (F.col("position") >= page.first))
    return rows.join(totals, key, "left")
