"""A hash tree over a dataset, and proofs that single rows belong to it.

Each row's digest is a leaf of its group's tree, in key order; every run of
eight neighbours has one parent, and the groups' roots form a tree of their
own. One root then stands for the whole dataset, and a row can be checked
against it with the digests of its siblings alone.

Trees are built in blocks of 512 leaves (three levels), so a billion rows take
four passes, each over a 512th of the rows before. To check rows, each block
keeps, for every parent above its rows, the state of the hash before each
child's place. A row's new digest resumes the state for its place and is
followed by the siblings to its right; what is left of it is never hashed again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.common import written
from gatehouse.plans.paging import rank_all
from gatehouse.plans.sequence import ship_by_value

FANOUT = 8
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS
# One level on the way to the root: the place in the run, and the run's digests.
PATH = "array<struct<slot: int, run: array<string>>>"


def field_digest(*columns: str | Column) -> Column:
    """SHA-256 in lower-case hex of the columns' values, each as its UTF-8 length, ``:`` and text; null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_of(count: int) -> int:
    """Levels above ``count`` leaves."""
    levels = 0
    while count > 1:
        count, levels = ceil(count / FANOUT), levels + 1
    return levels


def parents(digests: list[str]) -> list[str]:
    return [sha256("".join(digests[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(digests), FANOUT)]


class Retained:
    """A parent with the state of its hash before each child's place."""

    def __init__(self, run: list[str], slots: range | list[int]):
        self.run = run
        self.states = {}
        state = sha256()
        for slot, digest in enumerate(run):
            if slot in slots:
                self.states[slot] = state.copy()
            state.update(digest.encode())

    def fold(self, slot: int, digest: str) -> str:
        """The parent's digest with ``digest`` in place of the child at ``slot``."""
        state = self.states[slot].copy()
        state.update("".join([digest, *self.run[slot + 1:]]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> str:
        return "".join(self.run[:slot] + self.run[slot + 1:])


def _levels_inside(digests: list[str], above: int) -> list[list[str]]:
    """The levels of one block, from its nodes up; the last one is the block's root."""
    levels = [digests]
    for _ in range(min(BLOCK_LEVELS, above)):
        levels.append(parents(levels[-1]))
    return levels


def _block(table: pa.Table) -> tuple[pa.Table, int]:
    table = table.sort_by("position")
    return table, levels_of(table["size"][0].as_py())


def _root_of_block(table: pa.Table) -> pa.Table:
    table, above = _block(table)
    top = _levels_inside(table["digest"].to_pylist(), above)[-1]
    size = table["size"][0].as_py()
    return pa.table({"tree": table["tree"][:1], "position": pa.array([table["position"][0].as_py() // BLOCK], pa.int64()),
                     "digest": top, "size": pa.array([ceil(size / BLOCK)], pa.int64())})


def _paths_of_nodes(nodes: pa.Table, tops: pa.Table) -> pa.Table:
    """Each node's way to the root: its levels inside the block, then the block's own way."""
    nodes, above = _block(nodes)
    levels = _levels_inside(nodes["digest"].to_pylist(), above)
    upper = tops["path"][0].as_py()
    paths = []
    for i in range(nodes.num_rows):
        own = []
        for level in levels[:-1]:
            first = i // FANOUT * FANOUT
            own.append({"slot": i - first, "run": level[first:first + FANOUT]})
            i //= FANOUT
        paths.append(own + upper)
    return pa.table({"tree": nodes["tree"], "position": nodes["position"], "path": pa.array(paths, PATH_TYPE)})


def _folds_of_leaves(leaves: pa.Table, tops: pa.Table) -> pa.Table:
    """Each leaf's proof and the root that its received digest leads to."""
    leaves, above = _block(leaves)
    levels = _levels_inside(leaves["digest"].to_pylist(), above)
    inside = [[Retained(level[i:i + FANOUT], range(FANOUT)) for i in range(0, len(level), FANOUT)] for level in levels[:-1]]
    outside = [(step["slot"], Retained(step["run"], [step["slot"]])) for step in tops["path"][0].as_py()]
    beyond = "".join(parent.siblings(slot) for slot, parent in outside)
    proofs, roots, onward = [], [], {}
    for i, received in enumerate(leaves["received"].to_pylist()):
        steps = []
        for level in inside:
            steps.append((i % FANOUT, level[i // FANOUT]))
            i //= FANOUT
        digest = received
        for slot, parent in steps:
            digest = parent.fold(slot, digest)
        if digest not in onward:  # untouched rows all reach their block's root
            top = digest
            for slot, parent in outside:
                top = parent.fold(slot, top)
            onward[digest] = top
        proofs.append(sha256(("".join(parent.siblings(slot) for slot, parent in steps) + beyond).encode()).hexdigest())
        roots.append(onward[digest])
    kept = leaves.drop_columns(["digest", "position", "size"])
    return kept.append_column("proof_sha256", pa.array(proofs, pa.string())).append_column("folded_root", pa.array(roots, pa.string()))


PATH_TYPE = pa.list_(pa.struct([("slot", pa.int32()), ("run", pa.list_(pa.string()))]))


def _by_block(df: DataFrame, position: str = "position"):
    return df.groupBy("tree", F.floor(F.col(position) / BLOCK).alias("block"))


class HashTrees:
    """Trees over ``leaves`` (``tree, position, digest`` and any other columns), each in order of ``position`` from 0."""

    def __init__(self, leaves: DataFrame, name: str):
        ship_by_value()
        self.name = name
        sizes = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
        self.passes = [written(leaves.join(sizes, "tree"), f"{name}_leaves")]
        largest = self.passes[0].agg(F.max("size")).first()[0] or 0
        while largest > 1:
            nodes = _by_block(self.passes[-1].select("tree", "position", "digest", "size")).applyInArrow(
                _root_of_block, "tree string, position long, digest string, size long")
            self.passes.append(written(nodes, f"{name}_nodes"))
            largest = ceil(largest / BLOCK)

    @property
    def roots(self) -> DataFrame:
        """``(tree, digest)``: one root for each tree."""
        return self.passes[-1].select("tree", "digest")

    def paths(self, above: DataFrame | None = None, passes: int = 0) -> DataFrame:
        """``(tree, position, path)`` of the nodes of one pass.

        ``above`` holds each tree's own way on from its root, as ``(tree, path)``.
        """
        if above is None:
            ways = self.passes[-1].select("tree", "position", F.array().cast(PATH).alias("path"))
        else:
            ways = above.select("tree", F.lit(0).cast("long").alias("position"), "path")
        for nodes in reversed(self.passes[passes:-1]):
            ways = _by_block(nodes.select("tree", "position", "digest", "size")).cogroup(
                ways.groupBy("tree", F.col("position").alias("block"))).applyInArrow(
                _paths_of_nodes, f"tree string, position long, path {PATH}")
        return ways

    def folds(self, above: DataFrame) -> DataFrame:
        """Leaves with ``proof_sha256`` and ``folded_root``, what ``received`` in place of ``digest`` leads to."""
        leaves = self.passes[0]
        ways = self.paths(above, 1) if len(self.passes) > 1 else above.select("tree", F.lit(0).cast("long").alias("position"), "path")
        kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema if f.name not in ("digest", "position", "size"))
        return _by_block(leaves).cogroup(ways.groupBy("tree", F.col("position").alias("block"))).applyInArrow(
            _folds_of_leaves, f"{kept}, proof_sha256 string, folded_root string")


def prove_rows(rows: DataFrame, fields: list[str], received: dict[str, str] | None = None,
               key: str = "doc_id", group: str = "lang") -> DataFrame:
    """Each row's leaf, its proof, and whether what was received of it leads to the dataset's root.

    A leaf is the digest of the row's ``fields``. Leaves form one tree for each
    value of ``group``, in order of ``key``; the trees' roots, in order of their
    UTF-8 bytes, form the tree of the dataset. ``received`` names, for some
    fields, the column that holds the value as it arrived; a row is
    ``verified`` when those values give the root again.

    Nulls are values of their own and come first. Rows with equal keys are
    ordered by leaf; equal rows each have a leaf. An empty table gives no rows.
    Other columns are not read.
    """
    received = received or {}
    # "=" keeps a null group apart from an empty one, and before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    digests = rows.select(F.col(key).alias("key"), tree.alias("tree"), field_digest(*fields).alias("digest"),
                          field_digest(*[received.get(f, f) for f in fields]).alias("received"))
    order = [F.col("key").asc_nulls_first(), F.col("digest")]
    leaves = rank_all(digests, order, key="tree").withColumn("position", F.col("position") - 1).withColumn("leaf", F.col("digest"))
    groups = HashTrees(leaves, "manifest_rows")
    tops = rank_all(groups.roots, [F.col("tree")]).select(
        F.lit("dataset").alias("tree"), (F.col("position") - 1).alias("position"), "digest", F.col("tree").alias("group"))
    dataset = HashTrees(tops, "manifest_groups")
    top = dataset.roots.first()
    root = F.lit(top["digest"] if top else None).cast("string")
    subroots = dataset.passes[0].select("position", F.col("group").alias("tree"), F.col("digest").alias("subroot"))
    ways = written(dataset.paths().drop("tree").join(subroots, "position"), "manifest_ways")
    folded = groups.folds(ways.select("tree", "path"))
    return folded.join(ways.select("tree", "subroot"), "tree").select(
        F.col("key").alias(key), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"))
