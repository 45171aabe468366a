"""The tree of shared beginnings of conversations.

Conversations that start with the same turns share nodes, so the tree shows how
much text a prefix cache or a shared training sequence would save.

Turns are hashed in blocks of four. Conversations are first grouped by their
successive block digests, which merges all copies of a block before single
turns are looked at. Only where blocks that follow the same turns differ are
their turns compared one by one; everywhere else a block's turns are shared by
exactly the conversations that share the block.

Sums over subtrees need no walk through the tree. Each node belongs to its
member with the smallest id, so a conversation's own nodes are the end of its
way. A node's subtree then holds the whole own part of each of its members,
but for its owner, of whom it holds what lies from the node on.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.common import map_arrow, written
from gatehouse.plans.paging import rank_all

BLOCK_TURNS = 4
KEY_BYTES = 16
# A key that more than this part of all rows look up is joined by broadcast, so at most that many keys are.
HEAVY_KEYS = 1000


def _key(content: Column) -> Column:
    return F.substring(F.unhex(F.sha2(content, 256)), 1, KEY_BYTES)


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda all_, one: F.concat(all_, one))


def _look_up(many: DataFrame, one: DataFrame, key: str, uses: str) -> DataFrame:
    """``many`` joined with its row of ``one``, whose column ``uses`` counts the rows of ``many`` for the key.

    Few keys can be used by a thousandth of all rows each; these are
    broadcast, so that no task gets all the rows of such a key.
    """
    total = one.agg(F.sum(uses)).first()[0] or 0
    heavy = F.broadcast(one.filter(F.col(uses) * HEAVY_KEYS > total))
    light = one.filter(F.col(uses) * HEAVY_KEYS <= total)
    return many.join(heavy, key).unionByName(many.join(heavy.select(key), key, "left_anti").join(light, key))


def _blocks(turns: DataFrame) -> DataFrame:
    """``(conv_id, block, digest, turns)``: each conversation's turns, in blocks."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        _key(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.octet_length(text).cast("long").alias("bytes"))
    placed = rank_all(digests, [F.col("turn").asc_nulls_first(), F.col("digest")], key="conv_id")
    turn = F.struct("position", "digest", "bytes")
    return placed.groupBy("conv_id", F.expr(f"(position - 1) div {BLOCK_TURNS}").alias("block")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns")).withColumn("digest", _key(_joined(F.col("turns.digest"))))


def _chained(blocks: DataFrame) -> DataFrame:
    """``blocks`` with ``before`` and ``after``, the keys of all turns up to the block's start and end."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, key = None, b""
        for batch in batches:
            before, after = [], []
            for conv_id, digest in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if conv_id != current:
                    current, key = conv_id, b""
                before.append(key)
                key = sha256(key + digest).digest()[:KEY_BYTES]
                after.append(key)
            yield batch.append_column("before", pa.array(before, pa.binary())).append_column("after", pa.array(after, pa.binary()))

    ordered = blocks.select("conv_id", "block", "digest").repartition("conv_id").sortWithinPartitions("conv_id", "block")
    chained = map_arrow(ordered, chain, "conv_id long, block long, digest binary, before binary, after binary")
    return blocks.drop("digest").join(chained, ["conv_id", "block"])


def _distinct_blocks(passed: DataFrame) -> DataFrame:
    """Blocks that follow the same turns and are equal, once, with the keys of their turns."""
    blocks = passed.groupBy("before", "after").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("block").alias("block"),
        F.first("turns").alias("turns"))
    start = F.col("block") * BLOCK_TURNS
    ways = F.transform(F.sequence(F.lit(1), F.size("turns")), lambda i: F.struct(
        _key(F.concat("before", _key(_joined(F.slice("turns.digest", F.lit(1), i))))).alias("key"),
        F.element_at("turns", i)["bytes"].alias("bytes"), (start + i).alias("depth")))
    return blocks.select("before", "after", "n_convs", "conv_id", ways.alias("nodes"))


def _turn_nodes(blocks: DataFrame, total: list[Column], alone: list[str]) -> DataFrame:
    """One row for each node, with ``total`` over the blocks that hold it.

    ``alone`` names the columns that are the totals of a block without siblings.
    """
    nodes = blocks.select("*", F.posexplode("nodes").alias("at", "node")).select(
        "*", "node.*", F.when(F.col("at") > 0, F.get("nodes.key", F.col("at") - 1)).otherwise(F.col("before")).alias("parent"))
    one = ["key", "parent", "depth", "bytes"]
    return nodes.filter("siblings = 1").select(*one, *alone).unionByName(
        nodes.filter("siblings > 1").groupBy(*one).agg(*total))


def _ends(ends: DataFrame) -> DataFrame:
    """``(key, ends_sha256)``: the digest of the ids of all conversations that end at a node, in order.

    Ids are joined where they lie sorted, a batch at a time, so that the one
    task that must hash a node's ids in order gets few rows.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, firsts, texts = [], [], []
            for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if keys and key == keys[-1]:
                    texts[-1].append(str(conv_id))
                else:
                    keys.append(key)
                    firsts.append(conv_id)
                    texts.append([str(conv_id)])
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary()), "first": pa.array(firsts, pa.int64()),
                                              "ids": pa.array([",".join(ids) for ids in texts], pa.string())})

    def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if state and key == current:
                    state.update(f",{ids}".encode())
                    continue
                if state:
                    done.append((current, state.hexdigest()))
                current, state = key, sha256(ids.encode())
            yield digests(done)
        if state:
            yield digests([(current, state.hexdigest())])

    def digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": pa.array([r[0] for r in rows], pa.binary()),
                                           "ends_sha256": pa.array([r[1] for r in rows], pa.string())})

    pieces = written(map_arrow(ends.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id"),
                               join_ids, "key binary, first long, ids string"), "trie_ends")
    return map_arrow(pieces.repartition("key").sortWithinPartitions("key", "first"), hash_ids, "key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one on.

    ``turns`` holds ``conv_id, turn, role, text``. A conversation's turns are in
    order of ``turn``, null first; turns that share a number are ordered by
    content, and repeated rows are turns of their own. A null role or text is
    empty. ``conversations`` (``conv_id``) may name further conversations, which
    have no turns. Turns without a ``conv_id`` belong to no conversation. Without
    conversations there are no rows. Other columns are not read.

    A row has the smallest id of the conversations that start so (``conv_id``),
    the number of turns (``depth``), the parent's ``conv_id``, the numbers of
    conversations, children and childless nodes below, the bytes that storing
    each shared turn once saves from here on, and the SHA-256 of the ids of the
    conversations that end here.
    """
    passed = written(_chained(_blocks(turns)), "trie_passed")
    blocks = written(_distinct_blocks(passed), "trie_blocks")
    siblings = written(blocks.groupBy("before").agg(F.count(F.lit(1)).alias("siblings")), "trie_siblings")
    blocks = written(_look_up(blocks, siblings, "before", "siblings"), "trie_diverging")

    last = passed.groupBy("conv_id").agg(F.max_by("after", "block").alias("key"), F.count(F.lit(1)).alias("blocks"))
    known = last.select("conv_id", "key")
    if conversations is not None:
        others = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        known = others.join(known, "conv_id", "full").select("conv_id", F.coalesce("key", F.lit(b"")).alias("key"))
    known = written(known, "trie_known")
    root = known.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0").select(
        F.lit(b"").alias("key"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("bytes"), "n_convs", "conv_id")
    nodes = _turn_nodes(blocks, [F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")], ["n_convs", "conv_id"])
    nodes = written(nodes.unionByName(root), "trie_nodes")

    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    saved = (F.col("n_convs") - 1) * F.col("bytes")
    nodes = written(nodes.join(children, "key", "left").select(
        *nodes.columns, F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), saved.alias("saved")), "trie_counted")

    # What each conversation brings to the subtrees it passes through.
    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count(F.when(F.col("n_children") == 0, 1)).alias("leaves"))
    brought = written(last.select("conv_id", "blocks").join(owned, "conv_id"), "trie_owned")
    below = [F.sum("saved").alias("saved_below"), F.sum("leaves").alias("n_leaves")]
    in_blocks = _look_up(passed.select("conv_id", "before", "after"), brought, "conv_id", "blocks").groupBy(
        "before", "after").agg(*below)
    sums = _turn_nodes(blocks.drop("n_convs", "conv_id").join(in_blocks, ["before", "after"]),
                       [F.sum("saved_below").alias("saved_below"), F.sum("n_leaves").alias("n_leaves")],
                       ["saved_below", "n_leaves"]).select("key", "saved_below", "n_leaves")
    sums = sums.unionByName(owned.agg(*below).select(F.lit(b"").alias("key"), "saved_below", "n_leaves"))

    ahead = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    parents = nodes.filter("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    up = _look_up(nodes.filter("parent IS NOT NULL").select("key", "parent"), parents, "parent", "n_children").select("key", "parent_conv_id")
    return (nodes.withColumn("ahead", F.coalesce(F.sum("saved").over(ahead), F.lit(0)))
            .join(sums, "key").join(up, "key", "left").join(_ends(known), "key", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("saved_below") - F.col("ahead")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
