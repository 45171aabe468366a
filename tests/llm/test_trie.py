from __future__ import annotations

import random
from hashlib import sha256

import pytest

from gatehouse.llm.trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def whole_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every distinct beginning, its sums taken by comparing it with all others."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children: dict[tuple, int] = {}
    sums = {node: [0, 0] for node in members}
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node, convs in members.items():
        saved = (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            above = sums[node[:depth]]
            above[0] += node not in children
            above[1] += saved
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children.get(node, 0),
                     *sums[node], sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made(seed: int, count: int, length: int) -> dict:
    """Made-up chats of few different turns, so that many share a beginning."""
    rnd = random.Random(seed)
    texts = ["", "hi", "héllo", "a longer answer"]
    return {rnd.randrange(10**6): [(rnd.choice(["user", "bot"][i % 2:][:1] + ["user"]), texts[min(rnd.randrange(6), 3)])
                                   for i in range(rnd.randrange(length))] for _ in range(count)}


@pytest.mark.parametrize("conversations", [
    made(1, 300, 14), made(2, 40, 5), {7: []}, {3: [("user", "only")], 5: []},
    {i: [("user", "same")] * 9 for i in range(50)} | {99: [("user", "same")] * 300} | {2: [("user", "same")] * 4},
], ids=["many", "short", "turnless", "one", "copies"])
def test_equals_the_whole_trie(spark, conversations):
    rows = [(c, i if i else None, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string").repartition(5)
    known = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    out = prefix_trie(turns, known).select(COLUMNS).collect()
    assert sorted(map(tuple, out), key=str) == whole_trie(conversations)


def test_repeated_rows_are_turns_and_empty_tables_give_none(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a"), (1, 1, "user", "a")], "conv_id long, turn int, role string, text string")
    assert sorted(r.depth for r in prefix_trie(turns).collect()) == [0, 1, 2]
    assert prefix_trie(turns.limit(0)).count() == 0
