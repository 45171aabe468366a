from __future__ import annotations

from hashlib import sha256

import pytest

from gatehouse.llm.manifest import FANOUT, Retained, prove_rows

FIELDS = ["doc_id", "lang", "text"]


def H(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(values) -> str:
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(digests: list[str], at: int) -> tuple[str, list[tuple[list[str], list[str]]]]:
    """The root over ``digests`` and the siblings left and right of the ``at``-th on each level, the plain way."""
    way = []
    while len(digests) > 1:
        first = at // FANOUT * FANOUT
        way.append((digests[first:at], digests[at + 1:first + FANOUT]))
        digests = [H(*digests[i:i + FANOUT]) for i in range(0, len(digests), FANOUT)]
        at //= FANOUT
    return digests[0], way


def expected(rows):
    """``rows`` of (doc_id, lang, text, received)."""
    groups = {}
    for doc_id, lang, text, received in rows:
        groups.setdefault(lang, []).append(((doc_id is not None, doc_id or 0), leaf_of([doc_id, lang, text]),
                                            leaf_of([doc_id, lang, received]), doc_id))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: sorted(groups[g], key=lambda r: r[:2]) for g in names}
    subroots = [climb([r[1] for r in leaves[g]], 0)[0] for g in names]
    out = []
    for n, g in enumerate(names):
        for i, (_, leaf, received, doc_id) in enumerate(leaves[g]):
            subroot, low = climb([r[1] for r in leaves[g]], i)
            root, high = climb(subroots, n)
            folded = received
            for left, right in low + high:
                folded = H(*left, folded, *right)
            proof = H(*[d for left, right in low + high for d in left + right])
            out.append((doc_id, leaf, subroot, root, proof, folded, folded == root))
    return out


def made_rows(sizes: dict):
    rows, at = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            at += 1
            text = None if at % 11 == 0 else "" if at % 7 == 0 else f"Text {at % 5} é"
            rows.append((at, lang, text, text.lower() if text and at % 3 == 0 else text))
    return rows


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 8}, {"en": 9, "de": 1}, {None: 3, "": 2, "en": 600, "é": 65, "z": 513},
    {f"l{i}": 1 + i % 3 for i in range(70)},
])
def test_proofs_equal_trees_built_whole(spark, sizes):
    rows = made_rows(sizes)
    # A null id, a row that stands twice and a column named like one of the result.
    rows += [(None, rows[0][1], "no id", "no id"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, got string, leaf string")
    out = prove_rows(docs.repartition(5), FIELDS, received={"text": "got"})
    key = lambda r: tuple((v is not None, v or 0) if i == 0 else v for i, v in enumerate(r))
    assert sorted(map(tuple, out.collect()), key=key) == sorted(expected(rows), key=key)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert prove_rows(docs, FIELDS).count() == 0


def test_resumed_states_equal_whole_hashes():
    run = [H(str(i)) for i in range(5)]
    parent = Retained(run, range(FANOUT))
    for slot in range(5):
        assert parent.fold(slot, "new") == H(*run[:slot], "new", *run[slot + 1:])
