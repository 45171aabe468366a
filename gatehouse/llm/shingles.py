"""Hashes of words and word shingles, many texts at a time.

Texts stay as the bytes Arrow delivers. A word's hash is a polynomial of its
bytes modulo 2**64, taken for all words at once from one weighted sum per word.
"""

from __future__ import annotations

import numpy as np

_P = 0x9E3779B97F4A7C15
_INVERSE = pow(_P, -1, 1 << 64)

# 0 for white space, else the byte plus one, with A-Z as a-z.
_CODES = np.arange(1, 257).astype(np.uint8)
_CODES[ord("A"):ord("Z") + 1] += 32
_CODES[[0x20, *range(0x09, 0x0E)]] = 0


def powers(n: int, base: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


class PowerTable:
    """Powers of the base and of its inverse, grown to the longest block seen."""

    def __init__(self):
        self.up = self.down = np.ones(0, np.uint64)

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = powers(n, _P), powers(n, _INVERSE)
        return self.up, self.down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(content: np.ndarray, offsets: np.ndarray, table: PowerTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the byte at which each begins and, per text, its first word (one more entry closes the last)."""
    n = len(content)
    none = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    if not n:
        return none
    codes = _CODES[content]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < n]
    begins[heads] = inside[heads]
    at = np.flatnonzero(begins)
    if not len(at):
        return none
    up, down = table.reach(n)
    weighted = codes.astype(np.uint64)
    weighted *= up[:n]
    return mix(np.add.reduceat(weighted, at) * down[at]), at, np.searchsorted(at, offsets)


def shingle_sets(content: np.ndarray, offsets: np.ndarray, words: int, table: PowerTable) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``words`` words, sorted, and where each text's set begins.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    hashes, _, first = word_hashes(content, offsets, table)
    counts = np.diff(first)
    if not len(hashes):
        return hashes, np.zeros(len(offsets), np.int64)
    shingles = np.where(counts > 0, np.maximum(counts - words, 0) + 1, 0)
    begin = np.concatenate([[0], np.cumsum(shingles)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], shingles)
    end = np.repeat(first[1:], shingles)
    total = np.zeros(len(at), np.uint64)
    for j, factor in enumerate(powers(words + 1, 0xD6E8FEB86659FD93)[1:]):
        where = at + j
        total += np.where(where < end, hashes[np.minimum(where, len(hashes) - 1)], np.uint64(0)) * factor
    total = mix(total)
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
        total[a:b].sort()
    fresh = np.ones(len(total), bool)
    fresh[1:] = total[1:] != total[:-1]
    fresh[begin[:-1][shingles > 0]] = True
    return total[fresh], np.concatenate([[0], np.cumsum(fresh)])[begin]
