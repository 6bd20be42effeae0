"""Signature tree: finds the pairs of similar sets in a small collection without comparing all.

Every set has a bitmap of its hashed elements. A node holds the union of its children's bitmaps
and the range of their sizes. Two nodes are searched together from the root down; a pair of nodes
is dropped when even the largest overlap that bitmaps and sizes allow is too small.
"""

from __future__ import annotations

import numpy as np

BITS = 1024
FANOUT = 8
PAIRS_AT_ONCE = 1 << 16


class UnionFind:
    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 64-bit words per set; element e sets bit e mod BITS."""
    out = np.zeros((len(sets), BITS), dtype=bool)
    for i, elements in enumerate(sets):
        out[i, (elements % np.uint64(BITS)).astype(np.int64)] = True
    return np.packbits(out, axis=1).view(np.uint64)


def is_similar(overlap: np.ndarray | int, size_a, size_b, percent: int):
    """100 * intersection >= percent * union, in whole numbers."""
    return 100 * overlap >= percent * (size_a + size_b - overlap)


class SignatureTree:
    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        signatures = bitmaps(sets)
        # Sets of like size and content become neighbours, so that nodes stay narrow.
        self.order = np.lexsort([*signatures.T[:4], self.sizes])
        level = {"bits": signatures[self.order], "low": self.sizes[self.order], "high": self.sizes[self.order],
                 "least_bits": np.bitwise_count(signatures[self.order]).sum(axis=1, dtype=np.int64)}
        self.levels = [level]
        while len(level["low"]) > 1:
            starts = np.arange(0, len(level["low"]), FANOUT)
            level = {"bits": np.bitwise_or.reduceat(level["bits"], starts), "low": np.minimum.reduceat(level["low"], starts),
                     "high": np.maximum.reduceat(level["high"], starts), "least_bits": np.minimum.reduceat(level["least_bits"], starts)}
            self.levels.append(level)

    def candidate_pairs(self, percent: int) -> np.ndarray:
        """Pairs (i < j in tree order) of sets that may be similar, by descending both sides at once."""
        pairs = np.zeros((1, 2), dtype=np.int64)
        for level in reversed(self.levels[:-1]):
            children = pairs[:, :, None] * FANOUT + np.arange(FANOUT)
            a, b = np.broadcast_arrays(children[:, 0, :, None], children[:, 1, None, :])
            a, b = a.ravel(), b.ravel()
            inside = (a <= b) & (b < len(level["low"]))
            a, b = a[inside], b[inside]
            slices = [slice(at, at + PAIRS_AT_ONCE) for at in range(0, len(a), PAIRS_AT_ONCE)]
            keep = np.concatenate([self._may_match(level, a[s], b[s], percent) for s in slices])
            pairs = np.stack([a[keep], b[keep]], axis=1)
        return pairs[pairs[:, 0] < pairs[:, 1]]

    @staticmethod
    def _may_match(level: dict, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        # A set in a has at least least_bits bits; those outside b's union are elements b lacks.
        common = np.bitwise_count(level["bits"][a] & level["bits"][b]).sum(axis=1, dtype=np.int64)
        lacking = np.maximum(level["least_bits"][a] - common, 0), np.maximum(level["least_bits"][b] - common, 0)
        # Overlap is largest when both sets are as large as allowed, and the union as small.
        overlap = np.minimum(level["high"][a] - lacking[0], level["high"][b] - lacking[1])
        low = level["low"][a], level["low"][b]
        union = np.maximum(np.maximum(*low), low[0] + low[1] - overlap)
        return 100 * overlap >= percent * union

    def links(self, sets: list[np.ndarray], percent: int, joined: UnionFind) -> list[tuple[int, int]]:
        """Links that connect every two similar sets; pairs connected already are not compared.

        The sets hold distinct elements in ascending order.
        """
        out = []
        for a, b in self.candidate_pairs(percent).tolist():
            i, j = int(self.order[a]), int(self.order[b])
            if joined.find(i) == joined.find(j):
                continue
            small, large = sorted((sets[i], sets[j]), key=len)
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            overlap = int(np.count_nonzero(large[at] == small))
            if is_similar(overlap, len(small), len(large), percent):
                joined.join(i, j)
                out.append((i, j))
        return out
