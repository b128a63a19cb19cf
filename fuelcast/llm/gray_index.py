"""A hierarchical index of 64-bit fingerprints in Gray-code order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 8
FRONTIER = 1 << 18  # comparisons held at once


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in the Gray sequence, in which neighbours differ by one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Finds nodes within a bit distance, pruning whole groups at a time.

    Leaves are (ones, zeros): bits set in all and in no fingerprint below the
    leaf; a single fingerprint x is (x, ~x).  Leaves come in Gray order, so
    runs of them share many bits.  Each upper node holds the bits on which its
    children agree, and a node below compares only the bits that its parent
    left open; differences add up on the way down.
    """

    def __init__(self, ones: np.ndarray, zeros: np.ndarray):
        self.size = len(ones)
        levels = [(ones, zeros)]
        while len(levels[-1][0]) > 1:
            ones, zeros = levels[-1]
            starts = np.arange(0, len(ones), FANOUT)
            levels.append((np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)))
        self.levels = []
        for depth, (ones, zeros) in enumerate(levels):
            shared = ones | zeros
            if depth + 1 < len(levels):
                upper = levels[depth + 1][0] | levels[depth + 1][1]
                shared = shared & ~upper[np.arange(len(ones)) // FANOUT]
            self.levels.append((ones, shared))

    @classmethod
    def of_prints(cls, prints: np.ndarray) -> GrayIndex:
        return cls(prints, ~prints)

    def search(self, queries: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Arrays of (query position, leaf position) within ``distance`` bits, piece by piece."""
        if not self.size:
            return
        top = len(self.levels) - 1
        step = FRONTIER // FANOUT
        stack = [(top, np.arange(i, min(i + step, len(queries))), None, None) for i in range(0, len(queries), step)]
        while stack:
            level, query, node, spent = stack.pop()
            if node is None:
                node, spent = np.zeros(len(query), np.int64), np.zeros(len(query), np.uint8)
            pattern, shared = self.levels[level]
            spent = spent + np.bitwise_count((queries[query] ^ pattern[node]) & shared[node])
            near = spent <= distance
            query, node, spent = query[near], node[near], spent[near]
            if level == 0:
                yield query, node
                continue
            below = len(self.levels[level - 1][0])
            for i in range(0, len(query), step):
                child = (node[i:i + step, None] * FANOUT + np.arange(FANOUT)).ravel()
                there = child < below
                stack.append((level - 1, np.repeat(query[i:i + step], FANOUT)[there], child[there],
                              np.repeat(spent[i:i + step], FANOUT)[there]))


def link_roots(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest position linked, directly or not, to each of ``n`` positions."""
    root = np.arange(n)
    for a, b in links:
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            open_links = low != high
            if not open_links.any():
                break
            a, b = a[open_links], b[open_links]
            np.minimum.at(root, high[open_links], low[open_links])
            while True:
                shorter = root[root]
                if np.array_equal(shorter, root):
                    break
                root = shorter
    return root
