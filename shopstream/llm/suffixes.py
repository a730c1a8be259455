"""Suffix order of a shard of short texts, up to a given depth."""

from __future__ import annotations

import numpy as np


class SuffixOrder:
    """The suffixes of several texts, sorted by their first ``depth`` units.

    ``texts`` are arrays of small non-negative integers. They are joined, each closed
    by a unit of its own that sorts before all others, so no match runs from one
    into the next; the closing unit of text i is the i-th suffix in the order.
    """

    def __init__(self, texts: list[np.ndarray], depth: int):
        self.ends, self.depth = np.cumsum([len(text) + 1 for text in texts]) - 1, depth
        self.units = np.concatenate([np.append(text, 0) for text in texts]).astype(np.int32) + len(texts)
        self.units[self.ends] = np.arange(len(texts))
        # Each level ranks every position by its next ``size`` units; equal ranks, equal units.
        self.levels = [(1, self.units)]
        while (size := self.levels[-1][0] * self._fold()) < depth:
            packed = self._packed(size)
            order = np.argsort(packed)
            ranks = np.empty(len(order), np.int32)
            ranks[order] = self._numbers(packed[order])
            self.levels.append((size, ranks))
        self.order = np.argsort(self._packed(depth))

    def _bits(self) -> int:
        return int(self.levels[-1][1].max()).bit_length()

    def _fold(self) -> int:
        """How many ranks of the last level fit one integer."""
        return 63 // self._bits()

    def _packed(self, length: int) -> np.ndarray:
        """An integer for each position that sorts as its next ``length`` units, from ranks that may overlap."""
        (size, ranks), bits = self.levels[-1], self._bits()
        packed = np.zeros(len(ranks), np.int64)
        for shift in (*range(0, length - size, size), length - size):
            packed <<= bits
            packed[: max(0, len(ranks) - shift)] |= ranks[shift:]
        return packed

    @staticmethod
    def _numbers(sorted_keys: np.ndarray) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(sorted_keys[1:] != sorted_keys[:-1])))

    def before(self) -> np.ndarray:
        """The unit before each suffix, in suffix order: the Burrows-Wheeler transform."""
        return self.units[self.order - 1]

    def blocks(self, length: int) -> np.ndarray:
        """For each suffix in order, the number of the block that shares its first ``length`` units, ``depth`` - 1 at least."""
        return self._numbers(self._packed(length)[self.order])

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many units, ``depth`` at most, the suffixes at places ``a`` and ``b`` of the order share."""
        a, b = self.order[a], self.order[b]
        length, last, above = np.zeros(len(a), np.int64), len(self.units) - 1, self.depth
        for size, ranks in reversed(self.levels):
            for _ in range(-(-above // size)):
                length += size * (ranks[np.minimum(a + length, last)] == ranks[np.minimum(b + length, last)])
            above = size
        return np.minimum(length, self.depth)
