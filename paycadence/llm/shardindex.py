"""Burrows-Wheeler transforms of aligned strings, merged without sorting suffixes again.

All strings of an index have the same number of columns, and a symbol counts together with its column. The transform
then falls apart into one list for each column: the symbols before the suffixes that begin there, in suffix order.
Stable bucketing of that list gives the order one column to the left, so a merge refines the interleaving of two
shards once for each column, from right to left.
"""

from __future__ import annotations

import numpy as np

PAD = 0xFF  # stands in no UTF-8 text


class ShardIndex:
    """columns[c]: the symbols before the suffixes that begin at column c; rows: string numbers in the order of the last column."""

    def __init__(self, columns: np.ndarray, rows: np.ndarray) -> None:
        self.columns, self.rows = columns, rows

    @classmethod
    def build(cls, strings: np.ndarray, first: int = 0) -> ShardIndex:
        """Index of a matrix of bytes, one string a row, numbered from first."""
        n, width = strings.shape
        columns = np.zeros((width + 1, n), np.uint8)
        order = np.arange(n)
        for c in range(width, 0, -1):
            columns[c] = strings[order, c - 1]
            order = order[np.argsort(columns[c], kind="stable")]
        return cls(columns, np.arange(first, first + n))

    def merge(self, other: ShardIndex) -> ShardIndex:
        """The index of both shards' strings, from their transforms alone."""
        from_other = np.repeat([False, True], [len(self.rows), len(other.rows)])
        columns = np.zeros((len(self.columns), len(from_other)), np.uint8)
        for c in range(len(columns) - 1, 0, -1):
            columns[c, ~from_other] = self.columns[c]
            columns[c, from_other] = other.columns[c]
            from_other = from_other[np.argsort(columns[c], kind="stable")]
        return ShardIndex(columns, np.concatenate([self.rows, other.rows]))

    def repeated(self, length: int, weights: np.ndarray) -> np.ndarray:
        """For each string and column, whether the length symbols from there also stand at that column in another string.

        Common prefixes of neighbouring suffixes follow from those one column to the right: equal symbols add one to the
        least value between the two. A string of weight 2 or more stands for several equal ones.
        """
        n, width = len(self.rows), len(self.columns) - 1
        out = np.zeros((n, width), bool)
        rows, common = self.rows, np.zeros(n + 1, np.int16)  # with the suffix before; the last value is no suffix's
        for c in range(width, 0, -1):
            order = np.argsort(self.columns[c], kind="stable")
            symbols = self.columns[c][order]
            same = np.flatnonzero(symbols[1:] == symbols[:-1])
            now = np.zeros(n + 1, np.int16)
            if len(same):
                between = np.column_stack([order[same] + 1, order[same + 1] + 1]).ravel()
                now[same + 1] = np.minimum.reduceat(common, between)[::2] + 1
            rows, common = rows[order], now
            if c - 1 + length <= width:
                long = common >= length
                out[rows, c - 1] = long[:-1] | long[1:] | (weights[rows] > 1)
        return out


def merged_index(strings: np.ndarray, shard_rows: int = 2048) -> ShardIndex:
    """Index shards of the strings by themselves, then merge them two by two."""
    shards = [ShardIndex.build(strings[i : i + shard_rows], i) for i in range(0, len(strings), shard_rows)]
    while len(shards) > 1:
        shards = [a[0].merge(a[1]) if len(a) > 1 else a[0] for a in (shards[i : i + 2] for i in range(0, len(shards), 2))]
    return shards[0]
