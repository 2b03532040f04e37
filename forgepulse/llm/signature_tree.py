"""A join of token sets by Jaccard similarity inside one task, with a tree of signatures.

A leaf is one set: its size and a bitmap of its tokens. A node stands for
neighbouring leaves: the OR of their bitmaps and the range of their sizes. Two
nodes are walked down together only while some pair below them could still be
similar enough, judged by the largest overlap that bitmaps and sizes allow.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
#: Pairs of nodes handled at once.
STEP = 4096


class Sets:
    """Distinct sets: ``ids``, and the sorted tokens of set ``i`` at ``tokens[starts[i]:starts[i + 1]]``."""

    def __init__(self, ids: np.ndarray, tokens: np.ndarray, starts: np.ndarray):
        self.ids, self.tokens, self.starts = ids, tokens, starts
        self.sizes = np.diff(starts)

    def overlap(self, i: int, j: int) -> int:
        a, b = (self.tokens[self.starts[k] : self.starts[k + 1]] for k in (i, j))
        at = np.searchsorted(b, a)
        return int((b[np.minimum(at, len(b) - 1)] == a).sum())


class _Level:
    def __init__(self, bitmaps: np.ndarray, least: np.ndarray, most: np.ndarray, slack: np.ndarray):
        self.bitmaps, self.least, self.most, self.slack = bitmaps, least, most, slack

    def above(self) -> _Level:
        at = np.arange(0, len(self.least), FANOUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, at, axis=0), np.minimum.reduceat(self.least, at),
            np.maximum.reduceat(self.most, at), np.maximum.reduceat(self.slack, at),
        )

    def possible(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether any pair of sets below the nodes may reach ``percent``.

        Common tokens set common bits. Tokens that share a bit with another of
        their own set are the slack.
        """
        shared = np.bitwise_count(self.bitmaps[a] & self.bitmaps[b]).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(shared + np.minimum(self.slack[a], self.slack[b]), np.minimum(self.most[a], self.most[b]))
        union = np.maximum(self.least[a], overlap) + np.maximum(self.least[b], overlap) - overlap
        return 100 * overlap >= percent * union


def _leaves(sets: Sets, order: np.ndarray) -> _Level:
    sizes = sets.sizes[order]
    bits = 1 << max(8, int(8 * sizes.max()).bit_length())
    bits = min(bits, 1 << 17)
    bitmaps = np.zeros((len(order), bits // 64), np.uint64)
    for k, i in enumerate(order):
        row = np.zeros(bits, bool)
        row[(sets.tokens[sets.starts[i] : sets.starts[i + 1]] & np.uint64(bits - 1)).astype(np.int64)] = True
        bitmaps[k] = np.packbits(row).view(np.uint64)
    return _Level(bitmaps, sizes, sizes, sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64))


def linked(sets: Sets, percent: int) -> np.ndarray:
    """For each set, the position of one set that stands for its group of linked sets.

    Two sets link when ``100 * overlap >= percent * union``. Pairs already
    joined through others aren't compared again.
    """
    n = len(sets.ids)
    group = np.arange(n)
    if n < 2:
        return group
    order = np.lexsort((sets.sizes, sets.tokens[sets.starts[:-1]]))
    levels = [_leaves(sets, order)]
    while len(levels[-1].least) > 1:
        levels.append(levels[-1].above())
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        depth, a, b = stack.pop()
        if len(a) > STEP:
            stack.append((depth, a[STEP:], b[STEP:]))
            a, b = a[:STEP], b[:STEP]
        if depth == 0:
            open_ = group[order[a]] != group[order[b]]
            a, b = a[open_], b[open_]
        may = levels[depth].possible(a, b, percent)
        a, b = a[may], b[may]
        if depth:
            width = len(levels[depth - 1].least)
            x = (a[:, None] * FANOUT + np.arange(FANOUT)).repeat(FANOUT, axis=1).ravel()
            y = np.tile(b[:, None] * FANOUT + np.arange(FANOUT), (1, FANOUT)).ravel()
            keep = (x < width) & (y < width) & ((x < y) if depth == 1 else (x <= y))
            if keep.any():
                stack.append((depth - 1, x[keep], y[keep]))
            continue
        for i, j in zip(order[a], order[b]):
            if group[i] != group[j]:
                both = sets.overlap(i, j)
                if 100 * both >= percent * (sets.sizes[i] + sets.sizes[j] - both):
                    group[group == group[j]] = group[i]
    return group
