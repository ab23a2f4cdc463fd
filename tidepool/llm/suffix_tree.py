"""Suffix trees of number sequences, and constant-time common extensions read from them.

Ukkonen's construction adds one symbol at a time. A depth-first tour notes, between neighbouring leaves,
the depth of the lowest node it passes: that is the depth of their lowest common ancestor, so the common
prefix of any two suffixes is a range minimum over the tour.
"""

from __future__ import annotations

import numpy as np

END = 0  # closes every sequence; smaller than all symbols
BLOCK = 16


def build(symbols: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Edges of the suffix tree of ``symbols``, which end in END and hold it nowhere else.

    Returns parent and first symbol of each edge, the node below it, and each node's edge length.
    """
    total, width = len(symbols), max(symbols) + 1
    first, last, link = [0], [0], [0]
    below: dict[int, int] = {}  # node * width + symbol -> node
    node = edge = length = waiting = 0
    for place, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = place
            key = node * width + symbols[edge]
            child = below.get(key)
            if child is None:
                below[key] = len(first)
                first.append(place)
                last.append(total)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                unlinked = node
            else:
                start = first[child]
                span = min(last[child], place + 1) - start
                if length >= span:
                    edge, length, node = edge + span, length - span, child
                    continue
                if symbols[start + length] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                inner = len(first)
                first += (start, place)
                last += (start + length, total)
                link += (0, 0)
                below[key] = inner
                below[inner * width + symbol] = inner + 1
                first[child] = start + length
                below[inner * width + symbols[start + length]] = child
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
            waiting -= 1
            if not node and length:
                length -= 1
                edge = place - waiting + 1
            else:
                node = link[node]
    keys = np.fromiter(below.keys(), np.int64, len(below))
    nodes = np.fromiter(below.values(), np.int64, len(below))
    return keys // width, keys % width, nodes, np.array(last) - np.array(first)


def tour(tree: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray], descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of the tour, and the common prefix of each with the one before it.

    Symbols count upwards, or downwards with ``descending``; a suffix that is a prefix of another
    comes first either way.
    """
    parent, symbol, child, size = tree
    order = np.lexsort((np.where(symbol == END, -symbol.max() - 1, -symbol) if descending else symbol, parent))
    bounds = np.searchsorted(parent[order], np.arange(len(size) + 1)).tolist()
    kids, sizes = child[order][::-1].tolist(), size.tolist()  # reversed, so that the first kid is on top
    count = len(kids)
    depth, above = [0] * len(sizes), [0] * len(sizes)
    leaves, common = [], []
    stack, low = kids[count - bounds[1]:], 0
    fresh = True
    while stack:
        node = stack.pop()
        if fresh:
            low, fresh = above[node], False
        here = depth[node] = above[node] + sizes[node]
        start, end = bounds[node], bounds[node + 1]
        if start == end:
            leaves.append(here)
            common.append(low)
            fresh = True
        else:
            below = kids[count - end:count - start]
            for kid in below:
                above[kid] = here
            stack += below
    return len(leaves) - np.array(leaves), np.array(common)


class CommonPrefix:
    """Length of the common prefix of two suffixes: a range minimum in constant time and linear memory."""

    def __init__(self, suffixes: np.ndarray, common: np.ndarray):
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        blocks = -(-len(common) // BLOCK)
        grid = np.full(blocks * BLOCK, len(common), np.int64)
        grid[:len(common)] = common
        self.values, grid = grid, grid.reshape(blocks, BLOCK)
        self.upto = np.minimum.accumulate(grid, axis=1).ravel()
        self.onward = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
        self.levels = [grid.min(axis=1)]
        while 2 ** len(self.levels) <= blocks:
            half, top = 2 ** (len(self.levels) - 1), self.levels[-1]
            self.levels.append(np.minimum(top, np.r_[top[half:], np.full(half, len(common))]))
        self.table = np.stack(self.levels)

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Common prefixes of the suffixes at ``one`` and ``other``, which differ pairwise."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        left, right = low // BLOCK, high // BLOCK
        out = np.minimum(self.onward[low], self.upto[high])
        between = right - left - 1
        wide = np.flatnonzero(between > 0)
        if len(wide):
            level = np.frexp(between[wide])[1] - 1
            start = left[wide] + 1
            out[wide] = np.minimum(out[wide], np.minimum(self.table[level, start],
                                                         self.table[level, right[wide] - 2 ** level]))
        near = np.flatnonzero(left == right)
        if len(near):
            places = low[near, None] + np.arange(BLOCK)
            inside = places <= high[near, None]
            out[near] = np.where(inside, self.values[np.where(inside, places, 0)], len(self.rank)).min(axis=1)
        return out
