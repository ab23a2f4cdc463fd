"""Gradient-boosted trees over binned features, for two-class problems.

Training runs in memory on a sample whose size the caller bounds. A forest is a few flat arrays: all
trees are complete and of one depth, so scoring walks every tree of every row one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Forest:
    """Trees of one depth: node i of a tree has children 2i + 1 and 2i + 2; larger values go right."""

    feature: np.ndarray      # trees x inner nodes
    threshold: np.ndarray    # trees x inner nodes
    value: np.ndarray        # trees x leaves
    bias: float

    def raw(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row."""
        out = np.full(len(rows), self.bias)
        inner = self.feature.shape[1]
        tree = np.arange(len(self.feature))
        for at in range(0, len(rows), 4096):
            part = rows[at:at + 4096]
            node = np.zeros((len(part), len(tree)), np.int64)
            row = np.arange(len(part))[:, None]
            while tree.size and node[0, 0] < inner:
                node = 2 * node + 1 + (part[row, self.feature[tree, node]] > self.threshold[tree, node])
            if tree.size:
                out[at:at + 4096] += self.value[tree, node - inner].sum(axis=1)
        return out

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.raw(rows)))

    def expression(self, features: list[Column]) -> Column:
        """The log-odds as one SQL expression over the given columns."""
        inner = self.feature.shape[1]

        def walk(tree: int, node: int) -> Column:
            if node >= inner:
                return F.lit(float(self.value[tree, node - inner]))
            if np.isinf(self.threshold[tree, node]):
                return walk(tree, 2 * node + 1)
            return F.when(features[self.feature[tree, node]] > float(self.threshold[tree, node]),
                          walk(tree, 2 * node + 2)).otherwise(walk(tree, 2 * node + 1))

        total = F.lit(float(self.bias))
        for tree in range(len(self.feature)):
            total = total + walk(tree, 0)
        return total


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64,
        least: float = 5.0, damping: float = 1.0) -> Forest:
    """A forest for labels 0 and 1. Without rows of both classes it scores the share of class 1, or 0.5."""
    inner = (1 << depth) - 1
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Forest(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), bias)
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)], axis=1)
    width, count = bins, rows.shape[1]
    raw = np.full(len(rows), bias)
    forest = ([], [], [])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, curve = labels - p, p * (1 - p)
        feature, threshold, cut = np.zeros(inner, int), np.full(inner, np.inf), np.full(inner, width)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            start, nodes = (1 << level) - 1, 1 << level
            place = (node - start) * width
            sums = np.empty((2, count, nodes, width))
            for f in range(count):
                for i, weight in enumerate((slope, curve)):
                    sums[i, f] = np.bincount(place + binned[:, f], weight, nodes * width).reshape(nodes, width)
            left = sums.cumsum(axis=3)
            whole = left[..., -1:]
            right = whole - left
            gain = (left[0] ** 2 / (left[1] + damping) + right[0] ** 2 / (right[1] + damping)
                    - whole[0] ** 2 / (whole[1] + damping))
            gain[(left[1] < least / 4) | (right[1] < least / 4)] = 0
            gain = gain.transpose(1, 0, 2).reshape(nodes, -1)
            best = gain.argmax(axis=1)
            for n in np.flatnonzero(gain.max(axis=1) > 1e-6):
                f, b = divmod(int(best[n]), width)
                if b < len(edges[f]):
                    feature[start + n], threshold[start + n], cut[start + n] = f, edges[f][b], b
            node = 2 * node + 1 + (binned[np.arange(len(rows)), feature[node]] > cut[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + damping)
        raw += value[leaf]
        for kept, new in zip(forest, (feature, threshold, value)):
            kept.append(new)
    return Forest(*map(np.array, forest), bias)
