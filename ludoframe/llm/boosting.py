"""Histogram gradient-boosted trees for small tables of features, flattened into arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth. Row ``t`` of each array is tree ``t``.

    Node ``i`` sends a row with ``x[feature] > threshold`` to node ``2i + 2`` and others to
    ``2i + 1``; ``leaf`` holds what each leaf adds to the log-odds ``start``.
    """

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """All trees are walked at once, one array step per level."""
        out = np.full(len(x), self.start)
        trees = np.arange(len(self.feature))
        depth = self.leaf.shape[1].bit_length() - 1
        for at in range(0, len(x), 4096):
            part = x[at : at + 4096]
            rows = np.arange(len(part))[:, None]
            node = np.zeros((len(part), len(trees)), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (part[rows, self.feature[trees, node]] > self.threshold[trees, node])
            out[at : at + 4096] += self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(x))

    def sql(self, columns: list[str]) -> str:
        """The log-odds as one SQL expression over feature columns."""

        def node(t: int, i: int) -> str:
            inner = self.feature.shape[1]
            if i >= inner:
                return f"{self.leaf[t, i - inner]:.9f}D"
            if not np.isfinite(self.threshold[t, i]):
                return node(t, 2 * i + 1)
            test = f"{columns[self.feature[t, i]]} > {self.threshold[t, i]:.9f}D"
            return f"CASE WHEN {test} THEN {node(t, 2 * i + 2)} ELSE {node(t, 2 * i + 1)} END"

        return " + ".join([f"{self.start:.9f}D", *(f"({node(t, 0)})" for t in range(len(self.feature)))])


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 1.0, least: float = 3.0
) -> BoostedTrees:
    """Boost the log-loss of 0/1 labels ``y`` over binned columns of ``x``.

    A split needs ``least`` units of curvature on either side. Without rows, or with one class only,
    no tree helps and the model returns the smoothed share of label 1.
    """
    inner, rows = (1 << depth) - 1, len(y)
    start = float(np.log((y.sum() + 0.5) / (rows - y.sum() + 0.5)))
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not rows or y.min() == y.max():
        return BoostedTrees(start, feature[:0], threshold[:0], leaf[:0])
    width = x.shape[1]
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, j], "left") for j, c in enumerate(cuts)], axis=1)
    cell = binned + np.arange(width) * bins
    score = np.full(rows, start)
    for t in range(trees):
        p = sigmoid(score)
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(rows, np.int64)
        for level in range(depth):
            count, first = 1 << level, (1 << level) - 1
            place = ((node - first)[:, None] * (width * bins) + cell).ravel()
            shape = (count, width, bins)
            g, h = (np.bincount(place, np.repeat(v, width), count * width * bins).reshape(shape) for v in (slope, curve))
            gl, hl = g.cumsum(axis=2), h.cumsum(axis=2)
            gr, hr = gl[:, :, -1:] - gl, hl[:, :, -1:] - hl
            gain = gl**2 / (hl + ridge) + gr**2 / (hr + ridge) - gl[:, :, -1:] ** 2 / (hl[:, :, -1:] + ridge)
            gain[(hl < least) | (hr < least)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for i in range(count):
                j, b = divmod(int(best[i]), bins)
                if gain[i, j, b] > 1e-6 and b < len(cuts[j]):
                    feature[t, first + i], threshold[t, first + i] = j, cuts[j][b]
            node = 2 * node + 1 + (x[np.arange(rows), feature[t, node]] > threshold[t, node])
        place = node - inner
        g, h = np.bincount(place, slope, inner + 1), np.bincount(place, curve, inner + 1)
        leaf[t] = rate * g / (h + ridge)
        score += leaf[t, place]
    return BoostedTrees(start, feature, threshold, leaf)
