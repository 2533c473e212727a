"""Small gradient-boosted trees with isotonic calibration, for features already in memory.

Models are fitted on a bounded sample and sent to the tasks that score the full table.
"""

from __future__ import annotations

import numpy as np

_BINS = 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing step function that fits ``labels`` best (pool adjacent violators)."""
    order = np.argsort(scores, kind="stable")
    pools: list[list[float]] = []  # [label sum, rows, first score, last score]
    for score, label in zip(scores[order], labels[order]):
        pools.append([float(label), 1.0, score, score])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, rows, _, last = pools.pop()
            pools[-1][0] += total
            pools[-1][1] += rows
            pools[-1][3] = last
    x = np.array([edge for pool in pools for edge in pool[2:]])
    y = np.repeat([pool[0] / pool[1] for pool in pools], 2)
    return x, y


class BoostedTrees:
    """Binary classifier: full trees of fixed depth on binned features, logistic loss."""

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.15, least_rows: float = 4.0):
        self.trees, self.depth, self.rate, self.least_rows = trees, depth, rate, least_rows
        self.base = 0.0
        self.splits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # features, thresholds, leaf values
        self.steps: tuple[np.ndarray, np.ndarray] | None = None

    def fit(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit trees on three quarters of the rows and the calibration on the rest."""
        held = np.arange(len(labels)) % 4 == 3
        self._grow(features[~held], labels[~held].astype(float))
        if held.any():
            x, y = isotonic(self._raw(features[held]), labels[held])
            self.steps = (x, y)
        return self

    def _grow(self, features: np.ndarray, labels: np.ndarray) -> None:
        rows, width = features.shape
        rate = np.clip(labels.mean() if rows else 0.5, 1e-3, 1 - 1e-3)
        self.base = float(np.log(rate / (1 - rate)))
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, _BINS + 1)[1:-1])) for column in features.T] if rows else []
        bins = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, features.T)], axis=1) if rows else None
        raw = np.full(rows, self.base)
        for _ in range(self.trees if rows else 0):
            p = _sigmoid(raw)
            slope, curve = labels - p, p * (1 - p)
            at = np.zeros(rows, dtype=np.int64)  # node of each row in the current level
            chosen, thresholds = [], []
            for level in range(self.depth):
                nodes = 1 << level
                cell = (at[:, None] * width + np.arange(width)) * _BINS + bins
                sums = [
                    np.bincount(cell.ravel(), np.repeat(value, width), nodes * width * _BINS).reshape(nodes, width, _BINS)
                    for value in (slope, curve)
                ]
                left = [np.cumsum(s, axis=2) for s in sums]
                total = [x[:, :, -1:] for x in left]
                gain = left[0] ** 2 / (left[1] + 1) + (total[0] - left[0]) ** 2 / (total[1] - left[1] + 1)
                gain[np.minimum(left[1], total[1] - left[1]) < self.least_rows / 16] = -1
                best = gain.reshape(nodes, -1).argmax(axis=1)
                feature, cut = best // _BINS, best % _BINS
                chosen.extend(feature)
                thresholds.extend(edges[f][c] if c < len(edges[f]) else np.inf for f, c in zip(feature, cut))
                at = 2 * at + (bins[np.arange(rows), feature[at]] > cut[at])
            leaves = 1 << self.depth
            value = np.bincount(at, slope, leaves) / (np.bincount(at, curve, leaves) + 1) * self.rate
            self.splits.append((np.array(chosen), np.array(thresholds), value))
            raw += value[at]

    def _raw(self, features: np.ndarray) -> np.ndarray:
        raw = np.full(len(features), self.base)
        rows = np.arange(len(features))
        for chosen, thresholds, values in self.splits:
            at = np.zeros(len(features), dtype=np.int64)
            for level in range(self.depth):
                node = (1 << level) - 1 + at
                at = 2 * at + (features[rows, chosen[node]] > thresholds[node])
            raw += values[at]
        return raw

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1."""
        raw = self._raw(features)
        plain = _sigmoid(raw)
        if self.steps is None:
            return plain
        # A little of the plain probability keeps rows apart within a step.
        return 0.98 * np.interp(raw, *self.steps) + 0.02 * plain
