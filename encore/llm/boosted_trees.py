"""Small gradient-boosted trees for binary labels, fitted on binned features with numpy."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Logistic boosting with depth-limited regression trees; ``predict`` gives log-odds."""

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3, least: float = 2.0):
        self.trees, self.depth, self.rate, self.least = trees, depth, rate, least
        self.start, self.forest = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        bins = np.column_stack([np.searchsorted(e, c, side="left") for e, c in zip(self.edges, x.T)])
        share = np.clip(y.mean(), 0.01, 0.99)
        self.start = float(np.log(share / (1 - share)))
        odds = np.full(len(y), self.start)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-odds))
            tree: list[list] = []
            self._grow(bins, y - p, p * (1 - p), np.arange(len(y)), self.depth, tree, odds)
            self.forest.append(np.array(tree, dtype=float))
        return self

    def _grow(self, bins: np.ndarray, slope: np.ndarray, curve: np.ndarray, rows: np.ndarray, depth: int,
              tree: list[list], odds: np.ndarray) -> int:
        """Append a node ``[feature, threshold, left, right, value]`` for ``rows``; a leaf has feature -1."""
        at, g, h = len(tree), slope[rows].sum(), curve[rows].sum()
        tree.append([-1, 0, 0, 0, self.rate * g / (h + 1)])
        best = (1e-6, 0, 0)
        if depth and h > 2 * self.least:
            for f in range(bins.shape[1]):
                left_g = np.cumsum(np.bincount(bins[rows, f], slope[rows], BINS))[:-1]
                left_h = np.cumsum(np.bincount(bins[rows, f], curve[rows], BINS))[:-1]
                gain = left_g ** 2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g ** 2 / (h + 1)
                gain[(left_h < self.least) | (h - left_h < self.least)] = 0
                cut = int(np.argmax(gain))
                best = max(best, (gain[cut], f, cut))
        if best[0] <= 1e-6 or best[2] >= len(self.edges[best[1]]):
            odds[rows] += tree[at][4]
            return at
        _, f, cut = best
        low = bins[rows, f] <= cut
        left = self._grow(bins, slope, curve, rows[low], depth - 1, tree, odds)
        right = self._grow(bins, slope, curve, rows[~low], depth - 1, tree, odds)
        tree[at][:4] = [f, self.edges[f][cut], left, right]
        return at

    def predict(self, x: np.ndarray) -> np.ndarray:
        odds, every = np.full(len(x), self.start), np.arange(len(x))
        for tree in self.forest:
            at = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                f = tree[at, 0].astype(np.int64)
                step = np.where(x[every, np.maximum(f, 0)] <= tree[at, 1], tree[at, 2], tree[at, 3]).astype(np.int64)
                at = np.where(f < 0, at, step)
            odds += tree[at, 4]
        return odds
