"""A small gradient-boosted tree classifier in numpy, for tables of up to some 100,000 rows."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of equal depth as arrays: ``feature`` and ``threshold`` by inner node, ``value`` by leaf."""

    depth: int = 3
    rate: float = 0.2
    base: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def margins(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, value in self.trees:
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += value[node - len(feature)]
        return out

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x), -30, 30)))

    def fit(self, x: np.ndarray, label: np.ndarray, rounds: int = 40, bins: int = 24, l2: float = 1.0) -> BoostedTrees:
        """Fit to the log loss; each split takes the best of at most ``bins`` thresholds a feature."""
        share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
        self.base, self.trees = float(np.log(share / (1 - share))), []
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])
        margin = np.full(len(x), self.base)
        inner = 2**self.depth - 1
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-margin))
            slope, curve = label - p, p * (1 - p)
            feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
            node = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                first, n = 2**level - 1, 2**level
                best = np.zeros(n)
                for f, column in enumerate(binned):
                    size = len(edges[f]) + 1
                    at = (node - first) * size + column
                    g, h = (np.bincount(at, w, n * size).reshape(n, size).cumsum(axis=1) for w in (slope, curve))
                    total_g, total_h = g[:, -1:], h[:, -1:]
                    gain = g**2 / (h + l2) + (total_g - g) ** 2 / (total_h - h + l2) - total_g**2 / (total_h + l2)
                    gain = gain[:, :-1]  # the last threshold splits nothing off
                    cut = gain.argmax(axis=1)
                    better = gain[np.arange(n), cut] > best + 1e-9
                    best[better] = gain[np.arange(n), cut][better]
                    feature[first : first + n][better] = f
                    threshold[first : first + n][better] = edges[f][cut[better]]
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
            leaf = node - inner
            value = self.rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + l2)
            self.trees.append((feature, threshold, value))
            margin += value[leaf]
        return self
