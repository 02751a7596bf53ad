"""A small gradient-boosted tree classifier for a few thousand rows."""

from __future__ import annotations

import numpy as np

#: Thresholds tried for each feature.
_CUTS = 16


class BoostedTrees:
    """Logistic loss, trees of fixed depth. A tree is three arrays: feature, threshold and leaf values."""

    def __init__(self, rounds: int = 40, depth: int = 4, rate: float = 0.3) -> None:
        self._rounds, self._depth, self._rate = rounds, depth, rate
        self._trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, _CUTS + 1)[:-1])) for column in rows.T]
        total = np.zeros(len(rows))
        for _ in range(self._rounds):
            chance = 1 / (1 + np.exp(-total))
            tree = self._grow(rows, cuts, labels - chance, chance * (1 - chance))
            self._trees.append(tree)
            total += self._values(tree, rows)
        return self

    def _grow(self, rows: np.ndarray, cuts: list[np.ndarray], slope: np.ndarray, curve: np.ndarray):
        inner = 2**self._depth - 1
        feature, threshold, value = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
        node = np.zeros(len(rows), np.int64)
        gain = lambda s, c: s * s / (c + 1)
        for n in range(inner):
            here = np.flatnonzero(node == n)
            best = 1e-6
            for f, options in enumerate(cuts):
                right = rows[here, f][:, None] > options
                s, c = slope[here] @ right, curve[here] @ right
                all_s, all_c = slope[here].sum(), curve[here].sum()
                gains = gain(s, c) + gain(all_s - s, all_c - c) - gain(all_s, all_c)
                if gains.size and gains.max() > best:
                    best, feature[n], threshold[n] = gains.max(), f, options[gains.argmax()]
            node[here] = 2 * n + 1 + (rows[here, feature[n]] > threshold[n])
        for leaf in range(inner + 1):
            here = node == inner + leaf
            value[leaf] = self._rate * slope[here].sum() / (curve[here].sum() + 1)
        return feature, threshold, value

    def _values(self, tree, rows: np.ndarray) -> np.ndarray:
        feature, threshold, value = tree
        node, each = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for _ in range(self._depth):
            node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
        return value[node - len(feature)]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return sum((self._values(tree, rows) for tree in self._trees), np.zeros(len(rows)))
