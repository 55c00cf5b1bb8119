"""Decision trees in numpy: boosted for calibrated scores, or voting as a random forest."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    """A complete binary tree; node ``i`` sends values above its cut to ``2 * i + 2``, others to ``2 * i + 1``."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), int)
        while node.size and node[0] < len(self.feature):
            node = 2 * node + 1 + (rows[np.arange(len(rows)), self.feature[node]] > self.cut[node])
        return self.value[node - len(self.feature)]


def grow(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int, features: np.ndarray) -> Tree:
    """Fit a tree whose leaves hold ``sum(slope) / sum(bend)``, splitting where that explains most."""
    inner = 2**depth - 1
    feature, cut = np.zeros(inner, int), np.full(inner, np.inf)
    node = np.zeros(len(rows), int)
    for i in range(inner):
        own = np.flatnonzero(node == i)
        best = 1e-6
        for j in features:
            order = own[np.argsort(rows[own, j], kind="stable")]
            x, s, b = rows[order, j], np.cumsum(slope[order]), np.cumsum(bend[order])
            at = np.flatnonzero(np.diff(x) > 0)
            if len(at):
                gain = s[at] ** 2 / (b[at] + 1) + (s[-1] - s[at]) ** 2 / (b[-1] - b[at] + 1) - s[-1] ** 2 / (b[-1] + 1)
                k = int(np.argmax(gain))
                if gain[k] > best:
                    best, feature[i], cut[i] = gain[k], j, (x[at[k]] + x[at[k] + 1]) / 2
        node[own] = 2 * i + 1 + (rows[own, feature[i]] > cut[i])
    leaf = node - inner
    value = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1e-3)
    return Tree(feature, cut, value)


@dataclass
class Boosted:
    trees: list[Tree]
    rate: float = 0.3

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of every row."""
        total = np.zeros(len(rows)) + sum(self.rate * tree.predict(rows) for tree in self.trees)
        return 1 / (1 + np.exp(-total))


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 30, depth: int = 3) -> Boosted:
    """Gradient boosting of the logistic loss: each tree corrects the ones before it."""
    model = Boosted([])
    for _ in range(trees):
        p = model.predict(rows)
        model.trees.append(grow(rows, labels - p, p * (1 - p) + 0.01, depth, np.arange(rows.shape[1])))
    return model


@dataclass
class Forest:
    trees: list[Tree]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The mean vote for every row, from 0 to 1."""
        return np.zeros(len(rows)) + sum(tree.predict(rows) for tree in self.trees) / len(self.trees)


def forest(rows: np.ndarray, labels: np.ndarray, trees: int = 30, depth: int = 5, seed: int = 1) -> Forest:
    """A random forest: every tree sees a resample of the rows and half of the features."""
    rng, grown = np.random.default_rng(seed), []
    for _ in range(trees):
        some = rng.integers(0, len(rows), len(rows))
        features = rng.permutation(rows.shape[1])[: (rows.shape[1] + 1) // 2]
        grown.append(grow(rows[some], labels[some].astype(float), np.ones(len(some)), depth, features))
    return Forest(grown)
