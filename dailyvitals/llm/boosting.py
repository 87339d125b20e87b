"""Small gradient-boosted trees for two classes, with monotonic constraints,
kept as flat numpy node arrays so that a whole batch is scored at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 48
TREES = 60
DEPTH = 4
RATE = 0.2
L2 = 1.0
LEAST_WEIGHT = 5.0


class Trees(NamedTuple):
    """Nodes of all trees. A node without children points to itself; rows with
    a value up to the threshold go left."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of the positive class for each row of features."""
        node = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        at = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            goes_left = rows[at, self.feature[node]] <= self.threshold[node]
            node = np.where(goes_left, self.left[node], self.right[node])
        return self.base + self.value[node].sum(axis=1)


def fit_trees(rows: np.ndarray, positive: np.ndarray, trends: np.ndarray) -> Trees:
    """Fit to labelled rows. `trends` has, per feature, 1 where a larger value
    may only raise the score, -1 where it may only lower it, else 0. Without
    rows of both classes the score is the same for every row."""
    positive = positive.astype(float)
    share = positive.mean() if len(positive) else 1.0
    base = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    if 0 < share < 1:
        quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
        cuts = [np.unique(np.quantile(column, quantiles)) for column in rows.T]
        binned = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T)], axis=1)
        score = np.full(len(rows), base)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-score))
            roots.append(len(nodes))
            grown = _grow(nodes, binned, cuts, chance - positive, chance * (1 - chance), trends)
            score += grown
    else:
        nodes.append([0, 0, 0, 0, 0])
    table = np.array(nodes, float)
    whole = table[:, [0, 2, 3]].astype(np.int64)
    return Trees(
        np.array(roots, np.int64), whole[:, 0], table[:, 1], whole[:, 1], whole[:, 2], table[:, 4], base
    )


def _grow(nodes, binned, cuts, slope, curve, trends) -> np.ndarray:
    """Add one tree to `nodes`; returns what it adds to each row's score."""
    added = np.zeros(len(binned))
    waiting = [(np.arange(len(binned)), 0, -np.inf, np.inf, _new_node(nodes))]
    while waiting:
        rows, depth, low, high, at = waiting.pop()
        split = _best_split(binned[rows], slope[rows], curve[rows], trends, low, high) if depth < DEPTH else None
        if split is None:
            best = -slope[rows].sum() / (curve[rows].sum() + L2)
            nodes[at][4] = RATE * float(np.clip(best, low, high))
            added[rows] = nodes[at][4]
            continue
        feature, cut, left_value, right_value = split
        goes_left = binned[rows, feature] <= cut
        left, right = _new_node(nodes), _new_node(nodes)
        nodes[at][:4] = [feature, cuts[feature][cut], left, right]
        middle = (left_value + right_value) / 2
        left_range = right_range = (low, high)
        if trends[feature] > 0:
            left_range, right_range = (low, middle), (middle, high)
        elif trends[feature] < 0:
            left_range, right_range = (middle, high), (low, middle)
        waiting.append((rows[goes_left], depth + 1, *left_range, left))
        waiting.append((rows[~goes_left], depth + 1, *right_range, right))
    return added


def _new_node(nodes: list[list[float]]) -> int:
    at = len(nodes)
    nodes.append([0, 0.0, at, at, 0.0])
    return at


def _best_split(binned, slope, curve, trends, low, high):
    """Feature, bin and child values with the largest gain, if there is one
    that keeps the trend of its feature."""
    best, found = 1e-6, None
    whole = slope.sum() ** 2 / (curve.sum() + L2)
    for feature, trend in enumerate(trends):
        g = np.cumsum(np.bincount(binned[:, feature], slope, BINS))[:-1]
        h = np.cumsum(np.bincount(binned[:, feature], curve, BINS))[:-1]
        g_right, h_right = slope.sum() - g, curve.sum() - h
        left = np.clip(-g / (h + L2), low, high)
        right = np.clip(-g_right / (h_right + L2), low, high)
        gain = g**2 / (h + L2) + g_right**2 / (h_right + L2) - whole
        allowed = (h >= LEAST_WEIGHT) & (h_right >= LEAST_WEIGHT) & (trend * (right - left) >= 0)
        gain = np.where(allowed, gain, 0)
        cut = int(gain.argmax())
        if gain[cut] > best:
            best, found = gain[cut], (feature, cut, left[cut], right[cut])
    return found
