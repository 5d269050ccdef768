"""Gradient-boosted trees for a yes-or-no label, with monotonic constraints, kept as flat node arrays.

Every tree is complete to a fixed depth: node ``i`` has the children ``2i + 1``
and ``2i + 2``, so a tree is two arrays, the feature and threshold of each inner
node, and one array of leaf values.  Scoring moves all rows down one level at
a time with array look-ups.  A node that does not split sends all rows left.

A constrained feature may only raise (+1) or lower (-1) the score as it grows:
splits against it are refused, and the values on both sides of a split stay on
their side of its middle further down.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    base: float
    features: np.ndarray  # tree x inner node
    thresholds: np.ndarray  # tree x inner node; rows above it go right
    leaves: np.ndarray  # tree x leaf

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of a yes for each row of ``x``."""
        out = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            at = np.zeros(len(x), dtype=np.int64)
            while inner and at.size and at[0] < inner:
                at = 2 * at + 1 + (x[rows, features[at]] > thresholds[at])
            out += leaves[at - inner]
        return out


def fit(x: np.ndarray, y: np.ndarray, constraints: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2,
        ridge: float = 1.0, least_rows: int = 10) -> Trees:
    """Trees for the 0/1 labels ``y``; without rows or with one label only, a constant close to it."""
    share = (y.sum() + 1) / (len(y) + 2)
    inner = 2**depth - 1
    model = Trees(float(np.log(share / (1 - share))), np.zeros((0, inner), np.int64), np.zeros((0, inner)),
                  np.zeros((0, inner + 1)))
    if not 0 < y.sum() < len(y):
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T, strict=True)])
    grown, margin = [], np.full(len(y), model.base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        tree, at = grow(binned, cuts, p - y, p * (1 - p), constraints, depth, ridge, least_rows)
        grown.append(tree)
        margin += rate * tree[2][at]
    features, thresholds, leaves = (np.stack(part) for part in zip(*grown, strict=True))
    return Trees(model.base, features, thresholds, rate * leaves)


def grow(binned: np.ndarray, cuts: list[np.ndarray], slope: np.ndarray, bend: np.ndarray, constraints: list[int],
         depth: int, ridge: float, least_rows: int) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """One tree fitted to first and second derivatives of the loss, and the leaf of each row."""
    inner = 2**depth - 1
    features, thresholds = np.zeros(inner, np.int64), np.full(inner, np.inf)
    limits = np.full((2 * inner + 1, 2), (-np.inf, np.inf))
    at = np.zeros(binned.shape[1], dtype=np.int64)
    for node in range(inner):
        rows = np.flatnonzero(at == node)
        limits[2 * node + 1] = limits[2 * node + 2] = limits[node]
        best = best_split(binned[:, rows], cuts, slope[rows], bend[rows], constraints, limits[node], ridge, least_rows)
        right = np.zeros(len(rows), dtype=np.int64)
        if best:
            feature, cut, middle = best
            features[node], thresholds[node] = feature, cuts[feature][cut]
            right += binned[feature, rows] > cut
            if constraints[feature]:
                lower, upper = (2 * node + 1, 2 * node + 2)[::constraints[feature]]
                limits[lower, 1] = limits[upper, 0] = middle
        at[rows] = 2 * node + 1 + right
    leaf = at - inner
    total, weight = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, bend, inner + 1)
    return (features, thresholds, np.clip(-total / (weight + ridge), *limits[inner:].T)), leaf


def best_split(binned: np.ndarray, cuts: list[np.ndarray], slope: np.ndarray, bend: np.ndarray, constraints: list[int],
               limits: np.ndarray, ridge: float, least_rows: int) -> tuple[int, int, float] | None:
    """(feature, cut, middle of both sides' values) of the split that lowers the loss most."""
    def gain(total: np.ndarray, weight: np.ndarray, value: np.ndarray) -> np.ndarray:
        return -(total * value + 0.5 * (weight + ridge) * value**2)

    total, weight = slope.sum(), bend.sum()
    least, best = gain(total, weight, np.clip(-total / (weight + ridge), *limits)) + 1e-6, None
    for feature, column in enumerate(binned):
        size = len(cuts[feature]) + 1
        sums = [np.cumsum(np.bincount(column, w, size))[:-1] for w in (slope, bend, np.ones(len(column)))]
        left = np.clip(-sums[0] / (sums[1] + ridge), *limits)
        right = np.clip(-(total - sums[0]) / (weight - sums[1] + ridge), *limits)
        gains = gain(sums[0], sums[1], left) + gain(total - sums[0], weight - sums[1], right)
        allowed = (sums[2] >= least_rows) & (len(column) - sums[2] >= least_rows) & (constraints[feature] * (right - left) >= 0)
        gains = np.where(allowed, gains, -np.inf)
        if len(gains) and gains.max() > least:
            cut = int(gains.argmax())
            least, best = gains[cut], (feature, cut, float(left[cut] + right[cut]) / 2)
    return best
