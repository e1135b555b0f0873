"""Small gradient-boosted trees for dense features, with isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of fixed depth on binned features; ``levels`` and ``rates`` map margins to probabilities."""

    edges: list[np.ndarray]
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    base: float
    levels: np.ndarray
    rates: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        bins = binned(x, self.edges)
        return self.base + sum((leaves[descend(bins, splits, cuts)] for splits, cuts, leaves in self.trees), np.zeros(len(x)))

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.margins(x), self.levels, self.rates)


def binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(edges)], axis=1)


def descend(bins: np.ndarray, splits: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The leaf of every row: node i has the children 2i + 1 and 2i + 2."""
    node = np.zeros(len(bins), dtype=np.int64)
    rows = np.arange(len(bins))
    for _ in range(int(np.log2(len(splits) + 1))):
        node = 2 * node + 1 + (bins[rows, splits[node]] > cuts[node])
    return node - len(splits)


def _grow(bins, gradient, hessian, depth, n_bins, shrink, ridge=1.0):
    inner = 2**depth - 1
    splits, cuts = np.zeros(inner, dtype=np.int64), np.full(inner, n_bins)
    node = np.zeros(len(bins), dtype=np.int64)
    for at in range(inner):
        own = np.flatnonzero(node == at)
        best = 1e-6
        for i in range(bins.shape[1]) if len(own) else ():
            g = np.cumsum(np.bincount(bins[own, i], gradient[own], n_bins))
            h = np.cumsum(np.bincount(bins[own, i], hessian[own], n_bins))
            gain = g**2 / (h + ridge) + (g[-1] - g) ** 2 / (h[-1] - h + ridge) - g[-1] ** 2 / (h[-1] + ridge)
            gain[(h < 0.5) | (h[-1] - h < 0.5)] = 0
            if gain.max() > best:
                best, splits[at], cuts[at] = gain.max(), i, gain.argmax()
        node[own] = 2 * at + 1 + (bins[own, splits[at]] > cuts[at])
    leaf = node - inner
    g, h = (np.bincount(leaf, v, inner + 1) for v in (gradient, hessian))
    return splits, cuts, shrink * g / (h + ridge)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing rates over ascending scores by pooling adjacent violators."""
    order = np.argsort(scores, kind="stable")
    pools: list[list[float]] = []
    for s, y in zip(scores[order], labels[order]):
        pools.append([s, s, float(y), 1.0])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            low, high = pools[-2], pools.pop()
            pools[-1] = [low[0], high[1], low[2] + high[2], low[3] + high[3]]
    ends = np.array([v for p in pools for v in p[:2]])
    # One row of each label per pool keeps rates off 0 and 1, so that scores beyond the pools still rank.
    rates = np.array([(p[2] + 0.5) / (p[3] + 1) for p in pools for _ in "ab"])
    return ends, np.maximum.accumulate(rates)


def boost(x: np.ndarray, y: np.ndarray, trees: int, depth: int, shrink: float, n_bins: int) -> BoostedTrees:
    """Boosted log-loss trees without calibration."""
    quantiles = np.linspace(0, 1, n_bins)[1:-1]
    edges = [np.unique(np.quantile(x[:, i], quantiles)) for i in range(x.shape[1])]
    # A feature that is zero nearly everywhere still gets a cut above zero.
    edges = [np.unique(np.append(e, [1e-12, *np.quantile(c[c > 0], [0.25, 0.5, 0.75])])) if (c > 0).any() else e for e, c in zip(edges, x.T)]
    bins, n = binned(x, edges), max(len(e) for e in edges) + 1
    rate = (y.sum() + 0.5) / (len(y) + 1)
    model = BoostedTrees(edges, [], float(np.log(rate / (1 - rate))), np.zeros(1), np.zeros(1))
    margin = np.full(len(y), model.base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        tree = _grow(bins, y - p, p * (1 - p), depth, n, shrink)
        model.trees.append(tree)
        margin += tree[2][descend(bins, tree[0], tree[1])]
    return model


def fit(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, shrink: float = 0.2, n_bins: int = 32, folds: int = 5
) -> BoostedTrees:
    """Trees learnt from all rows, calibrated on margins that each row gets from trees learnt without its fold.

    With fewer than ten rows of a label, the trees are calibrated on the rows they
    learnt from. With one label only, every row gets a rate near that label.
    """
    y = y.astype(float)
    model = boost(x, y, trees, depth, shrink, n_bins)
    margins = model.margins(x)
    if min(y.sum(), (1 - y).sum()) >= 10:
        fold = np.arange(len(y)) % folds
        for k in range(folds):
            own = fold == k
            margins[own] = boost(x[~own], y[~own], trees, depth, shrink, n_bins).margins(x[own])
    model.levels, model.rates = isotonic(margins, y)
    return model
