"""Exact Shapley values of a forest's log-odds (Lundberg, Erion and Lee, 2018).

A split on a feature outside the coalition follows both children, weighted by their cover. A leaf's
contribution to the coalition value is then its value times one factor per feature on its path: the
feature's cover fraction if it is excluded, otherwise 1 if the row satisfies its splits and 0 if
not. The Shapley values of such a product are integrals of polynomials, which Gauss-Legendre
quadrature evaluates exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from seatcast.models.forest import Forest
from seatcast.models.trees import LEAF, Trees
from seatcast.operators.matrices import map_vectors

TILE_ENTRIES = 1 << 18


class LeafPaths(NamedTuple):
    """Decision paths: one row per leaf, one column per path feature, padded with unused features.

    Samples with values in ``[low, high)`` reach the leaf. ``share`` is the fraction of the cover
    that follows the path at each feature's splits.
    """

    value: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


def base_margin(forest: Forest) -> float:
    """Return the SHAP base value: the expected log-odds when no feature is known."""
    round_paths = (
        _build_leaf_paths(trees, len(forest.features))
        for trees in forest.rounds.values()
    )
    return float(sum(paths.value @ paths.share.prod(axis=1) for paths in round_paths))


def shap_values(forest: Forest, vectors: Column) -> Column:
    """Return each feature's log-odds contribution over ``base_margin``. Vectors must be finite."""
    rounds = list(forest.rounds.values())
    width = len(forest.features)

    def explain_batch(matrix: np.ndarray) -> np.ndarray:
        totals = np.zeros(matrix.shape)
        for paths in (_build_leaf_paths(trees, width) for trees in rounds):
            step = max(1, TILE_ENTRIES // max(1, paths.feature.size))
            for start in range(0, len(matrix), step):
                totals[start : start + step] += _compute_contributions(
                    paths, matrix[start : start + step]
                )
        return totals

    return map_vectors(vectors, width, explain_batch)


def _compute_contributions(paths: LeafPaths, rows: np.ndarray) -> np.ndarray:
    values = rows[:, paths.feature]
    deltas = ((paths.low <= values) & (values < paths.high)) - paths.share
    points, weights = np.polynomial.legendre.leggauss(paths.feature.shape[1] // 2 + 1)
    integrals = np.zeros(deltas.shape)
    for point, weight in zip((points + 1) / 2, weights / 2, strict=True):
        factors = paths.share + point * deltas
        integrals += weight * factors.prod(axis=2, keepdims=True) / factors
    flat_indices = np.arange(len(rows))[:, None, None] * rows.shape[1] + paths.feature
    contributions = paths.value[:, None] * deltas * integrals
    return np.bincount(flat_indices.ravel(), contributions.ravel(), rows.size).reshape(
        rows.shape
    )


def _build_leaf_paths(trees: Trees, width: int) -> LeafPaths:
    low, high, share = (
        np.full((trees.n_nodes, width), fill) for fill in (-np.inf, np.inf, 1.0)
    )
    for depth in range(trees.depth[-1]):
        splits = np.flatnonzero((trees.depth == depth) & (trees.feature != LEAF))
        feature, threshold = trees.feature[splits], trees.threshold[splits]
        children = left, right = trees.right[splits] - 1, trees.right[splits]
        for child in children:
            if not np.all(trees.cover[child] > 0):
                raise ValueError(
                    "Only trees with a positive cover at every node can be explained"
                )
            low[child], high[child], share[child] = (
                low[splits],
                high[splits],
                share[splits],
            )
            share[child, feature] *= trees.cover[child] / (
                trees.cover[left] + trees.cover[right]
            )
        high[left, feature] = np.minimum(high[left, feature], threshold)
        low[right, feature] = np.maximum(low[right, feature], threshold)

    leaves = np.flatnonzero(trees.feature == LEAF)
    is_unused = np.isinf(low[leaves]) & np.isinf(high[leaves]) & (share[leaves] == 1)
    feature = is_unused.argsort(axis=1, kind="stable")[
        :, : np.sum(~is_unused, axis=1).max()
    ]
    path_arrays = (array[leaves[:, None], feature] for array in (low, high, share))
    return LeafPaths(trees.value[leaves], feature, *path_arrays)
