"""The trees of one boosting round, stored as flat arrays for vectorized traversal."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from seatcast.operators.metrics import MIN_PROBABILITY

LEAF = -1
NODE = np.dtype("i4, i4, i4, f8, i8, f8, f8, f8")
TILE_PAIRS = 1 << 16
TOP_LEVELS = 5


class Trees(NamedTuple):
    """Arrays with one entry per node, in level order across all trees, so the roots come first.

    A split's children are at ``right - 1`` and ``right``. Values below ``threshold`` go left and
    all others go right. A leaf has feature ``LEAF``, threshold ``-inf`` and its own index as
    ``right``, so traversing past it is a no-op. ``value`` is what the node would add to the margin
    as a leaf, and ``cover`` is the summed hessian of its training rows.
    """

    tree: np.ndarray
    depth: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    right: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    cover: np.ndarray

    @property
    def n_nodes(self) -> int:
        return len(self.tree)

    @property
    def n_trees(self) -> int:
        return int(np.searchsorted(self.depth, 1))

    def to_bytes(self) -> bytes:
        return np.rec.fromarrays(self, NODE).tobytes()

    @classmethod
    def from_bytes(cls, buffer: bytes) -> Trees:
        nodes = np.frombuffer(buffer, NODE)
        return cls(*(nodes[name].copy() for name in NODE.names))


def make_leaf_level(
    first_index: int, tree: np.ndarray, depth: int, value: np.ndarray, cover: np.ndarray
) -> Trees:
    """Create a level of leaves with node indices starting at ``first_index``."""
    n_leaves = len(tree)
    return Trees(
        tree=tree,
        depth=np.full(n_leaves, depth, np.int32),
        feature=np.full(n_leaves, LEAF, np.int32),
        threshold=np.full(n_leaves, -np.inf),
        right=np.arange(first_index, first_index + n_leaves),
        value=value,
        gain=np.full(n_leaves, np.nan),
        cover=cover,
    )


def stack_levels(*levels: Trees) -> Trees:
    """Concatenate consecutive levels into one set of trees."""
    return Trees(*map(np.concatenate, zip(*levels, strict=True)))


def min_ancestor_gain(trees: Trees) -> np.ndarray:
    """Return the minimum split gain among each node's ancestors."""
    min_gain = np.full(trees.n_nodes, np.inf)
    for depth in range(trees.depth[-1]):
        splits = np.flatnonzero((trees.depth == depth) & (trees.feature != LEAF))
        right = trees.right[splits]
        min_gain[right] = min_gain[right - 1] = np.minimum(
            min_gain[splits], trees.gain[splits]
        )
    return min_gain


def prune_trees(trees: Trees, keep_mask: np.ndarray) -> Trees:
    """Keep only the nodes in ``keep_mask``. A split whose children are pruned becomes a leaf."""
    is_split = (trees.feature != LEAF) & keep_mask[trees.right]
    new_index = np.cumsum(keep_mask) - 1
    reindexed = trees._replace(
        feature=np.where(is_split, trees.feature, LEAF),
        threshold=np.where(is_split, trees.threshold, -np.inf),
        right=np.where(is_split, new_index[trees.right], new_index),
        gain=np.where(is_split, trees.gain, np.nan),
    )
    return Trees(*(field[keep_mask] for field in reindexed))


def add_leaf_values(
    trees: Trees, feature_matrix: np.ndarray, margins: np.ndarray
) -> None:
    """Add each tree's leaf value to ``margins`` in place, summing in the same order for all rows.

    ``feature_matrix`` has shape (features, rows) and is processed in tiles that fit the CPU cache.
    """
    depth = int(trees.depth[-1])
    traverse_top = _build_top_traversal(trees, min(depth, TOP_LEVELS))
    tile_size = max(1, TILE_PAIRS // trees.n_trees)
    for start in range(0, len(margins), tile_size):
        rows = slice(start, start + tile_size)
        tile = np.ascontiguousarray(feature_matrix[:, rows])
        tile_margins = margins[rows]
        node = traverse_top(tile)
        row_indices = np.arange(len(tile_margins))
        for _ in range(depth - TOP_LEVELS):
            values = tile.take(
                trees.feature.take(node) * len(row_indices) + row_indices
            )
            node = trees.right.take(node) - (values < trees.threshold.take(node))
        for values in trees.value.take(node):
            tile_margins += values


def _build_top_traversal(
    trees: Trees, n_levels: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps a tile to each row's node in each tree after ``n_levels`` steps.

    The top levels have few nodes and even fewer distinct split conditions. Evaluating them all for
    every row and selecting with byte arithmetic is several times faster than per-row traversal.
    """
    levels = [np.arange(trees.n_trees)[None]]
    for _ in range(n_levels):
        right = trees.right[levels[-1]]
        levels.append(
            np.concatenate([right, right - (trees.feature[levels[-1]] != LEAF)])
        )
    end_nodes = levels.pop().T.copy()
    tree_offsets = np.arange(0, end_nodes.size, 2**n_levels)[:, None]

    top = slice(np.searchsorted(trees.depth, n_levels))
    splits = (
        np.column_stack([trees.feature[top], trees.threshold[top]])
        .view(np.complex128)
        .ravel()
    )
    _, distinct, node_to_split = np.unique(
        splits, return_index=True, return_inverse=True
    )

    def traverse(tile: np.ndarray) -> np.ndarray:
        goes_left = (
            tile[trees.feature[distinct]] < trees.threshold[distinct, None]
        ).view(np.uint8)
        end_index = np.arange(2**n_levels, dtype=np.uint8)[:, None, None]
        for nodes in reversed(levels):
            if_right = end_index[: len(nodes)]
            if_left = end_index[len(nodes) :]
            end_index = if_right + goes_left[node_to_split[nodes]] * (
                if_left - if_right
            )
        return end_nodes.take(tree_offsets + end_index[0])

    return traverse


def logistic(margins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def summed_log_loss(margins: np.ndarray, is_positive: np.ndarray) -> float:
    probability = logistic(margins)
    likelihood = np.where(is_positive, probability, 1 - probability)
    return -float(np.log(np.maximum(likelihood, MIN_PROBABILITY)).sum())
