"""Build gradient histograms by open leaf, feature and bin, and find one tree level's best splits.

Each task aggregates its block of rows and emits only the non-empty cells. These partial histograms
are shuffled by *shard*, a bounded range of leaves. Each shard's final reducer selects the splits
for its leaves, and only those splits are collected to the driver. Rows are never shuffled. Row
sampling is determined by a hash of the row and the tree.

Each gradient and its hessian are packed into one complex number, so a single scatter-add handles
both. They are quantized to a grid on which floating-point sums are exact, which makes the trees
independent of row partitioning and task retries.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import iadd
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from seatcast.models.blocks import read_blocks
from seatcast.models.slices import Slice
from seatcast.models.trees import LEAF, Trees, logistic
from seatcast.operators.reduction import reduce_arrays

SHARD_CELLS = 1 << 17
PAIRS_PER_TILE = 1 << 17
# Trees share a histogram only if it fits in the CPU cache and there are enough rows to fill it.
MAX_JOINT_CELLS = 1 << 15
MAX_JOINT_TREES = 8
MIN_JOINT_ROWS = 1 << 14
GAIN_TOLERANCE = 1e-9

FILLED_CELL = np.dtype([("cell", "i4"), ("sum", "c16")])
# The best split of a node: its feature, the last bin that goes left, and the gradient sums.
SPLIT = np.dtype(
    [
        ("feature", "i4"),
        ("bin", "i4"),
        ("gain", "f8"),
        ("left", "c16"),
        ("total", "c16"),
    ]
)


class SplitRule(NamedTuple):
    """Constraints and scoring parameters for candidate splits."""

    n_bins: int
    leaf_penalty: float
    min_child_weight: float
    relative_ties: bool


class RowSampler(NamedTuple):
    """Samples rows for each tree by multiplicative hashing, with one odd multiplier per tree."""

    factors: np.ndarray
    fraction: float

    def drawn(self, trees: slice, row_hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the sampled rows for each tree."""
        return self.factors[trees, None] * row_hashes <= max(
            0, int(self.fraction * 2**64) - 1
        )


class SplitRequest(NamedTuple):
    """The ``leaves`` to split at one model's deepest level, ordered by tree.

    ``features`` has one row per leaf, listing its candidate features.
    """

    trees: Trees
    leaves: np.ndarray
    features: np.ndarray
    sampling: RowSampler
    n_rows: int
    rule: SplitRule


class LeafShard(NamedTuple):
    """A range of leaves within one tile of trees that are aggregated and evaluated together."""

    tile: range
    leaves: slice
    n_cells: int
    is_joint: bool


def find_splits(
    waves: Sequence[DataFrame],
    requests: dict[int, SplitRequest],
    n_slices: int,
    n_blocks: int,
) -> dict[int, np.ndarray]:
    """Return each requested leaf's best ``SPLIT``, by model. Gain is -inf if no split is valid."""
    shards = [
        (model, s)
        for model, request in requests.items()
        for s in _plan_shards(request, n_slices)
    ]
    keys_by_model = defaultdict(list)
    for key, (model, _) in enumerate(shards):
        keys_by_model[model].append(key)

    def build_partial_histograms(batches):
        for block in read_blocks(batches):
            request, keys = requests[block.model], keys_by_model[block.model]
            traversals = [
                TreeTraversal(rows, request.n_rows, remembers_all=False)
                for rows in block.slices
            ]
            for key in keys:
                _, shard = shards[key]
                if block.owns(keys[0] + shard.tile.start // len(shard.tile)):
                    histogram = reduce(
                        iadd,
                        (traversal.sums(request, shard) for traversal in traversals),
                    )
                    yield key, block.number, _to_sparse(histogram)

    def find_shard_splits(key: int, cells: np.ndarray) -> np.ndarray:
        model, shard = shards[key]
        return _find_best_splits(
            _to_dense([cells], shard.n_cells), requests[model], shard
        )

    def estimate_max_bytes(request: SplitRequest, shard: LeafShard) -> int:
        max_entries = (
            len(shard.tile)
            * request.features.shape[1]
            * (request.n_rows // n_blocks + 1)
        )
        return FILLED_CELL.itemsize * min(shard.n_cells, max_entries)

    sizes = [estimate_max_bytes(requests[model], shard) for model, shard in shards]
    splits = {
        model: np.zeros(len(request.leaves), SPLIT)
        for model, request in requests.items()
    }
    first_wave, *later_waves = waves
    splits_by_key = reduce_arrays(
        first_wave,
        build_partial_histograms,
        _merge_histograms,
        sizes,
        n_blocks,
        find_shard_splits,
        True,
        later_waves,
    )
    for key, shard_splits in splits_by_key.items():
        model, shard = shards[key]
        splits[model][shard.leaves] = shard_splits
    return splits


class TreeTraversal:
    """Routes a slice's sampled rows through the trees being grown in one boosting round.

    Caches the current node of each (row, tree) pair, for all tiles of trees or only the latest.
    """

    def __init__(self, rows: Slice, n_rows: int, remembers_all: bool):
        train_rows = slice(len(rows.draws))
        self.draws = rows.draws
        self.bins = rows.bins[:, train_rows].ravel()
        self.gradients = _compute_gradients(
            rows.margins[train_rows], rows.labels[train_rows], n_rows
        )
        self.remembers_all = remembers_all
        self._reached: dict[range, tuple[int, np.ndarray, np.ndarray]] = {}

    def splits(self, request: SplitRequest) -> np.ndarray:
        """Find the best splits locally, matching ``find_splits`` for a single-slice model."""
        shards = _plan_shards(request, n_slices=1)
        return np.concatenate(
            [
                _find_best_splits(self.sums(request, shard), request, shard)
                for shard in shards
            ]
        )

    def sums(self, request: SplitRequest, shard: LeafShard) -> np.ndarray:
        """Return a shard's flat histogram, ordered by the leaf's feature slot, leaf and bin."""
        if shard.is_joint:
            return self._joint_sums(request, shard)
        row, node = self._pairs(request, shard.tile)
        leaves = request.leaves[shard.leaves]
        features = request.features[shard.leaves]
        leaf_lookup = np.full(leaves[-1] - leaves[0] + 3, -1)
        leaf_lookup[leaves - leaves[0] + 1] = np.arange(len(leaves))
        leaf = leaf_lookup.take(node - (leaves[0] - 1), mode="clip")
        in_shard = np.flatnonzero(leaf >= 0)
        row = row.take(in_shard)
        leaf = leaf.take(in_shard)

        weights = self.gradients.take(row)
        cell_offsets = leaf * request.rule.n_bins
        histogram = np.zeros(
            (features.shape[1], len(leaves) * request.rule.n_bins), np.complex128
        )
        for cells, feature_offsets in zip(
            histogram, features.T * np.int64(len(self.draws)), strict=True
        ):
            np.add.at(
                cells,
                cell_offsets + self.bins.take(feature_offsets.take(leaf) + row),
                weights,
            )
        return histogram.ravel()

    def _joint_sums(self, request: SplitRequest, shard: LeafShard) -> np.ndarray:
        """Compute ``sums`` jointly for the shard's trees, adding each row once per feature."""
        features = request.features[shard.leaves]
        n_bins = request.rule.n_bins
        combination, membership = self._combinations(
            request, request.leaves[shard.leaves]
        )
        cell_offsets = combination.astype(np.intp) * n_bins
        joint_histogram = np.empty((membership.shape[1], n_bins), np.complex128)
        histogram = np.empty((*features.T.shape, n_bins), np.complex128)
        for feature in np.unique(features):
            joint_histogram.fill(0)
            np.add.at(
                joint_histogram.ravel(),
                cell_offsets + self._line(feature),
                self.gradients,
            )
            leaf, feature_slot = np.nonzero(features == feature)
            histogram[feature_slot, leaf] = (
                membership[leaf] @ joint_histogram.view(np.float64)
            ).view(np.complex128)
        return histogram.ravel()

    def _combinations(
        self, request: SplitRequest, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's leaf combination and a leaf-by-combination membership matrix.

        A combination is a mixed-radix number with one digit per tree. The digit is 0 if the row is
        in none of that tree's ``leaves``.
        """
        trees, n_leaves = np.unique(request.trees.tree[leaves], return_counts=True)
        digits = np.indices(n_leaves + 1).reshape(len(trees), -1)
        combination = np.zeros(len(self.draws), np.uint16)
        membership = []
        for tree, count, digit in zip(trees, n_leaves, digits, strict=True):
            (sample_mask,) = request.sampling.drawn(slice(tree, tree + 1), self.draws)
            leaf_masks = dict(self._descend(request.trees, tree, sample_mask))
            combination *= np.uint16(count + 1)
            for leaf_code, leaf in enumerate(
                leaves[request.trees.tree[leaves] == tree], start=1
            ):
                combination += leaf_masks[leaf].view(np.uint8) * np.uint8(leaf_code)
                membership.append(digit == leaf_code)
        return combination, np.array(membership, np.float64)

    def _descend(
        self, trees: Trees, node: int, row_mask: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each leaf under ``node`` with a mask of the rows in ``row_mask`` that reach it."""
        if trees.feature[node] == LEAF:
            yield node, row_mask
        else:
            left_mask = row_mask & (
                self._line(trees.feature[node]) < int(trees.threshold[node])
            )
            yield from self._descend(trees, trees.right[node] - 1, left_mask)
            yield from self._descend(trees, trees.right[node], row_mask ^ left_mask)

    def _line(self, feature: int) -> np.ndarray:
        start = int(feature) * len(self.draws)
        return self.bins[start : start + len(self.draws)]

    def _pairs(
        self, request: SplitRequest, tile: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row and node indices for a tile's (row, tree) pairs at the deepest level."""
        if tile not in self._reached:
            if not self.remembers_all:
                self._reached.clear()
            tree, row = np.nonzero(
                request.sampling.drawn(slice(tile.start, tile.stop), self.draws)
            )
            self._reached[tile] = 0, row, tree + tile.start
        (depth, row, node), trees = self._reached[tile], request.trees
        for _ in range(depth, trees.depth[-1]):
            feature = trees.feature.take(node)
            if not (is_internal := feature != LEAF).all():
                row = row[is_internal]
                node = node[is_internal]
                feature = feature[is_internal]
            values = self.bins.take(feature * np.int64(len(self.draws)) + row)
            node = trees.right.take(node) - (values < trees.threshold.take(node))
        self._reached[tile] = trees.depth[-1], row, node
        return row, node


def _plan_shards(request: SplitRequest, n_slices: int) -> list[LeafShard]:
    n_joint = _n_joint_trees(request, request.n_rows // n_slices)
    is_joint = n_joint > 1
    trees_per_tile = (
        n_joint
        if is_joint
        else max(1, PAIRS_PER_TILE * n_slices // max(1, request.n_rows))
    )
    tile_bounds = range(
        0, len(request.sampling.factors) + trees_per_tile, trees_per_tile
    )
    leaf_bounds = request.trees.tree[request.leaves].searchsorted(tile_bounds).tolist()
    cells_per_leaf = request.features.shape[1] * request.rule.n_bins
    leaves_per_shard = max(1, SHARD_CELLS // cells_per_leaf)
    shards = []
    for tile, (leaf_start, leaf_stop) in zip(
        pairwise(tile_bounds), pairwise(leaf_bounds), strict=True
    ):
        for start in range(leaf_start, leaf_stop, leaves_per_shard):
            n_leaves = min(leaves_per_shard, leaf_stop - start)
            leaves = slice(start, start + n_leaves)
            shards.append(
                LeafShard(range(*tile), leaves, n_leaves * cells_per_leaf, is_joint)
            )
    return shards


def _n_joint_trees(request: SplitRequest, rows_per_slice: int) -> int:
    """Return how many trees can share a histogram over all combinations of their deepest leaves."""
    if rows_per_slice < MIN_JOINT_ROWS:
        return 0
    max_combinations = min(MAX_JOINT_CELLS, rows_per_slice / 2) / request.rule.n_bins
    return min(
        MAX_JOINT_TREES,
        int(math.log(max_combinations, 2 ** int(request.trees.depth[-1]) + 1)),
    )


def _to_sparse(histogram: np.ndarray) -> np.ndarray:
    nonempty = np.flatnonzero(histogram.imag > 0)
    cells = np.empty(len(nonempty), FILLED_CELL)
    cells["cell"], cells["sum"] = nonempty, histogram[nonempty]
    return cells


def _to_dense(parts: Sequence[np.ndarray], n_cells: int) -> np.ndarray:
    histogram = np.zeros(n_cells, np.complex128)
    for cells in parts:
        histogram[cells["cell"]] += cells["sum"]
    return histogram


def _merge_histograms(parts: list[np.ndarray]) -> np.ndarray:
    return _to_sparse(
        _to_dense(parts, 1 + max(cells["cell"].max(initial=0) for cells in parts))
    )


def _compute_gradients(
    margins: np.ndarray, labels: np.ndarray, n_rows: int
) -> np.ndarray:
    """Compute logistic loss gradients and hessians on the finest grid that keeps sums exact."""
    grid_step = 2.0 ** (n_rows.bit_length() - 53)
    probability = logistic(margins)
    gradient = np.rint((probability - labels) / grid_step)
    hessian = np.maximum(np.rint(probability * (1 - probability) / grid_step), 1)
    return (gradient + 1j * hessian) * grid_step


def _find_best_splits(
    histogram: np.ndarray, request: SplitRequest, shard: LeafShard
) -> np.ndarray:
    """Return each leaf's highest-gain valid split. Break ties by first feature, then lowest bin."""
    features = request.features[shard.leaves]
    rule = request.rule

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums.real**2 / (sums.imag + rule.leaf_penalty)

    leaf = np.arange(len(features))
    left = histogram.reshape(-1, len(leaf), rule.n_bins).cumsum(axis=2)
    total = left[0, :, -1]
    min_hessian = np.minimum(left.imag, total.imag[:, None] - left.imag).ravel()
    # Skip empty bins: splitting after one is no better than splitting before it.
    candidates = np.flatnonzero(
        (min_hessian > 0)
        & (min_hessian >= rule.min_child_weight)
        & (histogram.imag > 0)
    )
    left_sums = left.take(candidates)
    parent_sums = total.take(candidates // rule.n_bins, mode="wrap")
    gains = np.full(left.shape, -np.inf)
    gains.put(
        candidates,
        score_leaf(left_sums)
        + score_leaf(parent_sums - left_sums)
        - score_leaf(parent_sums),
    )

    gains = gains.transpose(1, 0, 2).reshape(len(leaf), -1)
    max_gain = gains.max(axis=1, keepdims=True)
    tolerance = GAIN_TOLERANCE * (np.abs(max_gain) if rule.relative_ties else 1)
    best_index = (gains >= max_gain - tolerance).argmax(axis=1)
    feature_slot, last_bin = np.divmod(best_index, rule.n_bins)

    splits = np.empty(len(leaf), SPLIT)
    splits["feature"] = features[leaf, feature_slot]
    splits["bin"] = last_bin
    splits["gain"] = gains[leaf, best_index]
    splits["left"] = left[feature_slot, leaf, last_bin]
    splits["total"] = total
    return splits
