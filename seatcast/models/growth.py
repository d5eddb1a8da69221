"""Level-wise tree growth for a single boosting round."""

from __future__ import annotations

import numpy as np

from seatcast.models.histograms import SplitRequest, RowSampler, SplitRule
from seatcast.models.settings import ForestSettings
from seatcast.models.trees import make_leaf_level, stack_levels


class TreeGrower:
    """Grows trees by requesting and applying splits until no open (splittable) leaves remain.

    Thresholds are bin indices. All sampling is determined by the seed, the boosting round, the
    tree and the path to the node, so growing a deeper tree and pruning it gives exactly the same
    result as growing it with stricter limits.
    """

    def __init__(self, settings: ForestSettings, boost_round: int, n_features: int):
        self.settings = settings
        n_trees = settings.trees_per_round
        rng = np.random.default_rng([settings.seed, boost_round])
        hash_factors = rng.integers(2**64, size=n_trees, dtype=np.uint64) | np.uint64(1)
        self.sampling = RowSampler(hash_factors, settings.row_fraction)
        shuffled_features = rng.random((n_trees, n_features)).argsort(axis=1)
        self.tree_features = _leading_columns(
            shuffled_features, settings.tree_feature_fraction
        ).astype(np.int32)

        self.open_nodes = np.arange(n_trees, dtype=np.int32)
        self.node_seeds = rng.integers(2**64, size=n_trees, dtype=np.uint64)
        self.trees = make_leaf_level(
            0, self.open_nodes, 0, np.zeros(n_trees), np.zeros(n_trees)
        )

    @property
    def is_done(self) -> bool:
        return not len(self.open_nodes)

    def request(self, n_rows: int) -> SplitRequest:
        """Build the split request for the next pass, sampling features for each open leaf."""
        settings = self.settings
        tree_ids = self.trees.tree[self.open_nodes]
        candidate_features = self.tree_features[tree_ids]
        sort_keys = _mix64(
            self.node_seeds[:, None] + candidate_features.astype(np.uint64)
        )
        sampled_indices = _leading_columns(
            sort_keys.argsort(axis=1), settings.node_feature_fraction
        )
        return SplitRequest(
            trees=self.trees,
            leaves=self.open_nodes,
            features=np.sort(
                np.take_along_axis(candidate_features, sampled_indices, axis=1)
            ),
            sampling=self.sampling,
            n_rows=n_rows,
            rule=SplitRule(
                settings.max_bins,
                settings.leaf_penalty,
                settings.min_child_weight,
                settings.relative_ties,
            ),
        )

    def apply(self, splits: np.ndarray) -> None:
        """Apply the splits with sufficient gain and mark splittable children as open."""
        settings, trees = self.settings, self.trees
        trees.value[self.open_nodes] = self._leaf_value(splits["total"])
        trees.cover[self.open_nodes] = splits["total"].imag

        accepted = (splits["gain"] > 0) & (splits["gain"] >= settings.gamma)
        parents = self.open_nodes[accepted]
        splits = splits[accepted]
        children = trees.n_nodes + np.arange(2 * len(parents))
        trees.feature[parents] = splits["feature"]
        trees.threshold[parents] = splits["bin"] + 1
        trees.gain[parents] = splits["gain"]
        trees.right[parents] = children[1::2]

        child_sums = np.column_stack(
            [splits["left"], splits["total"] - splits["left"]]
        ).ravel()
        depth = trees.depth[-1] + 1
        level = make_leaf_level(
            trees.n_nodes,
            trees.tree[parents].repeat(2),
            depth,
            self._leaf_value(child_sums),
            child_sums.imag,
        )
        self.trees = stack_levels(trees, level)

        seeds = _mix64(
            self.node_seeds[accepted, None] - np.array([1, 2], np.uint64)
        ).ravel()
        can_split = (depth < settings.max_depth) & (
            child_sums.imag >= 2 * settings.min_child_weight
        )
        self.open_nodes, self.node_seeds = children[can_split], seeds[can_split]

    def _leaf_value(self, sums: np.ndarray) -> np.ndarray:
        weight = sums.imag + self.settings.leaf_penalty
        newton_step = np.divide(
            0 - sums.real, weight, out=np.zeros(len(sums)), where=weight > 0
        )
        return newton_step * (
            self.settings.learning_rate / self.settings.trees_per_round
        )


def _leading_columns(matrix: np.ndarray, fraction: float) -> np.ndarray:
    """Return the first ``fraction`` of the columns, rounding down but keeping at least one."""
    return matrix[:, : max(1, int(round(fraction * matrix.shape[1], 6)))]


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser (Steele, Lea and Flood, 2014)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
