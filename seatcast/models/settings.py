"""Hyperparameters and resource limits for the boosted forest."""

from __future__ import annotations

from dataclasses import dataclass

MAX_BINS = 256


@dataclass(frozen=True)
class ForestSettings:
    """Training configuration for the boosted forest.

    Each boosting round adds ``learning_rate`` times the mean of ``trees_per_round`` trees.
    Trees minimise the second-order logistic loss (Chen and Guestrin, 2016). For a node with
    gradient sum G and hessian sum H, the leaf value is ``-G / (H + leaf_penalty)`` and the
    structure score is ``G * G / (H + leaf_penalty)``. A split must improve the score by at least
    ``gamma``, and each child needs an H of at least ``min_child_weight``. Each tree samples
    ``row_fraction`` of the rows and ``tree_feature_fraction`` of the features, and each node
    samples ``node_feature_fraction`` of its tree's features. With a validation set, training stops
    early after ``patience`` consecutive rounds without an improvement in validation loss.

    Gains within a tolerance of 1e-9 are tied. The tolerance is relative to the maximum gain if
    ``relative_ties`` is set, and absolute otherwise. At most ``max_nodes`` tree nodes, about 50
    bytes each, are sent to executors at a time. A regular fit fails if it exceeds this limit; the
    best model from a search spills to storage instead.

    A search evaluates candidates on all rows, unless ``max_search_rows`` limits the training and
    validation sets to a random sample of at most that size each. The best candidate is refitted on
    all training rows, or on at most ``max_deep_fit_rows`` if its depth would let a single round
    exceed ``max_nodes``. With the defaults, this applies from depth 15, and the row cap keeps each
    round within the node limit.
    """

    rounds: int = 5
    learning_rate: float = 0.5
    trees_per_round: int = 96
    max_depth: int = 3
    max_bins: int = 48
    leaf_penalty: float = 1.0
    gamma: float = 0.0
    min_child_weight: float = 6.0
    row_fraction: float = 0.8
    tree_feature_fraction: float = 0.8
    node_feature_fraction: float = 0.8
    base_probability: float = 0.5
    patience: int = 20
    relative_ties: bool = True
    seed: int = 0
    max_nodes: int = 5_000_000
    max_search_rows: int | None = None
    max_deep_fit_rows: int = 625_000

    def __post_init__(self) -> None:
        for name in (
            "rounds",
            "learning_rate",
            "trees_per_round",
            "max_depth",
            "patience",
        ):
            self._require(name, getattr(self, name) > 0, "positive")
        if self.max_search_rows is not None:
            self._require("max_search_rows", self.max_search_rows > 0, "positive")
        self._require("max_deep_fit_rows", self.max_deep_fit_rows > 0, "positive")
        for name in ("leaf_penalty", "gamma", "min_child_weight", "seed"):
            self._require(name, getattr(self, name) >= 0, "at least 0")
        for name in ("row_fraction", "tree_feature_fraction", "node_feature_fraction"):
            self._require(name, 0 < getattr(self, name) <= 1, "above 0 and at most 1")
        self._require(
            "max_bins", 2 <= self.max_bins <= MAX_BINS, f"from 2 to {MAX_BINS}"
        )
        self._require(
            "base_probability", 0 < self.base_probability < 1, "between 0 and 1"
        )

    @property
    def is_deep(self) -> bool:
        """Whether a single boosting round can exceed ``max_nodes``, given enough rows."""
        return self.trees_per_round * (2 ** (self.max_depth + 1) - 1) > self.max_nodes

    def _require(self, name: str, is_valid: bool, expected: str) -> None:
        if not is_valid:
            raise ValueError(f"{name} must be {expected}, not {getattr(self, name)}")


# One tree per boosting round, with no row or feature subsampling.
UNSAMPLED = ForestSettings(
    trees_per_round=1, row_fraction=1, tree_feature_fraction=1, node_feature_fraction=1
)
