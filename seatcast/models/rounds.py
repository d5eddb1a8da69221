"""Boosting loop that trains multiple fits together, on in-memory or distributed data.

Fits that differ only in ``max_depth`` and ``gamma`` start as one *branch*. They share trees grown
with the least restrictive limits, prune them to their own limits, and fork only when the pruned
trees differ. Each branch's log-odds are stored with the rows, so no pass needs earlier trees.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple, Protocol

import numpy as np

from seatcast.models.early_stopping import LossCurve
from seatcast.models.growth import TreeGrower
from seatcast.models.histograms import SplitRequest, TreeTraversal
from seatcast.models.settings import ForestSettings
from seatcast.models.slices import Slice
from seatcast.models.trees import Trees, prune_trees, min_ancestor_gain


@dataclass(frozen=True, eq=False)
class Branch:
    """Fits, keyed by ID, that train on the same ``n_rows`` rows and have identical trees so far.

    ``rounds`` buffers the most recent trees, or is None if trees are not retained.
    """

    members: dict[int, ForestSettings]
    n_rows: int
    rounds: tuple[Trees, ...] | None
    n_rounds: int = 0
    losses: tuple[float, ...] = ()
    latest_nodes: int = 0

    @cached_property
    def key(self) -> int:
        return min(self.members)

    @cached_property
    def loosest(self) -> ForestSettings:
        max_depth = max(member.max_depth for member in self.members.values())
        gamma = min(member.gamma for member in self.members.values())
        return replace(self.members[self.key], max_depth=max_depth, gamma=gamma)

    @property
    def curve(self) -> LossCurve:
        return LossCurve(self.losses, self.loosest.patience)

    @property
    def is_at_its_best(self) -> bool:
        return self.curve.best >= len(self.losses) - 1

    @property
    def max_nodes(self) -> float:
        return np.inf if self.rounds is None else self.loosest.max_nodes

    @cached_property
    def is_overfull(self) -> bool:
        """Whether the buffered trees exceed ``max_nodes`` and must be flushed before continuing."""
        return sum(trees.n_nodes for trees in self.rounds or ()) > self.max_nodes

    @property
    def is_finished(self) -> bool:
        is_complete = self.n_rounds >= self.loosest.rounds
        return is_complete or self.curve.has_stopped or self.is_overfull

    @property
    def expected_nodes(self) -> int:
        """Node count of the latest round, or an upper bound for the first, given hessians <= 0.25."""
        settings = self.loosest
        max_leaves = min(
            2**settings.max_depth, self.n_rows / max(1, 4 * settings.min_child_weight)
        )
        return self.latest_nodes or settings.trees_per_round * max(
            1, 2 * int(max_leaves) - 1
        )


class BranchStep(NamedTuple):
    """Update that derives a branch from ``parent``: the new trees and their pruning limits."""

    parent: int
    parent_was_best: bool
    grown: Trees
    max_depth: int
    gamma: float

    def trees(self) -> Trees:
        within_depth = self.grown.depth <= self.max_depth
        return prune_trees(
            self.grown, within_depth & (min_ancestor_gain(self.grown) >= self.gamma)
        )

    def taken(self, rows: Slice) -> Slice:
        return rows.with_trees(self.trees(), self.parent_was_best)


class BranchRows(Protocol):
    """Interface to the rows of all branches, indexed by branch key."""

    def find_splits(self, requests: dict[int, SplitRequest]) -> dict[int, np.ndarray]:
        """Return the best split for each requested leaf."""

    def take(self, steps: dict[int, BranchStep]) -> dict[int, float]:
        """Create branches from their parents and return their mean validation losses, if any."""


class InMemoryRows:
    """Rows that fit in a single slice, so one task can train on them without distributed passes."""

    def __init__(self, rows: Slice):
        self.slices, self._walks = {rows.model: rows}, {}

    def find_splits(self, requests: dict[int, SplitRequest]) -> dict[int, np.ndarray]:
        for key in requests.keys() - self._walks:
            self._walks[key] = TreeTraversal(
                self.slices[key], requests[key].n_rows, remembers_all=True
            )
        return {
            key: self._walks[key].splits(request) for key, request in requests.items()
        }

    def take(self, steps: dict[int, BranchStep]) -> dict[int, float]:
        updated_slices = {
            key: step.taken(self.slices[step.parent]) for key, step in steps.items()
        }
        self.slices |= {
            key: rows._replace(model=key) for key, rows in updated_slices.items()
        }
        self._walks.clear()
        with_validation = (
            (key, rows) for key, rows in updated_slices.items() if rows.n_validation
        )
        return {
            key: rows.validation_loss() / rows.n_validation
            for key, rows in with_validation
        }


def boost(
    branches: Sequence[Branch], rows: BranchRows, n_features: int, nodes_at_once: int
) -> Iterator[Branch]:
    """Train and yield finished branches. Batches within the ``nodes_at_once`` budget share passes."""
    pending = list(branches)
    while pending:
        group, n_nodes = [], 0
        while pending and (
            not group or n_nodes + pending[-1].expected_nodes <= nodes_at_once
        ):
            n_nodes += pending[-1].expected_nodes
            group.append(pending.pop())
        for branch in add_round(group, rows, n_features):
            if branch.is_finished:
                yield branch
            else:
                pending.append(branch)


def add_round(
    group: Sequence[Branch], rows: BranchRows, n_features: int
) -> list[Branch]:
    """Run one boosting round for ``group`` and return the resulting branches."""
    growers = {
        branch.key: TreeGrower(branch.loosest, branch.n_rounds, n_features)
        for branch in group
    }
    while requests := {
        branch.key: growers[branch.key].request(branch.n_rows)
        for branch in group
        if not growers[branch.key].is_done
        and growers[branch.key].trees.n_nodes <= branch.max_nodes
    }:
        for key, splits in rows.find_splits(requests).items():
            growers[key].apply(splits)

    children = [
        pair for branch in group for pair in _part(branch, growers[branch.key].trees)
    ]
    losses = rows.take({branch.key: step for branch, step in children})
    return [
        (
            replace(branch, losses=(*branch.losses, losses[branch.key]))
            if losses
            else branch
        )
        for branch, _ in children
    ]


def _part(parent: Branch, unpruned: Trees) -> Iterator[tuple[Branch, BranchStep]]:
    """Fork a branch, grouping members by the strictest limits that reproduce their pruned trees."""
    min_gains = min_ancestor_gain(unpruned)
    members_by_limits = defaultdict(dict)
    for fit_id, settings in parent.members.items():
        gains_within_depth = min_gains[
            : unpruned.depth.searchsorted(settings.max_depth, "right")
        ]
        retained = np.flatnonzero(gains_within_depth >= settings.gamma)
        members_by_limits[
            unpruned.depth[retained[-1]], min_gains[retained].min(), len(retained)
        ][fit_id] = settings
    was_best = parent.is_at_its_best
    for (max_depth, gamma, n_nodes), members in members_by_limits.items():
        step = BranchStep(parent.key, was_best, unpruned, max_depth, gamma)
        rounds = None if parent.rounds is None else (*parent.rounds, step.trees())
        progress = parent.n_rounds + 1, parent.losses, n_nodes
        yield Branch(members, parent.n_rows, rounds, *progress), step
