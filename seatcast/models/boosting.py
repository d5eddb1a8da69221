"""Train multiple boosted forests concurrently on Spark.

Rows are binned once per subset and written to shared storage, as are each model's margins
(log-odds) after every boosting round. Each tree level then takes one pass over the data, shared by
all trees in the round and by as many models as can be trained concurrently. Fits whose rows occupy
a single slice skip these passes and are distributed across tasks instead.
"""

from __future__ import annotations

import json
import logging
import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.functions.columns import constant_array
from seatcast.models.blocks import MARGIN_COLUMNS, BlockStore, MarginSource, read_blocks
from seatcast.models.early_stopping import LossCurve
from seatcast.models.forest import Forest
from seatcast.models.histograms import SplitRequest, find_splits
from seatcast.models.rounds import Branch, InMemoryRows, BranchStep, add_round, boost
from seatcast.models.settings import ForestSettings
from seatcast.models.slices import SLICE_SCHEMA, Slice, read_slices
from seatcast.models.training_set import TrainingSet
from seatcast.models.trees import LEAF, Trees, logistic
from seatcast.operators.frames import TooLargeError, union_all, union_staged
from seatcast.sources.storage import ManagedFolders

logger = logging.getLogger(__name__)

NODES_AT_ONCE = 1_000_000
TASKS_PER_CORE = 4
FITS_PER_TASK = 4
STEP_SCHEMA = "model bigint, part bigint, margins binary, loss double"
SCORE_SCHEMA = "model bigint, part bigint, label array<int>, score array<double>"
OUTCOME_SCHEMA = """
    members array<bigint>, n_rounds bigint, losses array<double>, latest_nodes bigint,
    rounds array<binary>"""


@dataclass(frozen=True, eq=False)
class FitState:
    """Training state of a fit. Fits with identical trees share one instance."""

    branch: Branch
    source: MarginSource
    features: tuple[str, ...]
    cuts: Sequence[np.ndarray]

    @property
    def validation_loss(self) -> LossCurve:
        return self.branch.curve

    @property
    def all_rounds(self) -> Forest:
        """A forest of all retained trees.

        Thresholds are converted from bin indices to feature values, and the base margin is added
        to round 0.
        """
        all_cuts = np.concatenate(self.cuts)
        cut_offsets = np.cumsum([0, *map(len, self.cuts)])
        rounds = []
        for trees in self.branch.rounds:
            is_split = trees.feature != LEAF
            threshold = trees.threshold.copy()
            cut_indices = (
                cut_offsets[trees.feature[is_split]]
                + threshold[is_split].astype(int)
                - 1
            )
            threshold[is_split] = all_cuts[cut_indices]
            rounds.append(trees._replace(threshold=threshold))
        first_round = self.branch.n_rounds - len(rounds)
        if first_round == 0:
            bias_per_tree = (
                _log_odds(self.branch.loosest.base_probability) / rounds[0].n_trees
            )
            rounds[0] = rounds[0]._replace(value=rounds[0].value + bias_per_tree)
        return Forest(self.features, dict(enumerate(rounds, first_round)))

    @property
    def forest(self) -> Forest:
        """The final model, truncated at the best boosting round if validation data was used."""
        curve = self.validation_loss
        return self.all_rounds.head(curve.best + 1) if curve.losses else self.all_rounds

    def without_trees(self) -> FitState:
        """Return a resumable copy without the trees, for callers that have already saved them."""
        return replace(self, branch=replace(self.branch, rounds=()))


@dataclass(frozen=True)
class FitSpec:
    """A model to train on a subset, optionally resuming an earlier fit with fewer rounds."""

    settings: ForestSettings
    subset: int = 0
    resume: FitState | None = None


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    settings: ForestSettings,
    validation: DataFrame | None = None,
) -> FitState:
    """Train one forest on a DataFrame with ``row_id``, ``label`` and ``features`` columns."""
    data = TrainingSet.of(train_df, features, settings.max_bins, validation=validation)
    return fit_forests(data, [FitSpec(settings)])[0]


def fit_forests(data: TrainingSet, specs: Sequence[FitSpec]) -> list[FitState]:
    """Train several forests in shared passes, with the same results as training each separately."""
    with closing(Trainer(data, specs[0].settings.base_probability)) as trainer:
        states = trainer.fit(specs)
    for state in states:
        if state.branch.is_overfull:
            raise _max_nodes_error("A forest", state.branch)
    return states


class Trainer:
    """Manages a training set's binned rows and the state of the most recent fits.

    If ``keeps_trees`` is False, fits can be scored and resumed but produce no forest, so their
    total size is unlimited. If True, a fit pauses after the round in which it exceeds
    ``max_nodes``.
    """

    def __init__(
        self, data: TrainingSet, base_probability: float, keeps_trees: bool = True
    ):
        self.data = data
        self.base_probability = base_probability
        self.keeps_trees = keeps_trees
        self.spark = data.examples.sparkSession
        self._tables = ManagedFolders(self.spark)
        slices_df = data.sliced(_log_odds(base_probability))
        multi_pass = data.n_slices > 1 or not all(
            subset.n_rows for subset in data.subsets
        )
        self._blocks = (
            BlockStore(self._tables, slices_df, data.n_slices) if multi_pass else None
        )
        self._binned = (
            self._blocks.binned if multi_pass else self._tables.write(slices_df, "bins")
        )
        self._sources: dict[int, MarginSource] = {}

    def fit(self, specs: Sequence[FitSpec]) -> list[FitState]:
        """Train or resume the given fits. Invalidates the states returned by the previous call."""
        branches = self._start(specs)
        while active_branches := [
            branch for branch in branches if not branch.is_finished
        ]:
            branches = [branch for branch in branches if branch.is_finished]
            if self._blocks is None:
                branches += self._boost_in_tasks(active_branches)
            else:
                branches += boost(
                    active_branches, self, len(self.data.features), NODES_AT_ONCE
                )

        states = {}
        for branch in branches:
            if branch.latest_nodes > branch.max_nodes:
                raise _max_nodes_error("One boosting round", branch)
            cuts = self.data.subsets[specs[branch.key].subset].cuts
            state = FitState(
                branch, self._sources[branch.key], self.data.features, cuts
            )
            states |= dict.fromkeys(branch.members, state)
        return [states[fit_id] for fit_id in range(len(specs))]

    def held_out_scores(self, states: Collection[FitState]) -> DataFrame:
        """Return each held-out row's ``label`` and its ``score`` at the model's best round.

        The ``model`` column holds the branch key.
        """
        sources = {state.branch.key: state.source for state in states}
        past_best_keys = {
            state.branch.key for state in states if not state.branch.is_at_its_best
        }
        if self._blocks is None:
            waves, decode = [self._read({key: key for key in sources})], read_slices
        else:
            sources |= {key: sources[key].best for key in past_best_keys}
            waves, decode, past_best_keys = (
                self._blocks.read(sources),
                _read_lane_slices,
                set(),
            )

        def score_partition(batches):
            for slice_ in decode(batches):
                latest_margins = slice_.margins[slice_.held_out]
                margins = (
                    slice_.best_margins
                    if slice_.model in past_best_keys
                    else latest_margins
                )
                labels = slice_.labels[slice_.held_out].astype(np.int32)
                columns = [[slice_.model], [slice_.part], [labels], [logistic(margins)]]
                yield pa.record_batch(columns, ["model", "part", "label", "score"])

        score_dfs = [wave.mapInArrow(score_partition, SCORE_SCHEMA) for wave in waves]
        label_score_pairs = F.inline(F.arrays_zip("label", "score"))
        return union_staged(score_dfs, "model", "part").select(
            "model", label_score_pairs
        )

    def close(self) -> None:
        """Delete the intermediate tables. Fitted forests remain usable."""
        self._tables.keep_only(())

    def find_splits(self, requests: dict[int, SplitRequest]) -> dict[int, np.ndarray]:
        waves = self._read_blocks({key: key for key in requests})
        return find_splits(waves, requests, self.data.n_slices, self._blocks.n_blocks)

    def take(self, steps: dict[int, BranchStep]) -> dict[int, float]:
        def apply_steps(batches):
            for rows in _read_lane_slices(batches):
                rows = steps[rows.model].taken(rows)
                yield rows.to_batch(loss=rows.validation_loss()).select(
                    [*MARGIN_COLUMNS, "loss"]
                )

        parents = {key: step.parent for key, step in steps.items()}
        margins = [
            wave.mapInArrow(apply_steps, STEP_SCHEMA)
            for wave in self._read_blocks(parents)
        ]
        table = self._blocks.write(margins, "margins")
        previous_locations = self._needed()
        sources = {
            key: self._sources[step.parent].after_round(
                table, key, step.parent_was_best
            )
            for key, step in steps.items()
        }
        self._adopt(sources)
        for location in previous_locations - self._needed():
            self._blocks.discard(*location)
        logger.info("A boosting round was added to %d models", len(steps))
        if not self.data.n_validation:
            return {}
        loss_df = self.spark.read.schema(STEP_SCHEMA).parquet(table)
        return dict(
            loss_df.groupBy("model")
            .agg(F.sum("loss") / self.data.n_validation)
            .collect()
        )

    def _start(self, specs: Sequence[FitSpec]) -> list[Branch]:
        groups = defaultdict(dict)
        shared_settings = (self.data.max_bins, self.base_probability)
        for fit_id, spec in enumerate(specs):
            settings = spec.settings
            if (settings.max_bins, settings.base_probability) != shared_settings:
                raise ValueError(
                    "Fits that share their rows need equal bins and base probability"
                )
            group = replace(spec, settings=replace(settings, max_depth=1, gamma=0))
            groups[group][fit_id] = settings

        branches, self._sources = [], {}
        for group, members in groups.items():
            if group.resume:
                branch = replace(group.resume.branch, members=members)
                source = group.resume.source
            else:
                n_rows = self.data.subsets[group.subset].n_rows
                branch = Branch(members, n_rows, () if self.keeps_trees else None)
                source = MarginSource(self._binned, group.subset, group.subset)
            branches.append(branch)
            self._sources[branch.key] = source
        return branches

    def _boost_in_tasks(self, branches: Sequence[Branch]) -> Iterator[Branch]:
        by_key = {branch.key: branch for branch in branches}
        parents = {fit_id: branch for branch in branches for fit_id in branch.members}
        boost_fn = partial(
            _boost_slices, branches=by_key, n_features=len(self.data.features)
        )
        slices_df = self._spread({key: key for key in by_key})
        schema = f"{SLICE_SCHEMA}, {OUTCOME_SCHEMA}"
        table = self._tables.write(slices_df.mapInArrow(boost_fn, schema), "margins")
        subsets = {
            fit_id: self._sources[parent.key].subset
            for fit_id, parent in parents.items()
        }
        self._adopt(
            {
                fit_id: MarginSource(table, fit_id, subset)
                for fit_id, subset in subsets.items()
            }
        )
        for row in (
            self.spark.read.schema(schema).parquet(table).drop(*Slice._fields).collect()
        ):
            parent = parents[row.members[0]]
            members = {fit_id: parent.members[fit_id] for fit_id in row.members}
            rounds = (
                tuple(map(Trees.from_bytes, row.rounds)) if self.keeps_trees else None
            )
            progress = row.n_rounds, tuple(row.losses), row.latest_nodes
            yield Branch(members, parent.n_rows, rounds, *progress)

    def _read(self, parents: dict[int, int]) -> DataFrame:
        """Read the stored slices of each key's parent, with ``model`` set to the child key."""
        child_keys = defaultdict(lambda: defaultdict(list))
        for key, parent in parents.items():
            table, model, *_ = self._sources[parent]
            child_keys[table][model].append(key)

        def read_parent_slices(table: str) -> DataFrame:
            slices_df = self.spark.read.schema(SLICE_SCHEMA).parquet(table)
            parent_df = slices_df.filter(
                f"model IN ({', '.join(map(str, child_keys[table]))})"
            )
            lookup = F.from_json(
                F.lit(json.dumps(child_keys[table])), "map<string, array<bigint>>"
            )
            return parent_df.withColumn(
                "model", F.explode(lookup[F.col("model").cast("string")])
            )

        return union_all(map(read_parent_slices, child_keys))

    def _read_blocks(self, parents: dict[int, int]) -> list[DataFrame]:
        """Read slices like ``_read``, but in waves, for multi-pass training."""
        return self._blocks.read(
            {key: self._sources[parent] for key, parent in parents.items()}
        )

    def _spread(self, parents: dict[int, int]) -> DataFrame:
        """Repartition ``_read`` output evenly across cores; slices are small but compute-heavy."""
        n_tasks = min(
            len(parents), TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        model_position = F.array_position(
            constant_array(list(parents), "bigint"), F.col("model")
        )
        partition_id = (model_position % n_tasks).cast("int")
        return (
            self._read(parents)
            .withColumn("task", partition_id)
            .repartitionById(n_tasks, "task")
        )

    def _adopt(self, sources: dict[int, MarginSource]) -> None:
        """Update the margin sources for the given keys and delete unreferenced tables."""
        self._sources |= sources
        self._tables.keep_only({self._binned, *(table for table, _ in self._needed())})

    def _needed(self) -> set[tuple[str, int]]:
        """Return the ``(table, model)`` locations of every fit's latest and best margins."""
        pairs = ((source, source.best) for source in self._sources.values())
        return {(ref.table, ref.model) for pair in pairs for ref in pair if ref}


def _read_lane_slices(batches) -> Iterator[Slice]:
    """Yield the slices in a partition's blocks that are assigned to its lane."""
    for block_index, block in enumerate(read_blocks(batches)):
        indexed_slices = enumerate(block.slices, block_index * len(block.slices))
        yield from (slice_ for index, slice_ in indexed_slices if block.owns(index))


def _boost_slices(batches, branches: dict[int, Branch], n_features: int):
    """Train each slice's branch to completion, yielding slices with ``OUTCOME_SCHEMA`` columns.

    A new branch with more than ``FITS_PER_TASK`` fits runs only its first round, so that the
    resulting branches can be redistributed across tasks.
    """
    for initial_slice in read_slices(batches):
        rows = InMemoryRows(initial_slice)
        initial_branch = branches[initial_slice.model]
        rebalance = (
            not initial_branch.n_rounds and len(initial_branch.members) > FITS_PER_TASK
        )
        boost_fn = add_round if rebalance else partial(boost, nodes_at_once=0)
        for branch in boost_fn([initial_branch], rows, n_features):
            rounds = [trees.to_bytes() for trees in branch.rounds or ()]
            yield rows.slices.pop(branch.key).to_batch(
                members=list(branch.members),
                n_rounds=branch.n_rounds,
                losses=pa.scalar(branch.losses, pa.list_(pa.float64())),
                latest_nodes=branch.latest_nodes,
                rounds=pa.scalar(rounds, pa.list_(pa.binary())),
            )


def _max_nodes_error(subject: str, branch: Branch) -> TooLargeError:
    return TooLargeError(
        f"{subject} outgrew {branch.max_nodes:,} nodes; "
        "lower max_depth, or raise min_child_weight or max_nodes"
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
