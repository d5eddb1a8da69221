"""Forest hyperparameter tuning by successive halving (Jamieson and Talwalkar, 2016)."""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from seatcast.models.cross_validation import Candidate, CrossValidation, mean_area
from seatcast.models.forest import Forest
from seatcast.models.settings import ForestSettings
from seatcast.models.stored_forest import StoredForest, fit_in_parts
from seatcast.operators.frames import (
    collect_bounded,
    fingerprint,
    create_local_dataframe,
    union_tagged,
)
from seatcast.operators.splits import sample_at_most
from seatcast.sources import storage

logger = logging.getLogger(__name__)

SAMPLE_SEED = 7
TRIAL_SCHEMA = """
    rung int, max_depth int, gamma double, learning_rate double, rounds int, mean_auc double,
    place int, chosen boolean"""


def evenly_spaced(count: int) -> tuple[float, ...]:
    """Return ``count`` evenly spaced values from 0 to 1 inclusive."""
    return tuple(step / (count - 1) for step in range(count))


@dataclass(frozen=True)
class Grid:
    """Hyperparameter grid. The default is the full grid of 1,650 candidates."""

    max_depth: tuple[int, ...] = tuple(range(1, 26))
    gamma: tuple[float, ...] = evenly_spaced(11)
    learning_rate: tuple[float, ...] = (0.01, 0.1, 0.25, 0.5, 0.75, 1.0)

    def candidates(self) -> list[Candidate]:
        """Return all distinct parameter combinations in tie-breaking order."""
        combinations = set(product(self.max_depth, self.gamma, self.learning_rate))
        if not combinations:
            raise ValueError("Every axis of the grid needs at least one value")
        return sorted(
            Candidate(depth, float(gamma), float(rate))
            for depth, gamma, rate in combinations
        )


class Rung(NamedTuple):
    """One halving iteration: the candidate count and the boosting round budget per candidate."""

    n_candidates: int
    rounds: int


@dataclass(frozen=True)
class HalvingSchedule:
    """Each rung keeps the top ``1 / factor`` of candidates and multiplies rounds by ``factor``."""

    factor: int = 3
    min_rounds: int = 5
    max_rounds: int = 1000

    def rungs(self, n_candidates: int) -> list[Rung]:
        """Build the schedule. Early rungs repeat ``min_rounds`` if needed to respect ``max_rounds``."""
        n_rungs = self._steps_within(n_candidates)
        n_repeated = max(
            0, n_rungs - self._steps_within(self.max_rounds // self.min_rounds)
        )
        return [
            Rung(
                math.ceil(n_candidates / self.factor**index),
                self.min_rounds * self.factor ** max(0, index - n_repeated),
            )
            for index in range(n_rungs)
        ]

    def _steps_within(self, limit: int) -> int:
        """Count the powers of ``factor``, including 1, that do not exceed ``limit``."""
        return sum(self.factor**power <= limit for power in range(limit.bit_length()))


class Trial(NamedTuple):
    """One candidate's result in one rung."""

    rung: int
    max_depth: int
    gamma: float
    learning_rate: float
    rounds: int
    mean_auc: float | None
    place: int
    chosen: bool

    @property
    def candidate(self) -> Candidate:
        return Candidate(self.max_depth, self.gamma, self.learning_rate)


@dataclass(frozen=True, eq=False)
class HalvingSearch:
    """Resumable search that checkpoints each completed rung to ``folder``.

    A checkpoint is reused only if the data, features, grid and settings are unchanged.
    """

    train: DataFrame
    validation: DataFrame
    features: Sequence[str]
    folder: str
    grid: Grid = Grid()
    settings: ForestSettings = ForestSettings()
    halving: HalvingSchedule = HalvingSchedule()

    @cached_property
    def trials(self) -> list[Trial]:
        """Run any rungs without a checkpoint and return all trials, ordered by rung and rank."""
        with ExitStack() as stack:
            return self._run(cache(lambda: stack.enter_context(closing(self._folds()))))

    @property
    def winner(self) -> Trial:
        """The best trial of the last rung."""
        return next(trial for trial in self.trials if trial.chosen)

    def refit(self) -> Forest | StoredForest:
        """Refit the best candidate on the training set with the last rung's round budget.

        Uses all rows, or a sample of at most ``max_deep_fit_rows`` if ``is_deep`` is true.
        """
        settings = self.winner.candidate.applied_to(self.settings, self.winner.rounds)
        train_df = self.train
        if settings.is_deep:
            logger.info(
                "The deep winner learns from at most %d rows",
                settings.max_deep_fit_rows,
            )
            train_df = sample_at_most(
                train_df, "row_id", settings.max_deep_fit_rows, SAMPLE_SEED
            )
        return fit_in_parts(train_df, self.features, settings, self.validation)

    def to_frame(self) -> DataFrame:
        """Read the checkpointed trials of all rungs as a DataFrame."""
        folders = [self._rung_folder(index) for index in range(self.winner.rung + 1)]
        return self.train.sparkSession.read.schema(TRIAL_SCHEMA).parquet(*folders)

    def _run(self, get_cv: Callable[[], CrossValidation]) -> list[Trial]:
        candidates = self.grid.candidates()
        rungs = self.halving.rungs(len(candidates))
        history, ranked = [], []
        for index, rung in enumerate(rungs):
            rung_candidates = (
                [t.candidate for t in ranked[: rung.n_candidates]]
                if index
                else candidates
            )
            rung_trials = self._load_rung(index, rung)
            if rung_trials is None:
                scores = _score_candidates(get_cv, rung_candidates, rung.rounds, ranked)
                rung_trials = _rank_trials(
                    index, rung.rounds, scores, is_last=index == len(rungs) - 1
                )
                self._store_rung(index, rung_trials)
            ranked = rung_trials
            logger.info("Rung %d of %d is led by %s", index + 1, len(rungs), ranked[0])
            history += ranked
        return history

    def _folds(self) -> CrossValidation:
        settings = self.settings
        max_rows = self.settings.max_search_rows
        train_df, validation_df = (
            (
                df
                if max_rows is None
                else sample_at_most(df, "row_id", max_rows, SAMPLE_SEED)
            )
            for df in (self.train, self.validation)
        )
        return CrossValidation(train_df, self.features, settings, validation_df)

    @cached_property
    def _identity(self) -> dict[str, str]:
        combined_df = union_tagged(
            {"train": self.train, "validation": self.validation}, "part"
        )
        data_fingerprint = fingerprint(
            combined_df.select("part", "row_id", "label", "features")
        )
        hash_input = repr(
            (
                data_fingerprint,
                tuple(self.features),
                self.grid,
                self.settings,
                self.halving,
            )
        )
        return {"search": hashlib.sha256(hash_input.encode()).hexdigest()}

    def _rung_folder(self, index: int) -> str:
        return f"{self.folder}/rung_{index}"

    def _store_rung(self, index: int, trials: list[Trial]) -> None:
        spark = self.train.sparkSession
        folder = self._rung_folder(index)
        storage.write_table(
            create_local_dataframe(spark, trials, TRIAL_SCHEMA).coalesce(1), folder
        )
        storage.write_manifest(spark, folder, self._identity)

    def _load_rung(self, index: int, rung: Rung) -> list[Trial] | None:
        spark = self.train.sparkSession
        folder = self._rung_folder(index)
        if storage.find_manifest(spark, folder) != self._identity:
            return None
        trials_table = collect_bounded(
            spark.read.parquet(folder), rung.n_candidates, "stored trials"
        )
        return sorted(
            (Trial(**row) for row in trials_table.to_pylist()),
            key=lambda trial: trial.place,
        )


def _score_candidates(
    get_cv: Callable[[], CrossValidation],
    candidates: list[Candidate],
    rounds: int,
    previous_trials: list[Trial],
) -> dict[Candidate, float | None]:
    """Return mean AUCs. Training is deterministic, so reuse scores if ``rounds`` is unchanged."""
    if previous_trials and previous_trials[0].rounds == rounds:
        return {
            trial.candidate: trial.mean_auc
            for trial in previous_trials[: len(candidates)]
        }
    aucs = get_cv().areas(candidates, rounds)
    return {candidate: mean_area(fold_aucs) for candidate, fold_aucs in aucs.items()}


def _rank_trials(
    rung: int, rounds: int, scores: dict[Candidate, float | None], is_last: bool
) -> list[Trial]:
    ranked = sorted(scores, key=lambda c: (scores[c] is None, -(scores[c] or 0), c))
    return [
        Trial(rung, *candidate, rounds, scores[candidate], rank, is_last and rank == 1)
        for rank, candidate in enumerate(ranked, start=1)
    ]
