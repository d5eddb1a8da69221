"""Stratified k-fold cross-validation of forest hyperparameter candidates in shared passes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.models.boosting import FitSpec, FitState, Trainer
from seatcast.models.settings import ForestSettings
from seatcast.models.training_set import TrainingSet
from seatcast.operators.roc import exact_auc
from seatcast.operators.splits import stratified_fold

N_FOLDS = 3


class Candidate(NamedTuple):
    """A hyperparameter combination. Tuple ordering breaks ties between equal scores."""

    max_depth: int
    gamma: float
    learning_rate: float

    def applied_to(self, settings: ForestSettings, rounds: int) -> ForestSettings:
        return replace(settings, rounds=rounds, **self._asdict())


def mean_area(fold_aucs: Sequence[float | None]) -> float | None:
    """Return the mean AUC over folds that contain both classes, or None if there are none."""
    valid_aucs = [auc for auc in fold_aucs if auc is not None]
    return fmean(valid_aucs) if valid_aucs else None


class CrossValidation:
    """Evaluates candidates by ROC AUC on each held-out fold.

    Rows are binned once per fold, with bin edges computed without the held-out rows. Only margins
    (log-odds) are retained, not trees, so total model size is unlimited. If ``validation`` is
    given, it is used for early stopping.
    """

    def __init__(
        self,
        train_df: DataFrame,
        features: Sequence[str],
        settings: ForestSettings,
        validation: DataFrame | None = None,
        n_folds: int = N_FOLDS,
    ):
        self.settings = settings
        self.folds = range(n_folds)
        cv_df = train_df.withColumn(
            "fold", stratified_fold(train_df, "row_id", "label", n_folds)
        )
        train_filters = [F.col("fold") != fold for fold in self.folds]
        self.data = TrainingSet.of(
            cv_df, features, settings.max_bins, train_filters, validation
        )
        self._trainer = Trainer(self.data, settings.base_probability, keeps_trees=False)
        self._latest: dict[tuple[Candidate, int], FitState] = {}

    def sizes(self, fold: int) -> tuple[int, int]:
        """Return the training and held-out row counts for a fold."""
        n_train = self.data.subsets[fold].n_rows
        return n_train, self.data.n_examples - n_train

    def areas(
        self, candidates: Sequence[Candidate], rounds: int
    ) -> dict[Candidate, list[float | None]]:
        """Return each candidate's AUC per fold, with None for single-class folds.

        Candidates from the previous call are resumed, so only the additional rounds are trained.
        """
        specs = {
            (candidate, fold): FitSpec(
                candidate.applied_to(self.settings, rounds),
                fold,
                self._resumable(candidate, fold, rounds),
            )
            for candidate in candidates
            for fold in self.folds
        }
        self._latest = dict(
            zip(specs, self._trainer.fit(list(specs.values())), strict=True)
        )
        scores_df = self._trainer.held_out_scores(set(self._latest.values()))
        aucs = dict(
            exact_auc(scores_df, ["model"], "score").select("model", "auc").collect()
        )
        return {
            candidate: [
                aucs.get(self._latest[candidate, fold].branch.key)
                for fold in self.folds
            ]
            for candidate in candidates
        }

    def close(self) -> None:
        """Delete the binned rows and stored training state."""
        self._trainer.close()

    def _resumable(
        self, candidate: Candidate, fold: int, rounds: int
    ) -> FitState | None:
        state = self._latest.get((candidate, fold))
        return state if state and state.branch.n_rounds <= rounds else None
