"""Tests for cross-validation and successive halving."""

from __future__ import annotations

from dataclasses import replace
from inspect import signature

import pytest
from pyspark.sql import functions as F

from seatcast.models import boosting, training_set
from seatcast.models.boosting import fit_forest
from seatcast.models.classifier import Classifier
from seatcast.models.cross_validation import Candidate, CrossValidation
from seatcast.models.search import Grid, HalvingSchedule
from seatcast.models.settings import ForestSettings
from seatcast.models.training_set import TrainingSet
from seatcast.plans.feature_sets import SURVEY_ONLY_FEATURES, examples, with_split
from seatcast.plans.staged import STAGED_GRID
from seatcast.plans.training import fit_classifier, search
from seatcast.queries import get_queries_by_name, features, training
from seatcast.sources import storage
from seatcast.sources.tables import Tables
from tests.support import (
    SMALL_GRID,
    get_file_mtimes,
    pairwise_auc,
    collect_sorted_tuples,
)

SMALL_FOREST = ForestSettings(trees_per_round=2, min_child_weight=1)
NINE_CANDIDATE_GRID = Grid(
    max_depth=(1,), gamma=(0, 1, 500), learning_rate=(0.1, 0.5, 1)
)


@pytest.fixture
def quick_search(spark, awkward, tmp_path):
    """Return a three-rung search with budgets of one, one and three boosting rounds."""
    df = with_split(Tables(spark, awkward)["model_inputs"], validation_year=2020)
    base_search = search(
        df, SURVEY_ONLY_FEATURES, str(tmp_path), NINE_CANDIDATE_GRID, SMALL_FOREST
    )
    return replace(base_search, halving=HalvingSchedule(min_rounds=1, max_rounds=3))


@pytest.mark.parametrize(
    ("grid", "sizes"),
    [
        (Grid(), [1650, 550, 184, 62, 21, 7, 3]),
        (STAGED_GRID, [1500, 500, 167, 56, 19, 7, 3]),
    ],
)
def test_halving_schedules_for_full_grids(grid, sizes):
    schedule = HalvingSchedule().rungs(len(grid.candidates()))
    assert schedule == list(zip(sizes, [5, 5, 5, 15, 45, 135, 405], strict=True))


@pytest.mark.parametrize(
    ("n_candidates", "n_rungs"), [(1, 1), (2, 1), (3, 2), (242, 5), (243, 6)]
)
def test_rung_count_is_exact_at_boundaries(n_candidates, n_rungs):
    assert len(HalvingSchedule().rungs(n_candidates)) == n_rungs


def test_fold_auc_matches_model_trained_on_other_folds(spark, sample):
    scores = training.cross_validate_grid(spark, sample).toPandas()
    assert len(scores) == 12
    assert scores["mean_auc"].min() >= 0.75
    assert scores["mean_auc"].max() >= 0.82

    folds_df = features.stratified_folds(spark, sample).drop("party_rep")
    df = Tables(spark, sample)["model_inputs"].join(folds_df, "row_id")
    reference_model = fit_classifier(
        df.where("fold <> 1"), SURVEY_ONLY_FEATURES, ForestSettings(max_depth=1)
    )
    holdout_pdf = reference_model.predict(df.where("fold = 1")).toPandas()
    (reported,) = scores.query(
        "max_depth == 1 and learning_rate == 0.5 and fold == 1"
    ).itertuples()
    assert (reported.n_train, reported.n_held) == (
        df.count() - len(holdout_pdf),
        len(holdout_pdf),
    )
    assert reported.auc == pytest.approx(
        pairwise_auc(holdout_pdf["party_rep"], holdout_pdf["probability"])
    )


def test_queries_default_to_full_grids():
    grid_params = (
        signature(query).parameters.get("grid")
        for query in get_queries_by_name().values()
    )
    sizes = [len(param.default.candidates()) for param in grid_params if param]
    assert sorted(sizes) == [1500, 1500, 1650, 1650, 1650]


def test_warm_started_deep_candidates_match_standalone_forests(spark, sample):
    df = examples(Tables(spark, sample)["model_inputs"], SURVEY_ONLY_FEATURES)
    train_df = df.where("year = 2020")
    validation_df = df.where("year = 2022")
    settings = replace(SMALL_FOREST, patience=2)
    candidates = Grid(
        max_depth=(3, 25), gamma=(0, 0.5, 1), learning_rate=(1,)
    ).candidates()
    cv = CrossValidation(
        train_df, SURVEY_ONLY_FEATURES, replace(settings, max_nodes=1), validation_df
    )
    cv.areas(candidates, rounds=2)
    aucs = cv.areas(candidates[2:], rounds=12)

    fold_train_df, holdout_df = (
        cv.data.examples.where(condition) for condition in ("fold != 1", "fold = 1")
    )
    for candidate in candidates[2:]:
        reference = fit_forest(
            fold_train_df,
            SURVEY_ONLY_FEATURES,
            candidate.applied_to(settings, 12),
            validation_df,
        )
        scored_rows = holdout_df.select(
            "label", reference.forest.probability(F.col("features"))
        ).collect()
        assert len(reference.forest.rounds) < len(reference.all_rounds.rounds)
        assert aucs[candidate][1] == pytest.approx(
            pairwise_auc(*zip(*scored_rows, strict=True))
        )


def test_distributed_training_matches_single_task_aucs(spark, awkward, monkeypatch):
    df = examples(Tables(spark, awkward)["model_inputs"], SURVEY_ONLY_FEATURES)
    train_df = df.where("year = 2020")
    validation_df = df.where("year = 2022")
    candidates = Grid(max_depth=(1, 2), gamma=(0, 500), learning_rate=(1,)).candidates()

    def compute_aucs() -> dict:
        cv = CrossValidation(
            train_df,
            SURVEY_ONLY_FEATURES,
            replace(SMALL_FOREST, patience=1),
            validation_df,
        )
        cv.areas(candidates, rounds=1)
        return cv.areas(candidates, rounds=3)

    single_task_aucs = compute_aucs()
    monkeypatch.setattr(training_set, "SLICE_BYTES", 21 * df.count())
    monkeypatch.setattr(boosting, "NODES_AT_ONCE", 40)
    assert compute_aucs() == single_task_aucs


def test_search_bins_bounded_sample_once_and_refits_on_all_rows(
    quick_search, monkeypatch
):
    binning_calls = []
    original_sliced = TrainingSet.sliced

    def spy_sliced(self, base_margin):
        binning_calls.append((self.n_examples, len(self.subsets)))
        return original_sliced(self, base_margin)

    monkeypatch.setattr(TrainingSet, "sliced", spy_sliced)
    replace(quick_search, settings=replace(SMALL_FOREST, max_search_rows=30)).refit()
    assert binning_calls == [(30, 3), (quick_search.train.count(), 1)]


def test_refit_caps_training_rows_when_forest_exceeds_node_limit(quick_search):
    capped_settings = replace(
        SMALL_FOREST, max_nodes=5, max_deep_fit_rows=20, row_fraction=1
    )
    single_leaf_grid = Grid(max_depth=(25,), gamma=(500,), learning_rate=(0.1,))
    forest = replace(
        quick_search,
        validation=quick_search.validation.limit(0),
        grid=single_leaf_grid,
        settings=capped_settings,
        halving=HalvingSchedule(min_rounds=4),
    ).refit()
    assert forest.n_nodes == 8
    assert (
        collect_sorted_tuples(forest.nodes.where("boost_round = 0"), "cover")
        == [(20 / 4,)] * 2
    )


def test_top_third_advances_and_ties_prefer_simplest_candidate(quick_search):
    by_rung = [
        [trial for trial in quick_search.trials if trial.rung == n] for n in range(3)
    ]
    assert [(len(rung), rung[0].rounds) for rung in by_rung] == [(9, 1), (3, 1), (1, 3)]
    for prev_rung, next_rung in zip(by_rung, by_rung[1:]):
        assert prev_rung == sorted(
            prev_rung, key=lambda trial: (-trial.mean_auc, trial.candidate)
        )
        assert {t.candidate for t in next_rung} == {
            t.candidate for t in prev_rung[: len(next_rung)]
        }
    single_leaf_candidates = [
        trial.candidate for trial in by_rung[0] if trial.mean_auc == 0.5
    ]
    assert single_leaf_candidates == [
        Candidate(1, 500, rate) for rate in NINE_CANDIDATE_GRID.learning_rate
    ]
    assert [trial for trial in quick_search.trials if trial.chosen] == by_rung[2]


def test_interrupted_search_resumes_from_last_completed_rung(
    quick_search, tmp_path, monkeypatch
):
    expected_trials = quick_search.trials
    completed_mtimes = get_file_mtimes(tmp_path / "rung_0") | get_file_mtimes(
        tmp_path / "rung_1"
    )
    (tmp_path / "rung_2" / storage.MANIFEST).unlink()

    candidate_counts = []
    original_areas = CrossValidation.areas

    def spy_areas(self, candidates, rounds):
        candidate_counts.append(len(candidates))
        return original_areas(self, candidates, rounds)

    monkeypatch.setattr(CrossValidation, "areas", spy_areas)
    assert replace(quick_search).trials == expected_trials
    assert candidate_counts == [1]
    assert completed_mtimes.items() <= get_file_mtimes(tmp_path).items()

    single_class_df = quick_search.train.withColumn("label", F.lit(1))
    assert {
        trial.mean_auc for trial in replace(quick_search, train=single_class_df).trials
    } == {None}


def test_exported_best_model_matches_saved_model_predictions(spark, sample, tmp_path):
    trials = training.halving_search(
        spark, sample, str(tmp_path), SMALL_GRID
    ).toPandas()
    (best_trial,) = trials[trials["chosen"]].itertuples()
    assert (best_trial.rung, best_trial.rounds, best_trial.place) == (1, 15, 1)
    assert best_trial.mean_auc >= 0.82

    nodes_df = training.refit_best_forest_export(
        spark, sample, str(tmp_path), SMALL_GRID
    )
    inputs_df, stored_nodes_df = Tables(spark, sample).read(
        "model_inputs", "forest_nodes"
    )
    assert nodes_df.dtypes[: len(stored_nodes_df.dtypes)] == stored_nodes_df.dtypes
    saved_params = storage.read_manifest(spark, f"{tmp_path}/model")["parameters"]
    assert saved_params == {
        name: getattr(best_trial, name) for name in (*Candidate._fields, "rounds")
    }

    eval_df = inputs_df.where("year = 2022")
    predictions_pdf = (
        Classifier.from_node_table(nodes_df, "survey_only").predict(eval_df).toPandas()
    )
    assert predictions_pdf.equals(
        Classifier.load(spark, f"{tmp_path}/model").predict(eval_df).toPandas()
    )
    assert (
        pairwise_auc(predictions_pdf["party_rep"], predictions_pdf["probability"])
        >= 0.82
    )
