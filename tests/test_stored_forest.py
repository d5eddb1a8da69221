"""Tests that forests spilled to storage match their in-memory equivalents."""

from __future__ import annotations

from dataclasses import replace

import pytest

from seatcast.models import training_set
from seatcast.models.boosting import fit_forest
from seatcast.models.classifier import Classifier
from seatcast.models.rounds import Branch
from seatcast.models.search import Grid
from seatcast.models.settings import ForestSettings
from seatcast.models.stored_forest import StoredForest, fit_in_parts
from seatcast.operators.frames import TooLargeError
from seatcast.plans.feature_sets import SURVEY_ONLY_FEATURES, examples
from seatcast.sources.tables import Tables
from tests.support import is_close, collect_sorted_tuples

# Each boosting round has six nodes.
STUMPS = ForestSettings(rounds=4, trees_per_round=2, max_depth=1, base_probability=0.3)


@pytest.fixture
def rows(spark, sample):
    return Tables(spark, sample)["model_inputs"]


def test_stored_forest_matches_in_memory_after_early_stopping_and_reload(
    spark, rows, tmp_path
):
    labelled_df = examples(rows, SURVEY_ONLY_FEATURES)
    train_df = labelled_df.filter("year = 2020")
    validation_df = labelled_df.filter("year = 2022")
    settings = replace(STUMPS, rounds=30, max_depth=4, learning_rate=1, patience=2)
    fit_result = fit_forest(train_df, SURVEY_ONLY_FEATURES, settings, validation_df)
    assert 1 < len(fit_result.forest.rounds) < len(fit_result.all_rounds.rounds)

    max_round_nodes = max(
        trees.n_nodes for trees in fit_result.all_rounds.rounds.values()
    )
    stored_forest = fit_in_parts(
        train_df,
        SURVEY_ONLY_FEATURES,
        replace(settings, max_nodes=max_round_nodes),
        validation_df,
    )
    assert collect_sorted_tuples(stored_forest.nodes) == collect_sorted_tuples(
        fit_result.forest.to_frame(spark)
    )

    Classifier(stored_forest).save(spark, str(tmp_path))
    loaded_model = Classifier.load(spark, str(tmp_path))
    compare_columns = ("row_id", "probability", "prediction")
    assert isinstance(loaded_model.forest, StoredForest)
    assert loaded_model.forest.n_trees == fit_result.forest.n_trees
    expected_df = Classifier(fit_result.forest).predict(rows)
    assert is_close(
        collect_sorted_tuples(loaded_model.predict(rows), *compare_columns),
        collect_sorted_tuples(expected_df, *compare_columns),
    )


def test_multi_slice_training_continues_after_spilling_trees(spark, rows, monkeypatch):
    labelled_df = examples(rows, SURVEY_ONLY_FEATURES)
    capped_settings = replace(STUMPS, max_nodes=6)
    in_memory_forest = fit_in_parts(labelled_df, SURVEY_ONLY_FEATURES, STUMPS)
    with pytest.raises(TooLargeError, match="A forest outgrew 6 nodes"):
        fit_forest(labelled_df, SURVEY_ONLY_FEATURES, capped_settings)
    monkeypatch.setattr(training_set, "SLICE_BYTES", 21 * rows.count())
    assert collect_sorted_tuples(
        fit_in_parts(labelled_df, SURVEY_ONLY_FEATURES, capped_settings).nodes
    ) == collect_sorted_tuples(in_memory_forest.to_frame(spark))


@pytest.mark.parametrize("max_depth", Grid().max_depth)
def test_default_refit_round_stays_within_node_limit(max_depth):
    settings = ForestSettings(max_depth=max_depth)
    n_rows = settings.max_deep_fit_rows if settings.is_deep else 10**12
    assert Branch({0: settings}, n_rows, ()).expected_nodes <= settings.max_nodes
