"""Queries that fit and tune the boosted forest on the model inputs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.models.search import Grid, HalvingSearch
from seatcast.models.settings import UNSAMPLED, ForestSettings
from seatcast.plans import training
from seatcast.plans.districts import TEST_YEAR, TRAIN_YEAR, filter_years
from seatcast.plans.feature_sets import (
    LABEL,
    SURVEY_ONLY_FEATURES,
    SURVEY_AND_POLL_FEATURES,
    with_split,
)
from seatcast.sources.storage import new_scratch_dir, write_table
from seatcast.sources.tables import Tables

STUMPS = replace(UNSAMPLED, rounds=10, max_depth=1)
SINGLE_TREE = replace(
    UNSAMPLED, rounds=1, learning_rate=1.0, max_depth=5, gamma=1.0, relative_ties=False
)
LONG_RUN = ForestSettings(rounds=45, learning_rate=1.0)
COARSE_GRID = Grid(max_depth=(1, 3), gamma=(0.0,), learning_rate=(0.1, 0.5))


def boosted_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest with default settings on the training year and score both years."""
    inputs_df = _load_model_inputs(spark, data_dir, TRAIN_YEAR, TEST_YEAR)
    classifier = training.fit_classifier(
        filter_years(inputs_df, TRAIN_YEAR), SURVEY_AND_POLL_FEATURES, ForestSettings()
    )
    label = F.col(LABEL).alias("label")
    return classifier.predict(inputs_df).select(
        "row_id", "year", label, "probability", "prediction"
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default forest's survey and poll feature importance by split count and gain."""
    classifier = training.fit_classifier(
        _load_model_inputs(spark, data_dir, TRAIN_YEAR), SURVEY_AND_POLL_FEATURES
    )
    return training.compute_feature_importance(spark, classifier.forest)


def boosted_stumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small, interpretable model of ten boosted decision stumps without subsampling."""
    return training.trace_boosted_stumps(
        _load_model_inputs(spark, data_dir, TRAIN_YEAR),
        SURVEY_AND_POLL_FEATURES,
        STUMPS,
    )


def depthwise_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one unsampled tree up to depth five under the forest's constraints; return its nodes."""
    return training.fit_single_tree(
        _load_model_inputs(spark, data_dir, TRAIN_YEAR),
        SURVEY_AND_POLL_FEATURES,
        SINGLE_TREE,
    )


def early_stopping_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train with early stopping on validation loss, save the best model and return loss history."""
    inputs_df = with_split(_load_model_inputs(spark, data_dir, TRAIN_YEAR), TRAIN_YEAR)
    model_dir = f"{output_dir or new_scratch_dir(spark, 'training')}/model"
    return training.train_with_early_stopping(
        inputs_df, SURVEY_ONLY_FEATURES, LONG_RUN, model_dir
    )


def cross_validate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out ROC AUC for four candidates using stratified 3-fold cross-validation."""
    inputs_df = _load_model_inputs(spark, data_dir, TRAIN_YEAR)
    return training.grid_scores(inputs_df, SURVEY_ONLY_FEATURES, COARSE_GRID).drop(
        "gamma"
    )


def halving_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = Grid(),
) -> DataFrame:
    """Run a successive-halving search and return the trials for each rung."""
    return _run_halving_search(
        spark, data_dir, output_dir or new_scratch_dir(spark, "training"), grid
    ).to_frame()


def refit_best_forest_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = Grid(),
) -> DataFrame:
    """Refit the best search candidate and export it as a node table for the scoring queries."""
    run_dir = output_dir or new_scratch_dir(spark, "training")
    classifier = training.refit_and_save_best_model(
        _run_halving_search(spark, data_dir, run_dir, grid), f"{run_dir}/model"
    )
    nodes_df = classifier.to_node_table(spark, model="survey_only")
    return write_table(nodes_df, Tables(spark, run_dir).location("forest_nodes"))


def _run_halving_search(
    spark: SparkSession, data_dir: str, folder: str, grid: Grid
) -> HalvingSearch:
    inputs_df = with_split(_load_model_inputs(spark, data_dir, TRAIN_YEAR), TRAIN_YEAR)
    return training.search(inputs_df, SURVEY_ONLY_FEATURES, f"{folder}/search", grid)


def _load_model_inputs(spark: SparkSession, data_dir: str, *years: int) -> DataFrame:
    return filter_years(Tables(spark, data_dir)["model_inputs"], *years)
