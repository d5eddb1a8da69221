"""Queries over the model inputs: splits, folds, vectors, bins and univariate feature analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatcast.models.cross_validation import N_FOLDS
from seatcast.operators.splits import stratified_fold
from seatcast.plans import feature_analysis, feature_sets
from seatcast.plans.districts import TRAIN_YEAR, filter_years
from seatcast.plans.feature_sets import LABEL, SURVEY_AND_POLL_FEATURES
from seatcast.sources.tables import Tables


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to a split, holding out exactly 10% of the training year for validation."""
    split_df = feature_sets.with_split(
        _load_model_inputs(spark, data_dir), validation_year=TRAIN_YEAR
    )
    return split_df.select("row_id", "year", LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to cross-validation folds, stratified by label without shuffling."""
    train_df = filter_years(_load_model_inputs(spark, data_dir), TRAIN_YEAR)
    fold = stratified_fold(train_df, "row_id", LABEL, N_FOLDS)
    return train_df.select("row_id", LABEL, fold.alias("fold"))


def feature_set_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's label and feature vector for every named feature set."""
    return feature_sets.vectors(_load_model_inputs(spark, data_dir))


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and feature counts of each workflow's train, validation and test splits."""
    return feature_sets.compute_split_shapes(_load_model_inputs(spark, data_dir))


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's exact quantile bins for each feature, with row counts for both years."""
    return feature_analysis.compute_bin_counts(
        _load_model_inputs(spark, data_dir), SURVEY_AND_POLL_FEATURES
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the years before and after redistricting."""
    return feature_analysis.compute_feature_drift(
        _load_model_inputs(spark, data_dir), SURVEY_AND_POLL_FEATURES
    )


def quantile_cuts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's bin boundaries in a single pass over the training year."""
    train_df = filter_years(_load_model_inputs(spark, data_dir), TRAIN_YEAR)
    return feature_analysis.compute_approx_cuts(train_df, SURVEY_AND_POLL_FEATURES)


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best single split for each feature using the forest's split criterion."""
    return feature_analysis.find_best_splits(
        _load_model_inputs(spark, data_dir), SURVEY_AND_POLL_FEATURES
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC for predicting REP wins, per year."""
    return feature_analysis.single_feature_auc(
        _load_model_inputs(spark, data_dir), SURVEY_AND_POLL_FEATURES
    )


def _load_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["model_inputs"]
