"""Queries that score model inputs with the classifiers stored in the node table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.models.classifier import Classifier
from seatcast.operators.metrics import COUNTS
from seatcast.plans import scoring
from seatcast.plans.districts import TEST_YEAR, filter_years
from seatcast.plans.feature_sets import SURVEY_AND_POLL_FEATURES
from seatcast.sources.storage import new_scratch_dir, write_table
from seatcast.sources.tables import Tables


def score_stored_forests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all rows with each stored classifier and write the results partitioned by model."""
    inputs_df, nodes_df = _load_scoring_inputs(spark, data_dir)
    output_path = f"{output_dir or new_scratch_dir(spark, 'scoring')}/predictions"
    return write_table(
        scoring.score_all_models(inputs_df, scoring.load_forests(nodes_df)),
        output_path,
        ["model"],
    )


def stored_forest_best_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored classifier's test-year loss per round and its early stopping round."""
    inputs_df, nodes_df = _load_scoring_inputs(spark, data_dir)
    return scoring.find_early_stopping_rounds(
        filter_years(inputs_df, TEST_YEAR), scoring.load_forests(nodes_df)
    )


def poll_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy gain from poll features, split by polled and unpolled districts."""
    inputs_df, nodes_df = _load_scoring_inputs(spark, data_dir)
    classifiers = (
        Classifier.from_node_table(nodes_df, name)
        for name in ("survey_only", "with_polls")
    )
    return scoring.compute_poll_feature_gain(inputs_df, *classifiers)


def expected_seats_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test year's expected, predicted and actual REP seats, per state and overall."""
    inputs_df, nodes_df = _load_scoring_inputs(spark, data_dir)
    classifier = Classifier.from_node_table(nodes_df, "with_polls")
    return scoring.compute_expected_seats(
        classifier.predict(filter_years(inputs_df, TEST_YEAR))
    )


def staged_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run only the evaluation stage and return the stored staged model's test-year metrics."""
    inputs_df, nodes_df = _load_scoring_inputs(spark, data_dir)
    report_dir = f"{output_dir or new_scratch_dir(spark, 'scoring')}/report"
    classifier = Classifier.from_node_table(nodes_df, "staged")
    report_df = scoring.evaluate(
        filter_years(inputs_df, TEST_YEAR), classifier, report_dir
    )
    return report_df.select("metric", "value", "standard_deviation", *COUNTS)


def model_bundle_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload a classifier with its featurizer, then score rows with reordered columns."""
    inputs_df, nodes_df = _load_scoring_inputs(spark, data_dir)
    model_dir = f"{output_dir or new_scratch_dir(spark, 'scoring')}/model"
    Classifier.from_node_table(nodes_df, "with_polls", SURVEY_AND_POLL_FEATURES).save(
        spark, model_dir
    )
    loaded_model = Classifier.load(spark, model_dir)
    return loaded_model.predict(
        filter_years(inputs_df, TEST_YEAR).select(*reversed(inputs_df.columns))
    ).select(
        "row_id",
        "probability",
        F.lit(loaded_model.forest.n_trees).alias("n_trees"),
        F.lit(loaded_model.forest.n_nodes).alias("n_nodes"),
    )


def _load_scoring_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return Tables(spark, data_dir).read("model_inputs", "forest_nodes")
