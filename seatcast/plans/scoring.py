"""Score prepared rows with saved classifiers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.functions.columns import constant_array
from seatcast.models.classifier import Classifier, Featurizer
from seatcast.models.early_stopping import LossCurve
from seatcast.models.forest import (
    Forest,
    get_split_features,
    collect_nodes,
    compute_loss_curves,
    predict_probabilities,
)
from seatcast.models.settings import ForestSettings
from seatcast.operators.frames import create_local_dataframe
from seatcast.operators.metrics import confusion_counts, prediction
from seatcast.plans import evaluation
from seatcast.plans.feature_sets import LABEL


def load_forests(nodes: DataFrame) -> dict[str, Forest]:
    """Load all models from a node table, with a shared feature list for single-pass scoring."""
    collected = collect_nodes(nodes)
    features = get_split_features(collected)
    return {
        name: Forest.from_nodes(group, features)
        for name, group in collected.groupby("model")
    }


def score_all_models(df: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Score each row with every model in a single pass, without a shuffle."""
    if not forests:
        schema = "model string, row_id bigint, probability double, prediction int"
        return create_local_dataframe(df.sparkSession, [], schema)
    probabilities = predict_probabilities(list(forests.values()), F.col("features"))
    scored = _featurize(df, forests).select(
        "row_id", F.posexplode_outer(probabilities).alias("index", "probability")
    )
    model = F.get(constant_array(list(forests)), F.col("index")).alias("model")
    return scored.select(
        model, "row_id", "probability", prediction().alias("prediction")
    )


def find_early_stopping_rounds(
    df: DataFrame,
    forests: Mapping[str, Forest],
    patience: int = ForestSettings.patience,
) -> DataFrame:
    """Compute each model's loss per boosting round and mark where early stopping would occur."""
    loss_history = []
    if forests:
        labelled = _featurize(df, forests).withColumnRenamed(LABEL, "label")
        curves = compute_loss_curves(list(forests.values()), labelled)
        for name, losses in zip(forests, curves, strict=True):
            curve = LossCurve(losses, patience)
            best_step, last_step = curve.best, curve.last_allowed
            loss_history += [
                (name, boost_round, loss, step <= last_step, step == best_step)
                for step, (boost_round, loss) in enumerate(
                    zip(forests[name].rounds, losses)
                )
            ]
    schema = (
        "model string, boost_round int, loss double, reached boolean, is_best boolean"
    )
    return create_local_dataframe(df.sparkSession, loss_history, schema)


def compute_poll_feature_gain(
    df: DataFrame, survey_model: Classifier, poll_model: Classifier
) -> DataFrame:
    """Compare the two classifiers' accuracy per year, separately for polled and unpolled rows."""
    scored = df
    for name, classifier in (("survey", survey_model), ("polls", poll_model)):
        scored = classifier.predict(scored).withColumn(
            name, F.col("prediction") == F.col(LABEL)
        )
    survey_correct = F.col("survey")
    polls_correct = F.col("polls")
    counts = scored.groupBy("year", "rep_indicator").agg(
        F.count("*").alias("n_rows"),
        F.count_if(survey_correct & polls_correct).alias("both_right"),
        F.count_if(survey_correct & ~polls_correct).alias("only_survey_right"),
        F.count_if(~survey_correct & polls_correct).alias("only_polls_right"),
        F.count_if(~survey_correct & ~polls_correct).alias("both_wrong"),
    )
    gain = (F.col("only_polls_right") - F.col("only_survey_right")) / F.col("n_rows")
    return counts.withColumn("accuracy_gain", gain)


def compute_expected_seats(predictions: DataFrame) -> DataFrame:
    """Compute expected, predicted and actual REP seats per state and in total."""
    totals = predictions.rollup("state_po").agg(
        (F.grouping("state_po") == 1).alias("is_total"),
        F.count("*").alias("n_rows"),
        F.sum("probability").alias("expected_rep"),
        F.sum("prediction").alias("predicted_rep"),
        F.sum(LABEL).alias("actual_rep"),
    )
    return totals.select(
        F.when(F.col("is_total"), "total").otherwise("state").alias("level"),
        F.when(F.col("is_total"), "ALL").otherwise(F.col("state_po")).alias("state_po"),
        "n_rows",
        "expected_rep",
        "predicted_rep",
        "actual_rep",
    )


def evaluate(df: DataFrame, classifier: Classifier, report_dir: str) -> DataFrame:
    """Score labelled rows, write the JSON report, and return one row per metric."""
    predictions = classifier.predict(df).withColumnRenamed(LABEL, "label")
    evaluation.write_reports(confusion_counts(predictions, []), report_dir)
    return evaluation.read_reports(df.sparkSession, report_dir)


def _featurize(df: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    return Featurizer(next(iter(forests.values())).features).transform(df)
