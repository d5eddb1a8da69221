"""Evaluation metrics for the models in the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.operators import metrics, roc
from seatcast.plans import evaluation
from seatcast.plans.evaluation import get_scorable_predictions
from seatcast.sources.storage import new_scratch_dir
from seatcast.sources.tables import Tables

MODEL = ("model_id",)
MODEL_SPLIT = ("model_id", "split")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix with row, column and grand totals, per model and split."""
    return metrics.confusion_matrix(
        get_scorable_predictions(_load_prediction_log(spark, data_dir), *MODEL_SPLIT),
        MODEL_SPLIT,
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and AUC from predicted classes, per model and split."""
    predictions_df = get_scorable_predictions(
        _load_prediction_log(spark, data_dir), *MODEL_SPLIT
    )
    return metrics.classification_summary(predictions_df, MODEL_SPLIT).drop(
        *metrics.COUNTS
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean binary cross-entropy and the number of clipped rows, per model and split."""
    return metrics.log_loss(
        get_scorable_predictions(_load_prediction_log(spark, data_dir), *MODEL_SPLIT),
        MODEL_SPLIT,
    )


def auc_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC from predicted probabilities, per model and split."""
    return roc.exact_auc(
        get_scorable_predictions(_load_prediction_log(spark, data_dir), *MODEL_SPLIT),
        MODEL_SPLIT,
    )


def auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC to within 0.004, without ranking the predictions."""
    return roc.approximate_auc(
        get_scorable_predictions(_load_prediction_log(spark, data_dir), *MODEL), MODEL
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC curve on the test split, for threshold selection."""
    return roc.roc_curve(_load_test_predictions(spark, data_dir), MODEL)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's test probabilities with the observed positive rate in ten bins."""
    return metrics.compute_calibration_bins(
        _load_test_predictions(spark, data_dir), MODEL
    )


def decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each model's threshold on validation and compare test accuracy with the 0.5 default."""
    return evaluation.tune_thresholds(_load_prediction_log(spark, data_dir))


def rank_candidates_by_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged models by mean cross-validation AUC and flag the top third to advance."""
    return evaluation.rank_candidates(_load_prediction_log(spark, data_dir))


def metrics_report_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's nested JSON test report and return its metrics with display values."""
    reports_dir = f"{output_dir or new_scratch_dir(spark, 'evaluation')}/reports"
    counts_df = metrics.confusion_counts(_load_test_predictions(spark, data_dir), MODEL)
    evaluation.write_reports(counts_df, reports_dir, MODEL)
    reports_df = evaluation.read_reports(spark, reports_dir, "model_id bigint")
    return reports_df.select(*MODEL, "metric", "value", "standard_deviation", "display")


def _load_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["prediction_log"]


def _load_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_scorable_predictions(
        _load_prediction_log(spark, data_dir).filter(F.col("split") == "test"), *MODEL
    )
