"""Evaluate logged predictions, and read and write JSON evaluation reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatcast.functions.numbers import flag
from seatcast.models.search import HalvingSchedule
from seatcast.operators.joins import join_skewed
from seatcast.operators.metrics import COUNTS, format_rate, prediction, compute_rate
from seatcast.operators.ranking import with_running_totals
from seatcast.operators.roc import exact_auc, find_best_threshold
from seatcast.sources.storage import get_overwrite_writer

REPORT_FIELD = "binary_classification_metrics"
COUNTS_FIELD = "confusion_counts"
# Maps report metric names to rate names. The reported AUC is computed from predicted classes.
REPORTED_RATES = {
    "recall": "recall",
    "precision": "precision",
    "accuracy": "accuracy",
    "auc": "label_auc",
}
REPORT_SCHEMA = "{} struct<{}>, {} struct<{}>".format(
    REPORT_FIELD,
    ", ".join(
        f"{name} struct<value double, standard_deviation string>"
        for name in REPORTED_RATES
    ),
    COUNTS_FIELD,
    ", ".join(f"{name} bigint" for name in COUNTS),
)
AUC_DECIMALS = 9


def is_scorable() -> Column:
    """Return whether a logged prediction has a binary label and a probability in [0, 1]."""
    return F.col("label").isin(0, 1) & F.col("probability").between(0, 1)


def get_scorable_predictions(log_df: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate scorable predictions and return their ``group_cols``, label and probability.

    Redelivered records are exact duplicates, so partial aggregation drops them before the shuffle.
    """
    scorable_df = log_df.filter(is_scorable()).select(
        "prediction_id", *group_cols, "label", "probability"
    )
    return scorable_df.distinct().drop("prediction_id")


def rank_candidates(
    log_df: DataFrame, factor: int = HalvingSchedule.factor
) -> DataFrame:
    """Rank models by mean cross-validation AUC and flag the top ``1 / factor`` to advance."""
    cv_df = log_df.filter((F.col("split") == "cv") & F.col("fold").isNotNull())
    mean_auc_df = (
        exact_auc(
            get_scorable_predictions(cv_df, "split", "model_id", "fold"),
            ["split", "model_id", "fold"],
        )
        .groupBy("split", "model_id")
        .agg(
            F.count("auc").cast("int").alias("n_folds"),
            F.avg("auc").alias("mean_auc"),
            F.lit(1).alias("models"),
        )
    )
    sort_order = [F.round("mean_auc", AUC_DECIMALS).desc_nulls_last(), "model_id"]
    rank = F.col("models_running")
    return with_running_totals(mean_auc_df, ["split"], sort_order, ["models"]).select(
        "model_id",
        "n_folds",
        "mean_auc",
        rank.cast("int").alias("place"),
        (rank <= F.ceil(F.col("models_total") / factor)).alias("advances"),
    )


def tune_thresholds(log_df: DataFrame) -> DataFrame:
    """Tune each model's threshold on validation rows; compare default and tuned test accuracy."""
    validation_df, test_df = (
        get_scorable_predictions(log_df.filter(F.col("split") == split), "model_id")
        for split in ("validation", "test")
    )
    thresholds_df = find_best_threshold(validation_df, ["model_id"])
    label = F.col("label")
    tuned_prediction = flag(F.col("probability") >= F.col("threshold"))
    return (
        join_skewed(test_df, thresholds_df, ["model_id"], counts_from=log_df)
        .groupBy("model_id", "threshold")
        .agg(
            F.count("*").alias("n_test"),
            F.avg(flag(prediction() == label)).alias("default_accuracy"),
            F.avg(flag(tuned_prediction == label)).alias("tuned_accuracy"),
        )
    )


def write_reports(
    counts_df: DataFrame, folder: str, group_cols: Sequence[str] = ()
) -> None:
    """Write one nested JSON report of metrics and counts per row of confusion counts."""
    metric_structs = (
        F.struct(
            compute_rate(rate_name).alias("value"),
            F.lit("").alias("standard_deviation"),
        ).alias(name)
        for name, rate_name in REPORTED_RATES.items()
    )
    reports_df = counts_df.select(
        *group_cols,
        F.struct(*metric_structs).alias(REPORT_FIELD),
        F.struct(*COUNTS).alias(COUNTS_FIELD),
    )
    get_overwrite_writer(reports_df, folder).json(folder, ignoreNullFields=False)


def read_reports(spark: SparkSession, folder: str, group_schema: str = "") -> DataFrame:
    """Read reports as one row per metric, with its value, display text and confusion counts."""
    schema = StructType.fromDDL(", ".join(filter(None, [group_schema, REPORT_SCHEMA])))
    reports_df = spark.read.json(folder, schema, mode="FAILFAST").select(
        "*", f"{COUNTS_FIELD}.*"
    )
    metric_structs = (
        F.struct(
            F.lit(name).alias("metric"),
            F.col(f"{REPORT_FIELD}.{name}.*"),
            format_rate(rate_name).alias("display"),
        )
        for name, rate_name in REPORTED_RATES.items()
    )
    return reports_df.select("*", F.inline(F.array(*metric_structs))).drop(
        REPORT_FIELD, COUNTS_FIELD
    )
