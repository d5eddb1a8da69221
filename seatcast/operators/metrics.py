"""Binary classification metrics, computed per group.

Inputs have a 0/1 ``label`` and the predicted ``probability`` of the positive class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.functions.numbers import flag, format_ratio

COUNTS = ("tp", "fp", "fn", "tn")
RATES = ("accuracy", "precision", "recall", "label_auc")
DECISION_THRESHOLD = 0.5
MIN_PROBABILITY = 1e-16


def prediction(probability_column: str = "probability") -> Column:
    """Return the predicted class. A probability of exactly 0.5 maps to 0."""
    return flag(F.col(probability_column) > DECISION_THRESHOLD)


def confusion_counts(
    df: DataFrame, keys: Sequence[Column | str], predicted: Column | None = None
) -> DataFrame:
    """Count true and false positives and negatives. Also supports streaming DataFrames."""
    predicted_positive = (prediction() if predicted is None else predicted) == 1
    is_positive = F.col("label") == 1
    return df.groupBy(*keys).agg(
        F.count_if(predicted_positive & is_positive).alias("tp"),
        F.count_if(predicted_positive & ~is_positive).alias("fp"),
        F.count_if(~predicted_positive & is_positive).alias("fn"),
        F.count_if(~predicted_positive & ~is_positive).alias("tn"),
    )


def row_count() -> Column:
    """Return the row count as the sum of the confusion counts."""
    return F.expr(" + ".join(COUNTS))


def compute_rate(name: str) -> Column:
    """Compute one of ``RATES`` from the confusion counts.

    Precision and recall are 0 if undefined. ``label_auc``, the area under the ROC curve of the
    predicted classes, is the mean per-class recall and is null if a class is absent.
    """
    numerator, denominator = _rate_as_fraction(name)
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def format_rate(name: str, percent_places: int = 1) -> Column:
    """Format a rate for display: accuracy like ``87.5%``, the others like ``0.60``."""
    numerator, denominator = _rate_as_fraction(name)
    if name == "accuracy":
        return F.concat(
            format_ratio(100 * numerator, denominator, percent_places), F.lit("%")
        )
    return format_ratio(numerator, denominator, 2)


def classification_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, the confusion counts and all rates in one pass."""
    return confusion_counts(df, keys).select(
        *keys,
        row_count().alias("n_rows"),
        *COUNTS,
        *(compute_rate(name).alias(name) for name in RATES),
    )


def confusion_matrix(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return nine cells per group: counts by actual and predicted class, with ``All`` totals."""
    cells = {("0", "0"): "tn", ("0", "1"): "fp", ("1", "0"): "fn", ("1", "1"): "tp"}
    classes = {"0": "0", "1": "1", "All": "01"}
    entries = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            sum(
                F.col(cells[a, p]) for a in classes[actual] for p in classes[predicted]
            ).alias("n"),
        )
        for actual in classes
        for predicted in classes
    ]
    return confusion_counts(df, keys).select(*keys, F.inline(F.array(*entries)))


def log_loss(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute mean binary cross-entropy, clipped to stay finite when the likelihood is 0."""
    probability = F.col("probability")
    likelihood = F.when(F.col("label") == 1, probability).otherwise(1 - probability)
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(likelihood < MIN_PROBABILITY).alias("n_clipped"),
        F.avg(-F.log(F.greatest(likelihood, F.lit(MIN_PROBABILITY)))).alias("loss"),
    )


def compute_calibration_bins(
    df: DataFrame, keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean probability and observed positive rate per equal-width probability bin."""
    bin_index = F.least(F.floor(F.col("probability") * n_bins), F.lit(n_bins - 1))
    return df.groupBy(*keys, bin_index.cast("int").alias("bin")).agg(
        F.count("*").alias("n_rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("observed_rate"),
    )


def _rate_as_fraction(name: str) -> tuple[Column, Column]:
    """Return the integer numerator and denominator, as decimals since products overflow bigint."""
    tp, fp, fn, tn = (F.col(count).cast("decimal(15,0)") for count in COUNTS)
    one = F.lit(1)
    match name:
        case "accuracy":
            return tp + tn, tp + fp + fn + tn
        case "precision":
            return tp, F.greatest(tp + fp, one)
        case "recall":
            return tp, F.greatest(tp + fn, one)
        case "label_auc":
            return tp * (tn + fp) + tn * (tp + fn), 2 * (tp + fn) * (tn + fp)
    raise ValueError(f"Unknown rate {name}; choose from {', '.join(RATES)}")
