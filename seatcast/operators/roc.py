"""Per-group ROC curves and AUC for rows with a 0/1 ``label`` and a score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.operators.ranking import (
    RANGE_BUCKET_COLUMN,
    with_range_buckets,
    with_running_totals,
    so_far,
)
from seatcast.operators.sketches import quantile_sketch


def exact_auc(
    df: DataFrame, group_cols: Sequence[str], score_col: str = "probability"
) -> DataFrame:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs; ties count as half.

    Pairs are never materialized. Concordant pairs are counted within each score bucket, and each
    positive also outranks all negatives in lower buckets. ``auc`` is null if a class is absent.
    """
    bucketed_df = with_range_buckets(
        _aggregate_by_score(df, group_cols, score_col), [*group_cols, score_col]
    )
    bucket_counts_df = _merge_score_blocks(
        bucketed_df, [RANGE_BUCKET_COLUMN, *group_cols], score_col
    )
    return _merge_score_blocks(
        bucket_counts_df, group_cols, RANGE_BUCKET_COLUMN
    ).select(*group_cols, "n_positive", "n_negative", _auc_from_counts().alias("auc"))


def approximate_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str = "probability",
    max_error: float = 0.004,
) -> DataFrame:
    """Estimate AUC to within ``max_error``, using one aggregation that shuffles only sketches.

    Each class is approximated by evenly spaced quantiles of its scores. This shifts its CDF by at
    most half a step plus the sketch error, regardless of how the scores are distributed.
    """
    steps = round(2 / max_error)
    midpoints = [(step + 0.5) / steps for step in range(steps)]

    def sketch_class_scores(label: int) -> Column:
        scores = F.when(F.col("label") == label, F.col(score_col))
        return F.transform(
            quantile_sketch(scores, midpoints, accuracy=4 * steps),
            lambda value: F.struct(F.lit(label).alias("label"), value.alias(score_col)),
        )

    sketches_df = df.groupBy(*group_cols).agg(
        F.struct(*_class_counts()).alias("exact"),
        F.concat(sketch_class_scores(1), sketch_class_scores(0)).alias("stand_ins"),
    )
    keys = [*group_cols, "exact"]
    score_counts_df = _aggregate_by_score(
        sketches_df.select(*keys, F.inline_outer("stand_ins")), keys, score_col
    )
    return _merge_score_blocks(score_counts_df, keys, score_col).select(
        *group_cols, "exact.*", _auc_from_counts().alias("auc")
    )


def roc_curve(
    df: DataFrame, group_cols: Sequence[str], score_col: str = "probability"
) -> DataFrame:
    """Return true and false positive counts and rates for rows at or above each distinct score."""
    totals_df = with_running_totals(
        _aggregate_by_score(df, group_cols, score_col),
        group_cols,
        [F.desc(score_col)],
        ["n_positive", "n_negative"],
    )
    return totals_df.select(
        *group_cols,
        F.col(score_col).alias("threshold"),
        F.col("n_positive_running").alias("tp"),
        F.col("n_negative_running").alias("fp"),
        F.try_divide("n_positive_running", "n_positive_total").alias("tpr"),
        F.try_divide("n_negative_running", "n_negative_total").alias("fpr"),
    )


def find_best_threshold(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the lowest inclusive probability threshold that maximizes accuracy in each group."""
    sort_key = F.struct(F.col("tp") - F.col("fp"), -F.col("threshold"))
    roc_df = roc_curve(df, group_cols)
    return roc_df.groupBy(*group_cols).agg(
        F.max_by("threshold", sort_key).alias("threshold")
    )


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(F.col("label") == 0).alias("n_negative"),
    ]


def _aggregate_by_score(
    df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Aggregate to one block per distinct score. Its pairs all tie, so each adds 0.5 to ``wins``."""
    counts_df = df.groupBy(*group_cols, score_col).agg(*_class_counts())
    return counts_df.withColumn("wins", F.col("n_positive") / 2 * F.col("n_negative"))


def _merge_score_blocks(
    blocks_df: DataFrame, group_cols: Sequence[str], order: str
) -> DataFrame:
    """Merge each group's blocks, which must cover disjoint score ranges ascending by ``order``."""
    negatives_below = F.sum("n_negative").over(so_far(group_cols, [order])) - F.col(
        "n_negative"
    )
    concordant_pairs = (
        F.col("wins") + F.col("n_positive").cast("double") * negatives_below
    )
    return (
        blocks_df.withColumn("wins", concordant_pairs)
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins"))
        )
    )


def _auc_from_counts() -> Column:
    return F.try_divide(
        "wins", F.col("n_positive").cast("double") * F.col("n_negative")
    )
