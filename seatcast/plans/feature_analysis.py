"""Univariate feature analysis using the forest's binning and split criteria."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatcast.models.histograms import GAIN_TOLERANCE
from seatcast.models.settings import ForestSettings
from seatcast.operators import wide
from seatcast.operators.frames import create_local_dataframe
from seatcast.operators.quantiles import quantile_cuts, with_bin
from seatcast.operators.roc import exact_auc
from seatcast.operators.sketches import sketch_quantiles
from seatcast.plans.districts import TEST_YEAR, TRAIN_YEAR, filter_years
from seatcast.plans.feature_sets import LABEL

CUT_SKETCH_ACCURACY = 2_000


def compute_bin_counts(
    df: DataFrame, features: Sequence[str], max_bins: int = ForestSettings.max_bins
) -> DataFrame:
    """Bin each feature at exact training-year quantiles and count train and test rows per bin."""
    long_df = wide.unpivot_variables(
        filter_years(df, TRAIN_YEAR, TEST_YEAR), features, ["year", LABEL]
    )
    train_values_df = filter_years(long_df, TRAIN_YEAR).select(
        F.col("position").alias("series"), "value"
    )
    cuts_by_position = quantile_cuts(train_values_df, max_bins)
    # One row per feature, regardless of input size.
    cuts_df = create_local_dataframe(
        df.sparkSession,
        [
            (i, cuts_by_position[i].values if i in cuts_by_position else [])
            for i in range(len(features))
        ],
        "position int, cuts array<double>",
    )
    joined_df = long_df.join(F.broadcast(cuts_df), "position")
    is_train = F.col("year") == TRAIN_YEAR
    counts_df = (
        with_bin(joined_df, F.col("value"), "cuts", max_bins - 1, "bin")
        .groupBy("position", "bin", F.get("cuts", F.col("bin") - 1).alias("lower_cut"))
        .agg(
            F.count_if(is_train).alias("n_train"),
            F.count_if(is_train & (F.col(LABEL) == 1)).alias("n_train_positive"),
            F.count_if(~is_train).alias("n_test"),
        )
    )
    return _with_feature_name(counts_df, features)


def compute_feature_drift(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the train and test years.

    PSI is 0 for identical bin distributions; values above about 0.25 are commonly treated as
    drift. Bin counts are smoothed by adding 0.5 so that empty bins give a finite result.
    """
    # Each window partition holds only one row per bin.
    feature_window = Window.partitionBy("feature")
    smoothed_counts = {name: F.col(f"n_{name}") + 0.5 for name in ("train", "test")}
    proportions = {
        name: count / F.sum(count).over(feature_window)
        for name, count in smoothed_counts.items()
    }
    train, test = F.col("train"), F.col("test")
    return (
        compute_bin_counts(df, features)
        .withColumns(proportions)
        .groupBy("feature")
        .agg(
            F.count("*").cast("int").alias("n_bins"),
            F.sum((test - train) * F.log(test / train)).alias("stability_index"),
        )
    )


def compute_approx_cuts(
    df: DataFrame, features: Sequence[str], max_bins: int = ForestSettings.max_bins
) -> DataFrame:
    """Approximate every feature's cut points in a single pass, with at most 0.05% rank error."""
    probabilities = [step / max_bins for step in range(1, max_bins)]
    cuts_df = (
        sketch_quantiles(
            wide.unpivot_variables(df, features),
            "position",
            probabilities,
            CUT_SKETCH_ACCURACY,
        )
        .withColumnRenamed("count", "n_rows")
        .select("position", "n_rows", F.posexplode("quantiles").alias("index", "cut"))
        .select("position", (F.col("index") + 1).alias("step"), "n_rows", "cut")
    )
    return _with_feature_name(cuts_df, features)


def find_best_splits(
    df: DataFrame, features: Sequence[str], settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return each feature's best root split on the training year, or nulls if none is valid."""
    bins_df = compute_bin_counts(
        filter_years(df, TRAIN_YEAR), features, settings.max_bins
    )
    # Each window partition holds only one row per bin.
    feature_window = Window.partitionBy("feature")
    left_window = feature_window.orderBy("bin").rowsBetween(
        Window.unboundedPreceding, -1
    )
    p = settings.base_probability
    count = F.col("n_train")
    bin_stats = {
        "g": p * count - F.col("n_train_positive"),
        "h": p * (1 - p) * count,
        "n": count,
    }
    candidates_df = bins_df.select(
        "feature",
        F.col("lower_cut").alias("threshold"),
        *(
            F.sum(stat).over(left_window).alias(f"{name}_left")
            for name, stat in bin_stats.items()
        ),
        *(
            F.sum(stat).over(feature_window).alias(f"{name}_all")
            for name, stat in bin_stats.items()
        ),
    ).withColumns(
        {
            f"{name}_right": F.col(f"{name}_all") - F.col(f"{name}_left")
            for name in bin_stats
        }
    )

    def leaf_value(side: str) -> Column:
        return (0 - F.col(f"g_{side}")) / (F.col(f"h_{side}") + settings.leaf_penalty)

    def leaf_score(side: str) -> Column:
        return -leaf_value(side) * F.col(f"g_{side}")

    best_splits_df = (
        candidates_df.filter(F.least("h_left", "h_right") >= settings.min_child_weight)
        .withColumn(
            "gain", leaf_score("left") + leaf_score("right") - leaf_score("all")
        )
        .withColumn("greatest", F.max("gain").over(feature_window))
        .filter(F.col("gain") >= F.col("greatest") - GAIN_TOLERANCE)
        .withColumn("place", F.row_number().over(feature_window.orderBy("threshold")))
        .filter(F.col("place") == 1)
        .withColumns({f"{side}_value": leaf_value(side) for side in ("left", "right")})
        .select("feature", "threshold", "gain", "n_left", "left_value", "right_value")
    )
    features_df = create_local_dataframe(
        df.sparkSession, zip(features), "feature string"
    )
    return features_df.join(best_splits_df, "feature", "left")


def single_feature_auc(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per year and feature, using the feature value as the score."""
    long_df = wide.unpivot_variables(
        df.withColumnRenamed(LABEL, "label"), features, ["year", "label"]
    )
    return _with_feature_name(
        exact_auc(long_df, ["year", "position"], "value"), features
    )


def _with_feature_name(df: DataFrame, features: Sequence[str]) -> DataFrame:
    named_df = df.withColumn("position", wide.variable_name(features))
    return named_df.withColumnRenamed("position", "feature")
