"""Forest training, hyperparameter tuning, model comparison and model inspection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import closing
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.models.boosting import FitSpec, fit_forest, fit_forests
from seatcast.models.classifier import Classifier
from seatcast.models.cross_validation import CrossValidation, mean_area
from seatcast.models.forest import Forest, compute_loss_curves
from seatcast.models.search import Grid, HalvingSearch
from seatcast.models.settings import ForestSettings
from seatcast.models.training_set import TrainingSet
from seatcast.models.trees import LEAF
from seatcast.operators.frames import create_local_dataframe, union_all
from seatcast.operators.metrics import COUNTS, RATES, classification_summary
from seatcast.plans.districts import TRAIN_YEAR
from seatcast.plans.feature_sets import (
    LABEL,
    POLL_FEATURES,
    examples,
    filter_splits,
    read_sets,
    score_columns,
    read_stored_rank,
    with_split,
)
from seatcast.session import map_concurrently
from seatcast.sources import storage


def fit_classifier(
    df: DataFrame, features: Sequence[str], settings: ForestSettings = ForestSettings()
) -> Classifier:
    """Fit a forest with fixed settings on labelled rows that have a ``row_id``."""
    return Classifier(fit_forest(examples(df, features), features, settings).forest)


def search(
    split_df: DataFrame,
    features: Sequence[str],
    search_dir: str,
    grid: Grid = Grid(),
    settings: ForestSettings = ForestSettings(),
) -> HalvingSearch:
    """Create a halving search on the train split, with early stopping on the validation split."""
    examples_df = examples(split_df, features)
    train_df = filter_splits(examples_df, "train")
    validation_df = filter_splits(examples_df, "validation")
    return HalvingSearch(train_df, validation_df, features, search_dir, grid, settings)


def refit_and_save_best_model(tuner: HalvingSearch, model_dir: str) -> Classifier:
    """Refit and save the best candidate, recording its hyperparameters in the manifest."""
    classifier = Classifier(tuner.refit())
    parameters = tuner.winner.candidate._asdict() | {"rounds": tuner.winner.rounds}
    classifier.save(tuner.train.sparkSession, model_dir, parameters=parameters)
    return classifier


def get_comparison_feature_sets(rank: int) -> dict[str, tuple[str, ...]]:
    """Return the first ``rank`` component score columns, with and without the poll features."""
    return {
        "survey_only": score_columns(rank),
        "with_polls": score_columns(rank) + POLL_FEATURES,
    }


def compare_feature_sets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    grid: Grid = Grid(),
    feature_sets: Mapping[str, Sequence[str]] | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Tune and refit a forest per feature set on the same split, and evaluate it on every split.

    Reads ``train_set`` and ``test_set``. By default, compares all component scores with and
    without poll features. Writes each feature set's search results and model, plus ``metrics``.
    """
    feature_sets = feature_sets or get_comparison_feature_sets(
        read_stored_rank(spark, input_dir)
    )
    split_df = with_split(
        read_sets(spark, input_dir, chain(*feature_sets.values())), TRAIN_YEAR
    )

    def evaluate_feature_set(name: str) -> DataFrame:
        tuner = search(
            split_df, feature_sets[name], f"{output_dir}/{name}/search", grid, settings
        )
        predictions_df = refit_and_save_best_model(
            tuner, f"{output_dir}/{name}/model"
        ).predict(split_df)
        summary_df = classification_summary(
            predictions_df.withColumnRenamed(LABEL, "label"), ["split"]
        )
        best_param_cols = (
            F.lit(value).alias(key)
            for key, value in tuner.winner.candidate._asdict().items()
        )
        feature_set_col = F.lit(name).alias("feature_set")
        return summary_df.select(
            feature_set_col, "split", "n_rows", *best_param_cols, *COUNTS, *RATES
        )

    reports = map_concurrently(spark, evaluate_feature_set, feature_sets)
    return storage.write_table(union_all(reports.values()), f"{output_dir}/metrics")


def grid_scores(
    df: DataFrame,
    features: Sequence[str],
    grid: Grid,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Cross-validate every grid candidate and return the AUC per candidate and held-out fold."""
    with closing(CrossValidation(examples(df, features), features, settings)) as cv:
        aucs_by_candidate = cv.areas(grid.candidates(), settings.rounds)
    return create_local_dataframe(
        df.sparkSession,
        [
            (*candidate, fold, *cv.sizes(fold), auc, mean_area(fold_aucs))
            for candidate, fold_aucs in aucs_by_candidate.items()
            for fold, auc in enumerate(fold_aucs)
        ],
        "max_depth int, gamma double, learning_rate double, fold int, n_train bigint, "
        "n_held bigint, auc double, mean_auc double",
    )


def train_with_early_stopping(
    split_df: DataFrame,
    features: Sequence[str],
    settings: ForestSettings,
    model_dir: str,
) -> DataFrame:
    """Train with early stopping, save the best model, and return train and validation losses."""
    spark = split_df.sparkSession
    examples_df = examples(split_df, features)
    train_df = filter_splits(examples_df, "train")
    validation_df = filter_splits(examples_df, "validation")
    training_set = TrainingSet.of(
        train_df, features, settings.max_bins, validation=validation_df
    )
    (fit_result,) = fit_forests(training_set, [FitSpec(settings)])
    Classifier(fit_result.forest).save(spark, model_dir)

    (train_losses,) = compute_loss_curves([fit_result.all_rounds], train_df)
    validation_curve = fit_result.validation_loss
    sizes = (training_set.n_examples, training_set.n_validation)
    return create_local_dataframe(
        spark,
        [
            (
                step,
                *sizes,
                train_losses[step] if train_losses else None,
                loss,
                step == validation_curve.best,
            )
            for step, loss in enumerate(validation_curve.losses)
        ],
        "boost_round int, n_train bigint, n_validation bigint, train_loss double, "
        "validation_loss double, is_best boolean",
    )


def compute_feature_importance(spark: SparkSession, forest: Forest) -> DataFrame:
    """Return each feature's split count, gain and share of the forest's total gain."""
    splits_df = forest.to_frame(spark).filter(F.col("left_node") != LEAF)
    importance_df = splits_df.groupBy("feature").agg(
        F.count("*").alias("n_splits"), F.sum("gain").alias("gain")
    )
    features_df = create_local_dataframe(spark, zip(forest.features), "feature string")
    gain_share = F.try_divide("gain", splits_df.agg(F.sum("gain")).scalar())
    return (
        features_df.join(importance_df, "feature", "left")
        .fillna(0)
        .withColumn("gain_share", gain_share)
    )


def trace_boosted_stumps(
    df: DataFrame, features: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Fit one decision stump per boosting round and return each round's split and training loss."""
    if (settings.trees_per_round, settings.max_depth) != (1, 1):
        raise ValueError("A stump trace needs trees_per_round and max_depth of 1")
    examples_df = examples(df, features)
    forest = fit_forest(examples_df, features, settings).forest
    trace = []
    for (step, stump), loss in zip(
        forest.rounds.items(), *compute_loss_curves([forest], examples_df)
    ):
        if stump.feature[0] == LEAF:
            break
        split = features[stump.feature[0]], stump.threshold[0], stump.gain[0]
        trace.append((step, *split, *stump.value[1:], loss))
    return create_local_dataframe(
        df.sparkSession,
        trace,
        "boost_round int, feature string, threshold double, gain double, left_value double, "
        "right_value double, train_loss double",
    )


def fit_single_tree(
    df: DataFrame, features: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Fit one tree and return its nodes. The root is 1, and node i has children 2i and 2i + 1."""
    if (settings.trees_per_round, settings.rounds) != (1, 1):
        raise ValueError("A single tree needs trees_per_round and rounds of 1")
    tree = fit_forest(examples(df, features), features, settings).forest.rounds[0]
    row_hessian = settings.base_probability * (1 - settings.base_probability)
    node_ids, nodes = np.ones(tree.n_nodes, int), []
    for idx in range(tree.n_nodes):
        split = (None, None, None)
        if tree.feature[idx] != LEAF:
            split = features[tree.feature[idx]], tree.threshold[idx], tree.gain[idx]
            node_ids[tree.right[idx] - 1], node_ids[tree.right[idx]] = (
                2 * node_ids[idx],
                2 * node_ids[idx] + 1,
            )
        n_rows = round(tree.cover[idx] / row_hessian)
        nodes.append((node_ids[idx], tree.depth[idx], n_rows, tree.value[idx], *split))
    return create_local_dataframe(
        df.sparkSession,
        nodes,
        "node int, depth int, n_rows bigint, value double, feature string, threshold double, "
        "gain double",
    )
