"""Tests for the boosted forest: brute-force parity, partition invariance and holdout evaluation."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seatcast.models import histograms, training_set
from seatcast.models.boosting import FitSpec, Trainer, fit_forest, fit_forests
from seatcast.models.classifier import Classifier
from seatcast.models.early_stopping import LossCurve
from seatcast.models.growth import TreeGrower
from seatcast.models.settings import UNSAMPLED, ForestSettings
from seatcast.models.slices import read_slices
from seatcast.models.training_set import TrainingSet
from seatcast.operators import reduction
from seatcast.operators.frames import MissingColumnsError, TooLargeError
from seatcast.plans.feature_sets import SURVEY_AND_POLL_FEATURES, examples
from seatcast.plans.training import fit_classifier
from seatcast.queries import features, training
from seatcast.sources import storage
from seatcast.sources.tables import SCHEMAS, Tables
from tests import brute_force
from tests.support import (
    copy_tables,
    is_close,
    pairwise_auc,
    read_pandas,
    collect_sorted_tuples,
)

SMALL_FOREST = ForestSettings(rounds=2, trees_per_round=6)
STUMP = replace(UNSAMPLED, rounds=1, max_depth=1, learning_rate=1, min_child_weight=0)


@pytest.fixture
def four_rows(frame):
    rows = [(x, float(x), int(x > 2)) for x in (1, 2, 3, 4)]
    return frame("row_id bigint, x double, party_rep int", rows)


@pytest.fixture(scope="module")
def data(spark, sample) -> TrainingSet:
    train_df = Tables(spark, sample)["model_inputs"].where("year = 2020")
    return TrainingSet.of(
        examples(train_df, SURVEY_AND_POLL_FEATURES),
        SURVEY_AND_POLL_FEATURES,
        SMALL_FOREST.max_bins,
    )


def read_training_data(data_dir: str) -> pd.DataFrame:
    return read_pandas(data_dir, "model_inputs").query("year == 2020")


def assert_same_forest(left, right) -> None:
    np.testing.assert_equal(left.all_rounds.rounds, right.all_rounds.rounds)


class TestHandWorked:
    def test_single_stump_matches_expected_values(self, four_rows):
        classifier = fit_classifier(four_rows, ["x"], STUMP)
        stump = classifier.forest.rounds[0]
        assert (stump.threshold[0], stump.gain[0]) == pytest.approx((3, 4 / 3))
        predictions_pdf = classifier.predict(four_rows).toPandas()
        assert list(predictions_pdf["probability"]) == pytest.approx(
            [0.3392436] * 2 + [0.6607564] * 2
        )
        assert list(predictions_pdf["prediction"]) == [0, 0, 1, 1]

    @pytest.mark.parametrize("limit", [{"min_child_weight": 1}, {"gamma": 1.5}])
    def test_regularization_prevents_split_and_tie_predicts_zero(
        self, four_rows, limit
    ):
        classifier = fit_classifier(four_rows, ["x"], replace(STUMP, **limit))
        assert (
            collect_sorted_tuples(
                classifier.predict(four_rows), "probability", "prediction"
            )
            == [(0.5, 0)] * 4
        )

    def test_empty_training_set_predicts_base_probability(self, four_rows):
        settings = replace(SMALL_FOREST, base_probability=0.2)
        classifier = fit_classifier(four_rows.where("x < 0"), ["x"], settings)
        assert classifier.predict(four_rows).first().probability == pytest.approx(0.2)

    def test_equal_loss_does_not_count_as_improvement(self):
        curve = LossCurve((0.6, 0.5, 0.5, 0.55, 0.4), patience=2)
        assert (curve.best, curve.last_allowed, curve.has_stopped) == (1, 3, True)


class TestAgainstBruteForce:
    def test_boosted_stumps(self, spark, folder):
        train_pdf = read_training_data(folder)
        thresholds = brute_force.get_split_thresholds(
            train_pdf, SURVEY_AND_POLL_FEATURES
        )
        margin = np.zeros(len(train_pdf))
        expected = []
        for boost_round in range(10):
            train_pdf = brute_force.with_gradients(train_pdf, margin)
            split = brute_force.find_best_split(train_pdf, thresholds)
            left_mask = train_pdf[split.feature] < split.threshold
            leaf_values = [
                0.5 * brute_force.leaf_value(train_pdf[mask])
                for mask in (left_mask, ~left_mask)
            ]
            margin += np.where(left_mask, *leaf_values)
            loss = brute_force.mean_log_loss(
                train_pdf["party_rep"], 1 / (1 + np.exp(-margin))
            )
            expected.append((boost_round, *split, *leaf_values, loss))
        assert is_close(
            collect_sorted_tuples(training.boosted_stumps(spark, folder)), expected
        )

    def test_single_deep_tree(self, spark, folder):
        train_pdf = brute_force.with_gradients(read_training_data(folder), 0)
        thresholds = brute_force.get_split_thresholds(
            train_pdf, SURVEY_AND_POLL_FEATURES
        )

        def grow_subtree(node_pdf: pd.DataFrame, node_id: int, depth: int):
            split = (
                brute_force.find_best_split(node_pdf, thresholds) if depth < 5 else None
            )
            node_stats = (
                node_id,
                depth,
                len(node_pdf),
                brute_force.leaf_value(node_pdf),
            )
            if split is None or split.gain < 1:
                yield (*node_stats, None, None, None)
                return
            yield (*node_stats, *split)
            left_mask = node_pdf[split.feature] < split.threshold
            yield from grow_subtree(node_pdf[left_mask], 2 * node_id, depth + 1)
            yield from grow_subtree(node_pdf[~left_mask], 2 * node_id + 1, depth + 1)

        expected = sorted(grow_subtree(train_pdf, 1, 0))
        assert is_close(
            collect_sorted_tuples(training.depthwise_tree_fit(spark, folder)), expected
        )

    def test_each_tree_trains_on_its_sampled_rows_and_features(self, spark, data):
        settings = replace(SMALL_FOREST, max_depth=7, min_child_weight=6)
        forest = fit_forests(data, [FitSpec(settings)])[0].forest
        nodes_pdf = forest.to_frame(spark).toPandas()
        scored_df = data.examples.withColumns(
            {
                "draw": F.xxhash64("row_id"),
                "probability": forest.probability(F.col("features")),
            }
        )
        train_pdf = scored_df.withColumnRenamed("label", "party_rep").toPandas()
        thresholds = brute_force.get_split_thresholds(
            train_pdf, SURVEY_AND_POLL_FEATURES
        )
        margin = np.zeros(len(train_pdf))

        for boost_round, trees in nodes_pdf.groupby("boost_round"):
            train_pdf = brute_force.with_gradients(train_pdf, margin)
            request = TreeGrower(
                settings, boost_round, len(SURVEY_AND_POLL_FEATURES)
            ).request(len(train_pdf))
            sample_masks = request.sampling.drawn(
                slice(None), train_pdf["draw"].to_numpy().view(np.uint64)
            )
            for tree_index, tree in trees.groupby("tree"):
                train_pdf["sampled"] = sample_masks[tree_index]
                sampled_features = [
                    SURVEY_AND_POLL_FEATURES[i] for i in request.features[tree_index]
                ]
                assert train_pdf["sampled"].mean() == pytest.approx(0.8, abs=0.07)
                assert len(sampled_features) == 11
                best_split = brute_force.find_best_split(
                    train_pdf.query("sampled"),
                    {f: thresholds[f] for f in sampled_features},
                )
                assert tuple(tree.iloc[0][list(best_split._fields)]) == pytest.approx(
                    tuple(best_split)
                )
                for leaf, leaf_pdf in brute_force.iter_leaf_rows(tree, train_pdf):
                    expected_value = (
                        0.5 / 6 * brute_force.leaf_value(leaf_pdf.query("sampled"))
                    )
                    assert leaf["leaf_value"] == pytest.approx(
                        expected_value, abs=1e-10
                    )
                    margin[leaf_pdf.index] += expected_value
        np.testing.assert_allclose(train_pdf["probability"], 1 / (1 + np.exp(-margin)))


class TestDistribution:
    def test_trees_are_independent_of_partitioning(self, data, monkeypatch):
        (baseline_fit,) = fit_forests(data, [FitSpec(SMALL_FOREST)])
        monkeypatch.setattr(training_set, "SLICE_BYTES", 5_000)
        monkeypatch.setattr(histograms, "SHARD_CELLS", 2_000)
        monkeypatch.setattr(histograms, "PAIRS_PER_TILE", 500)
        monkeypatch.setattr(reduction, "MAX_FAN_IN", 3)
        monkeypatch.setattr(reduction, "MAX_FETCHED_BYTES", 0)
        assert data.n_slices == 1 and replace(data).n_slices > 3
        assert_same_forest(
            baseline_fit,
            fit_forest(
                data.examples.repartition(5), SURVEY_AND_POLL_FEATURES, SMALL_FOREST
            ),
        )

    @pytest.mark.parametrize("fraction", [0.02, 0.8])
    def test_trees_sample_rows_independently_at_configured_fraction(self, fraction):
        row_hashes = np.random.default_rng(0).integers(
            2**64, size=100_000, dtype=np.uint64
        )
        sampling = TreeGrower(
            ForestSettings(row_fraction=fraction), 0, n_features=1
        ).sampling
        sample_masks = sampling.drawn(slice(None), row_hashes)
        assert sample_masks.mean(axis=1) == pytest.approx(fraction, abs=0.005)
        assert (sample_masks[1:] & sample_masks[:-1]).mean(axis=1) == pytest.approx(
            fraction**2, abs=0.006
        )

    def test_slice_emits_only_non_empty_histogram_cells(self, four_rows, monkeypatch):
        cell_counts = []

        def spy_reduce_arrays(slices_df, summarize, *args):
            cell_counts.extend(
                len(cells) for *_, cells in summarize(slices_df.toArrow().to_batches())
            )
            return reduction.reduce_arrays(slices_df, summarize, *args)

        monkeypatch.setattr(histograms, "reduce_arrays", spy_reduce_arrays)
        monkeypatch.setattr(training_set, "SLICE_BYTES", 60)
        fit_classifier(four_rows, ["x"], STUMP)
        assert sum(cell_counts) == 4

    def test_duplicate_rows_are_distributed_across_slices(self, spark, monkeypatch):
        monkeypatch.setattr(training_set, "SLICE_BYTES", 800 * 26)
        constant_exprs = ("7 AS row_id", "1 AS label", "array(1d) AS features")
        duplicate_data = TrainingSet.of(
            spark.range(0, 3200, 1, 32).selectExpr(*constant_exprs), ["x"], 48
        )
        slices = read_slices(duplicate_data.sliced(0.0).toArrow().to_batches())
        sizes = [len(data_slice.labels) for data_slice in slices]
        assert sum(sizes) == 3200
        assert max(sizes) <= 1600

    def test_batched_fits_match_individual_fits(self, data):
        overrides = [
            {"max_depth": 1},
            {"max_depth": 4},
            {"gamma": 9.0},
            {"learning_rate": 0.1},
        ]
        specs = [FitSpec(replace(SMALL_FOREST, **override)) for override in overrides]
        for spec, batched_fit in zip(specs, fit_forests(data, specs), strict=True):
            assert_same_forest(batched_fit, fit_forests(data, [spec])[0])

    def test_resumed_fit_matches_fit_from_scratch(self, data):
        trainer = Trainer(data, SMALL_FOREST.base_probability)
        (partial_fit,) = trainer.fit([FitSpec(replace(SMALL_FOREST, rounds=1))])
        assert_same_forest(
            *trainer.fit(
                [FitSpec(SMALL_FOREST), FitSpec(SMALL_FOREST, resume=partial_fit)]
            )
        )

    def test_rejects_forest_exceeding_max_nodes(self, data):
        with pytest.raises(TooLargeError, match="max_depth"):
            fit_forests(data, [FitSpec(replace(SMALL_FOREST, max_nodes=10))])


class TestHeldOut:
    def test_forest_predicts_holdout_year_without_leakage(
        self, spark, sample, tmp_path
    ):
        predictions_pdf = (
            training.boosted_forest_fit(spark, sample).toPandas().set_index("row_id")
        )
        holdout_pdf = predictions_pdf.query("year == 2022")
        assert pairwise_auc(holdout_pdf["label"], holdout_pdf["probability"]) >= 0.9
        assert (
            brute_force.mean_log_loss(holdout_pdf["label"], holdout_pdf["probability"])
            < 0.45
        )

        train_table = pa.Table.from_pandas(
            read_training_data(sample)[::-1], preserve_index=False
        )
        train_only_dir = copy_tables(
            sample, tmp_path / "earlier", model_inputs=train_table
        )
        refit_pdf = (
            training.boosted_forest_fit(spark, train_only_dir)
            .toPandas()
            .set_index("row_id")
        )
        assert refit_pdf.equals(predictions_pdf.loc[refit_pdf.index])

    def test_early_stopping_saves_best_round(self, spark, sample, tmp_path):
        history_pdf = training.early_stopping_fit(
            spark, sample, str(tmp_path)
        ).toPandas()
        best_round = history_pdf["validation_loss"].idxmin()
        assert list(history_pdf["boost_round"]) == list(range(min(45, best_round + 21)))
        assert list(history_pdf.index[history_pdf["is_best"]]) == [best_round]
        assert history_pdf["train_loss"].is_monotonic_decreasing

        validation_ids_df = (
            features.holdout_split(spark, sample)
            .where("split = 'validation'")
            .select("row_id")
        )
        best_model = Classifier.load(spark, f"{tmp_path}/model")
        scored_pdf = best_model.predict(
            Tables(spark, sample)["model_inputs"].join(validation_ids_df, "row_id")
        ).toPandas()
        loss = brute_force.mean_log_loss(
            scored_pdf["party_rep"], scored_pdf["probability"]
        )
        assert (
            len(scored_pdf)
            == history_pdf["n_validation"][0]
            == math.ceil(len(read_training_data(sample)) / 10)
        )
        assert loss == pytest.approx(history_pdf["validation_loss"][best_round])
        assert loss < 0.69

    def test_feature_importance_ranks_predictive_feature_first(self, spark, awkward):
        importance_pdf = (
            training.forest_feature_importance(spark, awkward)
            .toPandas()
            .set_index("feature")
        )
        assert sorted(importance_pdf.index) == sorted(SURVEY_AND_POLL_FEATURES)
        assert importance_pdf["gain_share"].sum() == pytest.approx(1)
        assert importance_pdf["gain_share"].idxmax() == "c3"
        assert list(importance_pdf.loc["c15"]) == [0, 0, 0]


class TestBadInput:
    @pytest.mark.parametrize(
        ("column", "value", "message"),
        [
            ("x", math.nan, "null or NaN"),
            ("x", None, "null or NaN"),
            ("party_rep", 2, "0 or 1"),
        ],
    )
    def test_invalid_training_rows_raise_descriptive_error(
        self, four_rows, column, value, message
    ):
        invalid_col = F.when(F.col("row_id") == 1, value).otherwise(F.col(column))
        with pytest.raises(Exception, match=message):
            fit_classifier(four_rows.withColumn(column, invalid_col), ["x"], STUMP)

    @pytest.mark.parametrize(
        "name", ["rounds", "max_depth", "max_bins", "row_fraction"]
    )
    def test_rejects_invalid_settings(self, name):
        with pytest.raises(ValueError, match=name):
            ForestSettings(**{name: 0})

    def test_predict_rejects_missing_feature_column(self, four_rows):
        with pytest.raises(MissingColumnsError, match="x"):
            fit_classifier(four_rows, ["x"], STUMP).predict(four_rows.drop("x"))

    @pytest.mark.parametrize("lost", [storage.MANIFEST, "part-*"])
    def test_load_rejects_incomplete_model_bundle(self, spark, awkward, tmp_path, lost):
        nodes_df = Tables(spark, awkward)["forest_nodes"]
        Classifier.from_node_table(nodes_df, "with_polls").save(spark, str(tmp_path))
        next(tmp_path.glob(lost)).unlink()
        with pytest.raises(storage.IncompleteOutputError):
            Classifier.load(spark, str(tmp_path))

    @pytest.mark.parametrize("right_node", [0, 9])
    def test_rejects_tree_with_cycle_or_missing_child(self, frame, right_node):
        rows = [
            ("m", 0, 0, 0, "x", 1.0, 1, right_node, 0.0),
            ("m", 0, 0, 1, "", 0.0, -1, -1, 1.0),
        ]
        with pytest.raises(ValueError, match="missing or reached twice"):
            Classifier.from_node_table(frame(SCHEMAS["forest_nodes"], rows), "m")

    def test_leaf_only_forest_requires_no_feature_columns(self, spark, four_rows):
        fitted = fit_classifier(four_rows, ["x"], replace(STUMP, gamma=9))
        loaded = Classifier.from_node_table(fitted.to_node_table(spark, "bare"), "bare")
        assert (
            collect_sorted_tuples(loaded.predict(four_rows.drop("x")), "probability")
            == [(0.5,)] * 4
        )
