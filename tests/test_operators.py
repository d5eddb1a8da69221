"""Test the generic operators against brute-force results, covering ties, nulls and hot keys."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seatcast.operators import encoding, metrics, quantiles, reduction, roc
from seatcast.operators.frames import TooLargeError, collect_bounded
from seatcast.operators.groups import aggregate_top_rows, filter_max_rows_per_group
from seatcast.operators.joins import broadcast_if_small, join_skewed
from seatcast.operators.quantiles import (
    compute_order_statistics,
    quantile_cuts,
    with_bin,
)
from seatcast.operators.ranking import with_running_totals, with_rank
from seatcast.operators.splits import holdout_condition, stratified_fold
from tests.support import pairwise_auc, get_physical_plan, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


class TestJoins:
    @pytest.fixture
    def skewed(self, spark):
        """Return a DataFrame where half of the rows share one hot key and some keys are null."""
        key = F.when(F.col("id") % 2 == 0, 0).when(
            F.col("id") % 7 > 0, F.col("id") % 40
        )
        return spark.range(0, 800, 1, 8).select(key.alias("key"))

    @pytest.mark.parametrize("how", ["inner", "left"])
    def test_salted_join_matches_unsalted_join(self, frame, skewed, how):
        lookup_df = frame(
            "key int, name string", [(key, f"n{key}") for key in (*range(30), None)]
        )
        salted_df = join_skewed(skewed, lookup_df, ["key"], how, rows_per_salt=9)
        assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
            skewed.join(lookup_df, "key", how)
        )

    def test_hot_key_is_spread_across_partitions(self, frame, skewed):
        joined_df = join_skewed(
            skewed, frame("key bigint", [(0,)]), ["key"], rows_per_salt=50
        )
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
        assert partition_sizes.total() == 400
        assert max(partition_sizes.values()) <= 200

    def test_broadcasts_lookup_only_within_limit(self, spark):
        df, lookup_df = spark.range(100), spark.range(10)
        assert "Broadcast" in get_physical_plan(
            df.join(broadcast_if_small(lookup_df, limit=10), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            df.join(broadcast_if_small(lookup_df, limit=9), "id")
        )

    def test_collect_bounded_raises_instead_of_truncating(self, spark):
        assert collect_bounded(spark.range(5), 5, "ids").num_rows == 5
        with pytest.raises(TooLargeError, match="more than 4 ids"):
            collect_bounded(spark.range(5), 4, "ids")


class TestGroups:
    @pytest.fixture
    def lines(self, frame):
        rows = [("a", 5, 1), ("a", 5, 1), ("a", 5, 4), ("a", 2, 9), ("a", None, 9)]
        rows += [("b", None, 1), ("c", -1, None)]
        return frame("key string, votes int, size int", rows)

    def test_keeps_tied_and_duplicate_top_rows(self, lines):
        top_df = filter_max_rows_per_group(lines, ["key"], "votes", count_as="n")
        assert collect_sorted_tuples(top_df) == [
            ("a", 5, 1, 3),
            ("a", 5, 1, 3),
            ("a", 5, 4, 3),
            ("c", -1, None, 1),
        ]

    def test_aggregates_top_rows_and_whole_group_together(self, lines):
        summary_df = aggregate_top_rows(
            lines, ["key"], "votes", {"s": F.sum("size")}, {"n": F.count("*")}
        )
        assert collect_sorted_tuples(summary_df) == [("a", 5, 6, 4), ("c", -1, None, 1)]


class TestRanking:
    @pytest.fixture
    def values(self) -> pd.DataFrame:
        rng = np.random.default_rng(0)
        group = rng.choice(["hot", "b", "c"], 400, p=[0.8, 0.19, 0.01])
        value = rng.integers(0, 60, 400)
        return pd.DataFrame({"id": range(400), "group": group, "value": value})

    def test_running_totals_carry_across_partitions(self, spark, values):
        totals_df = with_running_totals(
            spark.createDataFrame(values), ["group"], [F.desc("id")], ["value"]
        )
        by_group = values[::-1].groupby("group")["value"]
        expected = zip(
            values["id"], by_group.cumsum()[::-1], by_group.transform("sum")[::-1]
        )
        assert collect_sorted_tuples(
            totals_df, "id", "value_running", "value_total"
        ) == list(expected)

    def test_ties_share_rank_and_nulls_are_unranked(self, spark, values):
        ranked_df = with_rank(
            spark.createDataFrame(values), ["group"], F.nullifzero("value"), "place"
        )
        expected_ranks = (
            values[values["value"] > 0].groupby("group")["value"].rank(method="min")
        )
        assert collect_sorted_tuples(ranked_df, "id", "place") == [
            (n, expected_ranks.get(n)) for n in values["id"]
        ]


class TestQuantiles:
    @pytest.mark.parametrize("few", [0, quantiles.MAX_FETCHED_TALLIES])
    def test_order_statistics_are_exact_beyond_sketch_accuracy(
        self, spark, monkeypatch, few
    ):
        monkeypatch.setattr(quantiles, "MAX_FETCHED_TALLIES", few)
        rng = np.random.default_rng(1)
        half_zeros = rng.normal(size=30_000) * rng.integers(0, 2, 30_000)
        series = [
            rng.lognormal(0, 9, 60_000),
            half_zeros,
            np.full(500, 3.0),
            np.array([-1.0]),
        ]
        values_pdf = pd.concat(
            pd.DataFrame({"series": n, "value": v}) for n, v in enumerate(series)
        )

        def get_target_ranks(n: int) -> list[int]:
            return [1, *(i * n // 7 + 1 for i in range(1, 7)), n]

        df = spark.createDataFrame(values_pdf).repartition(5)
        actual = compute_order_statistics(df, get_target_ranks)
        for series_id, values in enumerate(series):
            expected = np.sort(values)[np.array(get_target_ranks(len(values))) - 1]
            assert actual[series_id] == (len(values), list(expected))

    def test_integers_beyond_double_precision_stay_exact(self, frame):
        df = frame("series int, value bigint", [(0, 2**62 + n) for n in range(50)])
        assert compute_order_statistics(df, lambda n: [18])[0].values == [2**62 + 17]

    def test_cuts_are_distinct_and_skip_missing_values(self, frame):
        values = [0.0] * 6 + [1.0, 2.0, None, math.nan]
        df = frame("series int, value double", [(0, value) for value in values])
        assert quantile_cuts(df, max_bins=4) == {0: (8, [0.0, 1.0])}

    def test_bin_index_counts_cuts_at_or_below_value(self, frame):
        df = frame(
            "value double, cuts array<int>", [(v / 2, [1, 2, 3, 5]) for v in range(13)]
        )
        binned_df = with_bin(df, df.value, "cuts", 7, "bin")
        assert [row[1] for row in collect_sorted_tuples(binned_df, "value", "bin")] == [
            sum(cut <= v / 2 for cut in (1, 2, 3, 5)) for v in range(13)
        ]


class TestSplits:
    @pytest.mark.parametrize(("n_rows", "n_held"), [(0, 0), (1, 1), (30, 3), (435, 44)])
    def test_holdout_has_exact_size(self, spark, n_rows, n_held):
        df = spark.range(n_rows)
        assert df.where(holdout_condition(df, "id", 0.1, seed=2)).count() == n_held

    def test_holdout_depends_on_seed_but_not_order_or_partitioning(self, spark):
        def get_holdout_ids(df, seed: int) -> list[int]:
            return [
                row[0]
                for row in collect_sorted_tuples(
                    df.where(holdout_condition(df, "id", 0.1, seed))
                )
            ]

        df = spark.range(6000)
        baseline_ids = get_holdout_ids(df, 2)
        assert (
            get_holdout_ids(df.orderBy(F.desc("id")).repartition(3), 2) == baseline_ids
        )
        assert get_holdout_ids(df, 3) != baseline_ids
        assert 0.4 < np.mean(np.array(baseline_ids) < 3000) < 0.6

    def test_folds_are_consecutive_blocks_within_each_label(self, frame):
        ids = {0: [-9, 1, 4, 30, 31, 32, 900], 1: [2, 3]}
        df = frame(
            "id bigint, label int", [(n, label) for label in ids for n in ids[label]]
        )
        folds_df = df.select("label", "id", stratified_fold(df, "id", "label", 3))
        assert [row[2] for row in collect_sorted_tuples(folds_df)] == [
            0,
            0,
            0,
            1,
            1,
            2,
            2,
            0,
            1,
        ]


class TestMetrics:
    @pytest.fixture
    def scored(self, frame):
        return lambda pairs: frame("label int, probability double", pairs)

    def test_metrics_match_hand_computed_confusion_matrix(self, scored):
        df = scored([(1, 0.9)] * 3 + [(1, 0.5)] + [(0, 0.6)] * 2 + [(0, 0.1)] * 4)
        assert tuple(metrics.classification_summary(df, []).first()) == pytest.approx(
            (10, 3, 2, 1, 4, 0.7, 0.6, 0.75, 17 / 24)
        )
        counts = {(a, p): n for a, p, n in metrics.confusion_matrix(df, []).collect()}
        assert [counts["1", "0"], counts["All", "1"], counts["0", "All"]] == [1, 5, 6]

    def test_single_class_has_zero_precision_and_recall_and_null_auc(self, scored):
        df = scored([(0, 0.2), (0, 0.3)])
        summary = metrics.classification_summary(df, []).first()
        assert (summary.precision, summary.recall, summary.label_auc) == (0, 0, None)
        assert roc.exact_auc(df, []).first().auc is None
        assert collect_sorted_tuples(roc.approximate_auc(df, [])) == [(0, 2, None)]

    def test_auc_and_log_loss_match_hand_computed_values(self, scored):
        df = scored([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)])
        assert roc.exact_auc(df, []).first().auc == 0.875
        assert metrics.log_loss(df, []).first().loss == pytest.approx(
            0.438905, abs=1e-6
        )

    def test_log_loss_clips_confidently_wrong_prediction(self, scored):
        loss = metrics.log_loss(scored([(1, 0.0), (0, 0.0)]), []).first()
        assert (loss.n_clipped, loss.loss) == (1, pytest.approx(-math.log(1e-16) / 2))

    def test_exact_and_approximate_auc_match_pairwise_auc(self, spark):
        rng = np.random.default_rng(2)
        labels = rng.integers(0, 2, 5000)
        signal = 1 / (1 + np.exp(-rng.normal(labels, 1)))
        scores_by_model = {
            "spread": signal,
            "tied": signal.round(1),
            "crowded": 1 - 1e-9 * (1 - signal),
            "constant": np.full(5000, 0.3),
        }
        model_pdfs = (
            pd.DataFrame({"model": n, "label": labels, "score": s})
            for n, s in scores_by_model.items()
        )
        df = spark.createDataFrame(pd.concat(model_pdfs))
        expected = {
            name: pairwise_auc(labels, scores)
            for name, scores in scores_by_model.items()
        }
        exact_df = roc.exact_auc(df, ["model"], "score")
        approx_df = roc.approximate_auc(df, ["model"], "score")
        assert dict(collect_sorted_tuples(exact_df, "model", "auc")) == pytest.approx(
            expected, abs=1e-12
        )
        assert dict(collect_sorted_tuples(approx_df, "model", "auc")) == pytest.approx(
            expected, abs=0.004
        )


class TestEncoding:
    def test_missing_numbers_are_flagged_and_filled_but_text_is_not(self, frame):
        df = frame(
            "name string, rep double", [("a", 0.0), ("b", math.nan), (None, None)]
        )
        filled_df = encoding.with_missing_indicators(df, ["rep"])
        assert collect_sorted_tuples(filled_df) == [
            (None, 0.0, 1),
            ("a", 0.0, 0),
            ("b", 0.0, 1),
        ]

    def test_unseen_and_null_categories_encode_as_all_zeros(self, frame):
        df = frame("id int, party string", enumerate(["Dem", "DEM", None, "NEW"]))
        vocabulary = encoding.fit_vocabulary(df.where("id < 3"), "party")
        encoded_df = encoding.one_hot_columns(df, "party", vocabulary)
        assert encoded_df.columns == ["id", "party_DEM", "party_Dem_"]
        assert collect_sorted_tuples(encoded_df) == [
            (0, 0, 1),
            (1, 1, 0),
            (2, 0, 0),
            (3, 0, 0),
        ]


class TestReduction:
    @pytest.mark.parametrize(
        ("n_parts", "fetched_bytes"), [(1, 0), (11, 0), (11, 64), (11, 999)]
    )
    def test_every_strategy_merges_in_order_and_finalizes_once(
        self, spark, monkeypatch, n_parts, fetched_bytes
    ):
        monkeypatch.setattr(reduction, "MAX_FAN_IN", 3)
        monkeypatch.setattr(reduction, "MAX_FETCHED_BYTES", fetched_bytes)

        def group_by_parity(batches):
            ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
            return (
                (parity, ids[0] // len(ids), ids[ids % 2 == parity])
                for parity in (0, 1)
            )

        df = spark.range(0, 44, 1, n_parts)
        actual = reduction.reduce_arrays(
            df,
            group_by_parity,
            np.concatenate,
            [8, 8],
            n_parts,
            lambda key, ids: ids + 100,
        )
        assert {key: list(ids) for key, ids in actual.items()} == {
            parity: list(range(100 + parity, 144, 2)) for parity in (0, 1)
        }

    def test_merge_fan_in_respects_byte_limit(self, spark):
        def track_max_fan_in(partials):
            return np.maximum(np.max(partials, axis=0), len(partials))

        vectors_df = spark.range(0, 20, 1, 20).select(F.array(F.lit(1.0)))
        partial_bytes = reduction.MAX_MERGED_BYTES // 4
        assert (
            reduction.reduce_matrix(
                vectors_df, 1, lambda rows: rows[0], track_max_fan_in, partial_bytes
            )
            == 4
        )

    def test_empty_input_returns_none(self, spark):
        vectors_df = spark.range(0).select(F.array(F.lit(1.0)))
        assert (
            reduction.reduce_matrix(
                vectors_df, 1, lambda rows: rows.sum(axis=0), sum, 8
            )
            is None
        )
