"""Tests for forecasts from a pretrained model and their SHAP explanations."""

from __future__ import annotations

import math
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatcast.models import shapley
from seatcast.models.basis import SvdBasis
from seatcast.models.classifier import Classifier
from seatcast.models.settings import ForestSettings
from seatcast.operators.frames import MissingColumnsError
from seatcast.plans.forecast import ElectionModel, predict_year
from seatcast.plans.training import fit_classifier
from seatcast.queries import polls_sql, workflows
from seatcast.sources.tables import SCHEMAS, Tables
from tests.brute_force import STATES, iter_leaf_rows
from tests.support import (
    connect_duckdb,
    get_physical_plan,
    read_pandas,
    collect_sorted_tuples,
)


def test_forecast_matches_tree_traversal_and_contributions_sum_to_margin(spark, sample):
    snapshot = read_pandas(sample, "snapshot_2024").set_index("geo_id").sort_index()
    snapshot = snapshot[snapshot["state"].isin(STATES)]
    loadings = read_pandas(sample, "saved_basis")
    basis = loadings.pivot(index="variable", columns="component", values="loading")
    survey_values = snapshot[basis.index].astype(float)
    n_invalid = (~(survey_values.ge(0) & survey_values.lt(math.inf))).sum(axis=1)
    party_shares = connect_duckdb(sample).sql(
        f"""SELECT geo_id, rep FROM '{sample}/snapshot_2024.parquet'
        JOIN state_codes ON state = state_fips JOIN ({polls_sql.PARTY_SHARES}) USING (state_po)
        WHERE cycle = 2024 AND district = try_cast(congressional_district AS BIGINT)"""
    )
    rep = party_shares.df().set_index("geo_id")["rep"].reindex(snapshot.index)
    features = (
        (survey_values @ basis)
        .add_prefix("s")
        .assign(rep=rep.fillna(0), rep_indicator=rep.isna() * 1)
    )
    features = features[n_invalid == 0]
    margin = 0.0 * n_invalid[n_invalid == 0]
    for _, tree in read_pandas(sample, "saved_forest").groupby(["boost_round", "tree"]):
        for leaf, leaf_rows in iter_leaf_rows(tree, features):
            margin[leaf_rows.index] += leaf["leaf_value"]

    actual = (
        workflows.predict_with_saved_model(spark, sample)
        .toPandas()
        .sort_values("geo_id")
    )
    assert list(actual["n_bad_cells"]) == list(n_invalid) and n_invalid.any()
    np.testing.assert_allclose(
        actual["probability"], 1 / (1 + np.exp(-margin.reindex(n_invalid.index)))
    )

    explanations = workflows.explain_forecast(spark, sample).toPandas()
    explanations = explanations.pivot(index="geo_id", columns="feature")
    np.testing.assert_allclose(
        explanations["feature_value"][features.columns], features, atol=1e-6
    )
    reconstructed_margin = (
        explanations["contribution"].sum(axis=1) + explanations["base_margin", "rep"]
    )
    np.testing.assert_allclose(reconstructed_margin, margin, atol=1e-8)


def test_shap_values_match_mean_contributions_over_feature_permutations(spark, sample):
    feature_names = ["c0", "c1", "rep", "year"]
    df = Tables(spark, sample)["model_inputs"]
    settings = ForestSettings(
        rounds=2, trees_per_round=2, max_depth=6, min_child_weight=1
    )
    forest = fit_classifier(df.where("year = 2020"), feature_names, settings).forest
    nodes = {row[:3]: row for row in forest.to_frame(spark).collect()}

    def compute_expected_margin(
        known_features: dict, node_key: tuple | None = None
    ) -> float:
        if node_key is None:
            return sum(
                compute_expected_margin(known_features, root)
                for root in nodes
                if root[2] == 0
            )
        node = nodes[node_key]
        if node.left_node == -1:
            return node.leaf_value
        children = [
            (*node_key[:2], child) for child in (node.left_node, node.right_node)
        ]
        if node.feature in known_features:
            return compute_expected_margin(
                known_features, children[known_features[node.feature] >= node.threshold]
            )
        covers = [nodes[child].cover for child in children]
        return np.average(
            [compute_expected_margin(known_features, child) for child in children],
            weights=covers,
        )

    assert shapley.base_margin(forest) == pytest.approx(compute_expected_margin({}))
    feature_vector = F.array(*feature_names).cast("array<double>")
    for values, actual in df.select(
        feature_vector, shapley.shap_values(forest, feature_vector)
    ).take(5):
        expected = np.zeros(len(feature_names))
        for order in permutations(range(len(feature_names))):
            margins = [
                compute_expected_margin(
                    {feature_names[i]: values[i] for i in order[:k]}
                )
                for k in range(5)
            ]
            expected[list(order)] += np.diff(margins) / 24
        assert actual == pytest.approx(expected, abs=1e-12)


def test_model_requires_only_its_own_variables_and_components(spark, frame, awkward):
    loadings_df = frame(
        "component int, variable string, loading double", [(1, "Q1", 2.0)]
    )
    nodes_df = frame(
        Tables(spark, awkward).schema("saved_forest").toDDL(),
        [
            (0, 0, 0, "s1", 4.0, 1, 2, 0.0, 2.0),
            (0, 0, 1, "", 0.0, -1, -1, 0.0, 1.0),
            (0, 0, 2, "", 0.0, -1, -1, 1.0, 1.0),
        ],
    )
    values = [1.9, 2.0, None, math.nan, math.inf, -1.0]
    snapshot_df = frame("geo_id string, q1 double", zip("abcdef", values, strict=True))
    snapshot_df = snapshot_df.withColumns({"state": F.lit(1), "q2": F.lit(-1)})
    tables = Tables(spark, awkward)
    model = ElectionModel.from_tables(loadings_df, nodes_df)
    predictions_df = predict_year(tables, model, snapshot_df, 2024)
    actual = collect_sorted_tuples(
        predictions_df, "geo_id", "n_bad_cells", "prediction"
    )
    assert [row[1:] for row in actual] == [(0, 0), (0, 1), *[(1, None)] * 4]
    with pytest.raises(MissingColumnsError, match="q1"):
        predict_year(tables, model, snapshot_df.drop("q1"), 2024)
    with pytest.raises(ValueError, match="unknown features: s2"):
        ElectionModel.from_tables(loadings_df, nodes_df.replace("s1", "s2"))


class TestPollsOfAForecast:
    @pytest.fixture
    def predict(self, spark, frame, tmp_path):
        """Forecast five districts from synthetic polls with a decision stump that splits at 45."""
        poll_rows = [
            *[(2024, "Alabama", 1, "10/2/24", "REP", 40.0)] * 2,
            (2024, "Alabama", 1, "10/2/24", "REP", 70.0),
            (2024, "Alabama", 1, "9/30/24", "REP", 10.0),
            (2024, "Alabama", 1, "10/9/24", "DEM", 30.0),
            (2022, "Alabama", 1, "10/9/24", "REP", 10.0),
            (2024, "Alabama", 2, "10/2/24", "DEM", 60.0),
            (2024, "Alabama", 3, "10/1/24", "REP", 60.0),
            (2024, "Alabama", 3, "10/2/24", "REP", math.nan),
            (None, "Alabama", 4, "10/2/24", "REP", 60.0),
            (2024, None, 4, "10/2/24", "REP", 60.0),
            (2024, "Alabama", None, "10/2/24", "REP", 60.0),
            (2024, "Alabama", 4, None, "REP", 60.0),
            (2024, "Alabama", 4, "10/2/24", None, 60.0),
        ]
        schema = (
            "cycle int, state string, seat_number bigint, end_date string, party string"
        )
        tables = Tables(spark, str(tmp_path))
        frame(f"{schema}, pct double", poll_rows).write.parquet(
            tables.location("house_polls")
        )
        frame(
            "geo_id string, state bigint, congressional_district string, q1 double",
            [
                (district, 1, district, 1.0)
                for district in ("01", "02", "03", "04", "ZZ")
            ],
        ).write.parquet(tables.location("snapshot_2024"))
        loadings_df = frame(SCHEMAS["saved_basis"], [(1, "q1", 1.0)])

        def predict_with_stump(split_feature: str):
            nodes = [
                ("stump", 0, 0, 0, split_feature, 45.0, 1, 2, 0.0),
                ("stump", 0, 0, 1, "", 0.0, -1, -1, -1.0),
                ("stump", 0, 0, 2, "", 0.0, -1, -1, 1.0),
            ]
            classifier = Classifier.from_node_table(
                frame(SCHEMAS["forest_nodes"], nodes), "stump"
            )
            model = ElectionModel(SvdBasis.from_loadings(loadings_df), classifier)
            return predict_year(tables, model, tables.snapshot(2024), 2024)

        return predict_with_stump

    def test_shuffles_only_party_used_by_model(self, predict, as_on_a_cluster):
        plan = get_physical_plan(predict("rep"))
        assert "EqualTo(party,REP)" in plan
        shuffle_keys = re.findall(r"hashpartitioning\((.*district.*?), \d+\)", plan)
        # One shuffle by day (to spread out a skewed race), one by race, and one per join side.
        assert (
            len(shuffle_keys) == 4
            and sum("end_date" in keys for keys in shuffle_keys) == 1
        )

    def test_duplicate_answers_are_counted_and_null_keys_do_not_match(self, predict):
        assert collect_sorted_tuples(
            predict("rep"), "geo_id", "rep", "rep_indicator", "prediction"
        ) == [
            ("01", 50, 0, 1),
            *((district, 0, 1, 0) for district in ("02", "03", "04", "ZZ")),
        ]

    def test_model_with_dem_feature_uses_dem_polls(self, predict):
        assert collect_sorted_tuples(
            predict("dem").where("prediction = 1"), "geo_id"
        ) == [("02",)]
