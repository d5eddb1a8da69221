"""Check that the approximate reports stay within their documented error bounds."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from seatcast.operators import sketches
from seatcast.operators.quantiles import quantile_cuts
from seatcast.plans.feature_sets import SURVEY_AND_POLL_FEATURES
from seatcast.queries import evaluation, features, snapshots
from seatcast.queries.evaluation_sql import SCORABLE_PREDICTIONS, build_rank_auc_sql
from tests.brute_force import STATES
from tests.support import (
    connect_duckdb,
    get_physical_plan,
    read_pandas,
    collect_sorted_tuples,
)


def assert_near_rank(
    values: pd.Series, value: float, probability: float, error: float
) -> None:
    assert (values == value).any()
    assert (values < value).sum() <= (probability + error) * len(values) + 1
    assert (values <= value).sum() >= (probability - error) * len(values) - 1


def test_variable_percentiles_are_within_rank_error(spark, folder):
    valid_values = {}
    for year in (2020, 2022):
        snapshot = read_pandas(folder, f"snapshot_{year}")
        for name, values in (
            snapshot[snapshot["state"].isin(STATES)].filter(regex="^q").items()
        ):
            if (values >= 0).any():
                valid_values[year, name] = values[values >= 0]
    actual = collect_sorted_tuples(snapshots.variable_quantiles_approx(spark, folder))
    assert [row[:3] for row in actual] == [
        (*key, percentile)
        for key in sorted(valid_values)
        for percentile in (5, 25, 50, 75, 95)
    ]
    for year, name, percentile, n_values, value in actual:
        assert n_values == len(valid_values[year, name])
        assert_near_rank(valid_values[year, name], value, percentile / 100, error=0.002)


def test_bin_cuts_are_within_rank_error(spark, folder):
    inputs_pdf = read_pandas(folder, "model_inputs").query("year == 2020")
    actual = collect_sorted_tuples(features.quantile_cuts_approx(spark, folder))
    assert len(actual) == 47 * len(SURVEY_AND_POLL_FEATURES)
    for feature, step, n_rows, cut in actual:
        assert n_rows == len(inputs_pdf)
        assert_near_rank(inputs_pdf[feature], cut, step / 48, error=0.0005)


def test_partition_sketches_are_tree_merged_without_coalesce(spark, monkeypatch):
    df = spark.range(0, 60_000, 1, 20).selectExpr(
        "int(id % 2) AS series", "sqrt(id) AS value"
    )
    single_level_cuts = quantile_cuts(df, 48)
    monkeypatch.setattr(sketches, "MAX_FAN_IN", 3)
    assert quantile_cuts(df, 48) == single_level_cuts

    quantiles_df = sketches.sketch_quantiles(
        df, "series", [0.01, 0.5, 0.7], accuracy=200
    )
    plan = get_physical_plan(quantiles_df)
    assert (plan.count("Coalesce"), plan.count(") FlatMapGroupsInArrow")) == (0, 2)
    for series, count, quantiles in collect_sorted_tuples(quantiles_df):
        values = pd.Series(range(series, 60_000, 2)).map(math.sqrt)
        assert count == len(values)
        for probability, value in zip([0.01, 0.5, 0.7], quantiles, strict=True):
            assert_near_rank(values, value, probability, error=1 / 200)


def test_approximate_auc_is_within_tolerance(spark, folder):
    exact = (
        connect_duckdb(folder)
        .sql(build_rank_auc_sql(SCORABLE_PREDICTIONS, "model_id", "probability"))
        .fetchall()
    )
    expected = [pytest.approx(row, abs=0.004) for row in sorted(exact)]
    assert collect_sorted_tuples(evaluation.auc_approx(spark, folder)) == expected
