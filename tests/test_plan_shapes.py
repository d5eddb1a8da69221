"""Check that the physical query plans remain suitable for large and skewed data."""

from __future__ import annotations

import re

import pytest

from seatcast import queries
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan(spark, awkward, monkeypatch):
    """Provide physical plans by query name, disabling checkpoints to expose the full lineage."""
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    return lambda name: get_physical_plan(
        queries.get_queries_by_name()[name](spark, awkward)
    )


@pytest.mark.parametrize(
    "name",
    [
        "latest_poll_average",
        "latest_poll_rows",
        "poll_average_as_of",
        "poll_date_order_audit",
        "contest_winners",
        "contest_audit",
        "district_poll_table",
        "join_coverage",
        "pollster_error",
        "state_variable_means",
        "classification_metrics",
    ],
)
def test_plan_avoids_unscalable_operators_and_python_udfs(plan, name):
    forbidden_operators = r"Window|collect_list|SinglePartition|Cartesian|NestedLoop|Python|InArrow|InPandas"
    assert not re.findall(forbidden_operators, plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "holdout_split",
        "stratified_folds",
        "reduce_dimensions",
        "model_bundle_round_trip",
    ],
)
def test_fitted_transforms_do_not_shuffle(plan, name):
    assert not re.findall("Exchange|BatchEvalPython", plan(name))


def test_poll_scan_is_pruned_and_dates_are_parsed_once(plan):
    physical_plan = plan("latest_poll_average")
    assert "In(party, [DEM,REP])" in physical_plan
    assert "pollster" not in physical_plan
    assert physical_plan.count("regexp_replace") == 1
