"""Tests for reports on small inputs with hand-computed expected results."""

from __future__ import annotations

import math

import pytest

from seatcast.operators.metrics import compute_calibration_bins
from seatcast.plans import evaluation, feature_analysis, outcomes, poll_accuracy
from tests.support import is_close, collect_sorted_tuples


@pytest.fixture
def log(frame):
    """Return a factory for prediction logs from (model, split, fold, label, probability)."""
    schema = """prediction_id bigint, model_id bigint, split string, fold int, label int,
        probability double"""
    return lambda rows: frame(
        schema, [(prediction_id, *row) for prediction_id, row in enumerate(rows)]
    )


@pytest.fixture
def contests(frame):
    """Return a factory for one state's results from (year, district, REP votes out of 100)."""
    schema = """year int, state_po string, state_fips bigint, district bigint, party string,
        candidatevotes bigint, totalvotes bigint"""

    def build_party_rows(year: int, district: int, rep_votes: int) -> list[tuple]:
        votes = {"REPUBLICAN": rep_votes, "DEMOCRAT": 100 - rep_votes}
        return [
            (year, "AS", 1, district, *party_votes, 100)
            for party_votes in votes.items()
        ]

    return lambda results: frame(
        schema, [row for result in results for row in build_party_rows(*result)]
    )


@pytest.fixture
def polled(frame):
    """Return a factory for 2020 polls from (seat, end date, party, pct), plus the state lookup."""
    schema = "cycle int, state string, seat_number bigint, end_date string, party string, pct float"
    state_codes_df = frame("state_name string, state_po string", [("Ashland", "AS")])
    return lambda rows: (
        frame(schema, [(2020, "Ashland", *row) for row in rows]),
        state_codes_df,
    )


def test_calibration_assigns_probability_one_to_last_bin(log):
    predictions = [(0, 0.0), (0, 0.25), (1, 0.29), (1, 0.9), (1, 1.0)]
    bins_df = compute_calibration_bins(
        log((1, "test", None, *row) for row in predictions), ["model_id"]
    )
    expected = [(1, 0, 1, 0.0, 0.0), (1, 2, 2, 0.27, 0.5), (1, 9, 2, 0.95, 1.0)]
    assert is_close(collect_sorted_tuples(bins_df), expected)


def test_lowest_tied_threshold_is_evaluated_on_test_split(log):
    # Thresholds 0.3 and 0.8 both classify three of the four validation rows correctly.
    splits = {
        "validation": [(0, 0.1), (1, 0.3), (0, 0.6), (1, 0.8)],
        "test": [(0, 0.2), (1, 0.3), (1, 0.5), (0, 0.9)],
    }
    predictions_df = log(
        (1, split, None, *row) for split, rows in splits.items() for row in rows
    )
    assert collect_sorted_tuples(evaluation.tune_thresholds(predictions_df)) == [
        (1, 0.3, 4, 0.25, 0.75)
    ]


def test_candidate_ranking_ignores_single_class_folds(log):
    def build_fold(
        model_id: int, fold: int, pos_score: float, neg_score: float | None
    ) -> list[tuple]:
        return [
            (model_id, "cv", fold, 1, pos_score),
            (model_id, "cv", fold, 0, neg_score),
        ]

    fold_specs = [
        (1, 0, 0.9, 0.1),
        (1, 1, 0.1, 0.9),
        (2, 0, 0.9, 0.1),
        (2, 1, 0.1, None),
    ]
    fold_specs += [(3, 0, 0.5, 0.5), (4, 0, 0.9, None)]
    assert collect_sorted_tuples(
        evaluation.rank_candidates(
            log(row for spec in fold_specs for row in build_fold(*spec))
        )
    ) == [
        (1, 2, 0.5, 2, True),
        (2, 1, 1.0, 1, True),
        (3, 1, 0.5, 3, False),
        (4, 0, None, 4, False),
    ]


def test_feature_drift_compares_bin_proportions_across_years(frame):
    # With additive smoothing of 0.5, the bin proportions shift from (0.5, 0.5) to (0.3, 0.7).
    values_by_year = {2020: [0, 0, 1, 1], 2022: [0, 1, 1, 1]}
    schema = "year int, moved double, steady double, party_rep int"
    df = frame(
        schema,
        [
            (year, value, 5, 0)
            for year, values in values_by_year.items()
            for value in values
        ],
    )
    expected_psi = 0.2 * math.log(0.7 / 0.3)
    actual = collect_sorted_tuples(
        feature_analysis.compute_feature_drift(df, ["moved", "steady"])
    )
    assert is_close(actual, [("moved", 2, expected_psi), ("steady", 1, 0.0)])


def test_seat_flips_only_compare_elections_two_years_apart(contests):
    results = [(2016, 4, 70), (2018, 1, 60), (2018, 2, 40), (2018, 3, 40)]
    results += [(2020, 1, 45), (2020, 2, 50), (2020, 3, 30), (2020, 4, 20)]
    assert collect_sorted_tuples(outcomes.compute_seat_changes(contests(results))) == [
        (2016, 1, 1, 1, 0, 0, 0),
        (2018, 1, 3, 1, 0, 0, 0),
        (2020, 1, 4, 1, 3, 1, 1),
    ]


def test_leader_baseline_uses_latest_polls_for_both_parties(contests, polled):
    shares_by_seat = {1: (52, 48), 2: (51, 49), 3: (50, 50), 4: (40, 60), 5: (70, None)}
    poll_rows = [
        (seat, "10/1/20", party, share)
        for seat, party_shares in shares_by_seat.items()
        for party, share in zip(("REP", "DEM"), party_shares, strict=True)
    ]
    results_df = contests(
        (2020, seat, rep_votes)
        for seat, rep_votes in enumerate([55, 45, 55, 45, 55], start=1)
    )
    actual_df = poll_accuracy.evaluate_leader_baseline(
        results_df, *polled([*poll_rows, (1, "9/30/20", "REP", 10)])
    )
    assert collect_sorted_tuples(
        actual_df, "year", "tp", "fp", "fn", "tn", "accuracy"
    ) == [(2020, 1, 1, 1, 1, 0.5)]


def test_poll_errors_are_grouped_by_full_weeks_before_election(contests, polled):
    # The 2020 election was held on November 3.
    shares_by_date = {"11/4/20": 99, "11/3/20": 62, "10/28/20": 54, "10/27/20": 65}
    poll_tables = polled(
        (1, end_date, "REP", share) for end_date, share in shares_by_date.items()
    )
    actual_df = poll_accuracy.compute_lead_time_errors(
        contests([(2020, 1, 60)]), *poll_tables
    )
    assert collect_sorted_tuples(actual_df) == [
        (0, "REP", 2, -2, 4),
        (1, "REP", 1, 5, 5),
    ]
