"""Measure poll accuracy against election outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.functions.numbers import flag
from seatcast.operators.groups import aggregate_top_rows
from seatcast.operators.joins import join_skewed
from seatcast.operators.metrics import confusion_counts, compute_rate
from seatcast.operators.roc import exact_auc
from seatcast.plans.outcomes import LABEL_PARTY, has_votes, is_rep, party_code, winners
from seatcast.plans.polls import (
    MAJOR_PARTIES,
    RACE,
    get_dated_answers,
    get_major_party_answers,
    pivot_party_shares,
)

# Smaller differences between poll averages are floating-point error and count as a tie.
MIN_LEAD = 1e-9


def evaluate_leader_baseline(
    outcomes: DataFrame, polls: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Compute yearly confusion counts and accuracy for a baseline that picks the poll leader."""
    shares_df = pivot_party_shares(get_dated_answers(polls, state_codes)).dropna(
        subset=["rep", "dem"]
    )
    joined_df = join_skewed(
        winners(outcomes).filter(has_votes()).withColumn("label", flag(is_rep())),
        shares_df.withColumnRenamed("cycle", "year"),
        ["year", "state_po", "district"],
        counts_from=outcomes,
    )
    rep_leads = flag(F.col("rep") - F.col("dem") > MIN_LEAD)
    return confusion_counts(joined_df, ["year"], rep_leads).withColumn(
        "accuracy", compute_rate("accuracy")
    )


def compute_share_auc(
    outcomes: DataFrame, polls: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Compute the ROC AUC per cycle of individual REP poll shares as predictors of a REP win."""
    labels_df = aggregate_top_rows(
        outcomes.withColumnRenamed("year", "cycle"),
        RACE,
        "candidatevotes",
        {"label": F.max(flag(is_rep()))},
    )
    answers_df = get_major_party_answers(polls, state_codes).filter(
        (F.col("party") == LABEL_PARTY) & F.col("pct").isNotNull()
    )
    return exact_auc(
        join_skewed(answers_df.select(*RACE, "pct"), labels_df, RACE), ["cycle"], "pct"
    )


def compute_pollster_errors(
    outcomes: DataFrame, polls: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Compute vote share bias and mean absolute error per pollster and party."""
    return _aggregate_errors_by(
        "pollster", get_major_party_answers(polls, state_codes), outcomes
    )


def compute_lead_time_errors(
    outcomes: DataFrame, polls: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Compute bias and mean absolute error by party and full weeks from poll end to election."""
    # Election day is the Tuesday after the first of November.
    election_day = F.next_day(F.make_date("cycle", F.lit(11), F.lit(1)), "Tuesday")
    weeks_before = F.floor(F.date_diff(election_day, "end_date") / 7).cast("int")
    answers_df = get_dated_answers(polls, state_codes).withColumn(
        "weeks_before", weeks_before
    )
    return _aggregate_errors_by(
        "weeks_before", answers_df.filter(F.col("weeks_before") >= 0), outcomes
    )


def _aggregate_errors_by(
    group_col: str, answers_df: DataFrame, outcomes: DataFrame
) -> DataFrame:
    party_votes = (
        F.sum(F.when(party_code() == party, F.col("candidatevotes"))).alias(party)
        for party in MAJOR_PARTIES
    )
    results_df = (
        outcomes.withColumnRenamed("year", "cycle")
        .groupBy(*RACE)
        .agg(F.max("totalvotes").alias("totalvotes"), *party_votes)
        .filter(has_votes())
    )
    shares_df = answers_df.filter(F.col("pct").between(0, 100)).select(
        *RACE, group_col, "party", "pct"
    )
    votes = F.coalesce(
        *(F.when(F.col("party") == party, F.col(party)) for party in MAJOR_PARTIES)
    )
    error = F.col("pct") - 100.0 * votes / F.col("totalvotes")
    return (
        join_skewed(shares_df, results_df, RACE)
        .filter(votes.isNotNull())
        .groupBy(group_col, "party")
        .agg(
            F.count("*").alias("n_answers"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
        )
    )
