"""Queries for election winners, label quality and poll accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.plans import outcomes, poll_accuracy, preparation
from seatcast.sources.csv_files import read_csv, write_csv
from seatcast.sources.storage import new_scratch_dir
from seatcast.sources.tables import Tables

RESULTS_AND_POLLS = ("house_outcomes", "house_polls", "state_codes")


def contest_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contest's winning ballot lines, with their party code and survey join key."""
    winners_df = outcomes.winners(
        Tables(spark, data_dir)["house_outcomes"], count_as="n_winners"
    )
    return winners_df.select(
        *("year", "state_fips", "state_po", "district", "geo_id", "candidate", "party"),
        *("candidatevotes", "totalvotes", F.col("n_winners").cast("int")),
    )


def winner_party_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the winners' parties, using the training year's vocabulary for both years."""
    return outcomes.one_hot_encode_parties(Tables(spark, data_dir)["house_outcomes"])


def contest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contests with label quality issues, one row per contest and finding."""
    return outcomes.audit_contests(Tables(spark, data_dir)["house_outcomes"])


def seat_totals_and_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count REP seats per state and year, with gains and losses since the previous election."""
    return outcomes.compute_seat_changes(Tables(spark, data_dir)["house_outcomes"])


def outcomes_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the outcomes as CSV partitioned by year, and read them back unchanged."""
    outcomes_df = Tables(spark, data_dir)["house_outcomes"]
    csv_dir = f"{output_dir or new_scratch_dir(spark, 'export')}/house_outcomes.csv"
    write_csv(outcomes_df, csv_dir, partition_by=["year"])
    return read_csv(spark, csv_dir, outcomes_df.schema).select(*outcomes_df.columns)


def district_poll_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each surveyed district's winner, latest poll averages and missing-poll indicators."""
    return preparation.build_district_table(Tables(spark, data_dir))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source coverage per district, showing what the preparation joins would drop."""
    return preparation.join_coverage(Tables(spark, data_dir))


def poll_leader_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline that predicts a win for the party leading the latest polls."""
    return poll_accuracy.evaluate_leader_baseline(
        *Tables(spark, data_dir).read(*RESULTS_AND_POLLS)
    )


def poll_share_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of individual REP poll shares for predicting REP wins, per cycle."""
    return poll_accuracy.compute_share_auc(
        *Tables(spark, data_dir).read(*RESULTS_AND_POLLS)
    )


def pollster_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pollster's bias and mean absolute error against vote share, per party."""
    return poll_accuracy.compute_pollster_errors(
        *Tables(spark, data_dir).read(*RESULTS_AND_POLLS)
    )


def poll_error_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute poll error by weeks before the election, to assess using only the latest polls."""
    return poll_accuracy.compute_lead_time_errors(
        *Tables(spark, data_dir).read(*RESULTS_AND_POLLS)
    )
