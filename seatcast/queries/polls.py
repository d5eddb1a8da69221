"""Queries for poll averages and poll data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatcast.plans import polls
from seatcast.sources.storage import new_scratch_dir
from seatcast.sources.tables import Tables


def latest_poll_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each major party's mean share on its latest poll end date, per race and cycle."""
    return polls.compute_latest_averages(_load_answers(spark, data_dir))


def latest_poll_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poll answers behind each latest average, for debugging unexpected values."""
    return polls.get_latest_answers(
        *Tables(spark, data_dir).read("house_polls", "state_codes")
    )


def poll_margin_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both parties' averages per race, ranking each cycle's races by absolute margin."""
    return polls.compute_race_margins(_load_answers(spark, data_dir))


def poll_average_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averages as of the 1st of August through November, to avoid leakage in backtests."""
    return polls.compute_averages_as_of(_load_answers(spark, data_dir))


def poll_date_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the averages that would differ if end dates were compared as strings."""
    return polls.find_date_order_conflicts(_load_answers(spark, data_dir))


def poll_state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state spelling in the polls with its postal code and row and race counts."""
    return polls.summarize_state_spellings(
        *Tables(spark, data_dir).read("house_polls", "state_codes")
    )


def polls_validated_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw polls into a typed table, quarantine invalid rows, and return counts by status."""
    raw_df, state_codes_df = Tables(spark, data_dir).read("house_polls", "state_codes")
    return polls.load_polls(
        raw_df, state_codes_df, output_dir or new_scratch_dir(spark, "polls")
    )


def _load_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls.get_dated_answers(
        *Tables(spark, data_dir).read("house_polls", "state_codes")
    )
