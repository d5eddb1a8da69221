"""Derive contest winners, which provide the labels, from ballot lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatcast.operators.encoding import fit_vocabulary, one_hot_rows
from seatcast.operators.groups import aggregate_top_rows, filter_max_rows_per_group
from seatcast.operators.joins import join_skewed
from seatcast.plans.districts import TEST_YEAR, TRAIN_YEAR, geo_id, filter_years
from seatcast.sources.storage import checkpoint

CONTEST = ("year", "state_fips", "district")
LEADER_COUNTS = ("n_leaders", "n_rep_leaders")
PARTY_CODE_LENGTH = 3
LABEL_PARTY = "REP"
YEARS_PER_TERM = 2


def party_code() -> Column:
    """Truncate the party name to the code used in the poll data."""
    return F.substring("party", 1, PARTY_CODE_LENGTH)


def is_rep() -> Column:
    """Return whether a ballot line's party is the positive class, or null if the party is null."""
    return F.col("party").startswith(LABEL_PARTY)


def has_votes() -> Column:
    """Check for a positive vote total. Unopposed seats report none and get no label."""
    return F.col("totalvotes") > 0


def winners(outcomes: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return each contest's top-voted lines, including ties, with party code and ``geo_id``."""
    winners_df = filter_max_rows_per_group(
        outcomes, CONTEST, "candidatevotes", count_as
    )
    return winners_df.withColumns({"party": party_code(), "geo_id": geo_id()})


def get_party_vocabulary(winners_df: DataFrame) -> list[str]:
    """Return the codes of the parties that won a contest in the training year."""
    return fit_vocabulary(filter_years(winners_df, TRAIN_YEAR), "party")


def one_hot_encode_parties(outcomes: DataFrame) -> DataFrame:
    """One-hot encode each labelled train and test winner's party using the training vocabulary."""
    winners_df = checkpoint(winners(filter_years(outcomes, TRAIN_YEAR, TEST_YEAR)))
    labelled_df = winners_df.filter(has_votes()).select(*CONTEST, "candidate", "party")
    return one_hot_rows(labelled_df, "party", get_party_vocabulary(winners_df))


def summarize_contest_leaders(outcomes: DataFrame) -> DataFrame:
    """Return each contest's top vote count and its numbers of lines, leaders and REP leaders."""
    return aggregate_top_rows(
        outcomes.withColumnRenamed("candidatevotes", "top_votes"),
        CONTEST,
        "top_votes",
        at_top={"n_leaders": F.count("*"), "n_rep_leaders": F.count_if(is_rep())},
        overall={"n_lines": F.count("*")},
    )


def combine_leaders(summaries: DataFrame) -> DataFrame:
    """Merge per-batch ``summarize_contest_leaders`` results into one summary per contest."""
    return aggregate_top_rows(
        summaries,
        CONTEST,
        "top_votes",
        at_top={name: F.sum(name) for name in LEADER_COUNTS},
        overall={"n_lines": F.sum("n_lines")},
    )


def compute_seat_changes(outcomes: DataFrame) -> DataFrame:
    """Count seats, REP seats, and REP gains and losses since the last term, per year and state."""
    seats_df = aggregate_top_rows(
        outcomes,
        CONTEST,
        "candidatevotes",
        {
            "is_seat": F.count_if(has_votes()) > 0,
            "rep": F.count_if(has_votes() & is_rep()) > 0,
        },
    ).filter("is_seat")
    # After aggregation, each district has one row per election year, regardless of input size.
    previous_term_window = (
        Window.partitionBy("state_fips", "district")
        .orderBy("year")
        .rangeBetween(-YEARS_PER_TERM, -YEARS_PER_TERM)
    )
    rep, was_rep = F.col("rep"), F.col("was_rep")
    return (
        seats_df.withColumn("was_rep", F.max(rep).over(previous_term_window))
        .groupBy("year", "state_fips")
        .agg(
            F.count("*").alias("n_seats"),
            F.count_if(rep).alias("n_rep"),
            F.count(was_rep).alias("n_compared"),
            F.count_if(rep & ~was_rep).alias("n_gained"),
            F.count_if(~rep & was_rep).alias("n_lost"),
        )
    )


def audit_contests(outcomes: DataFrame) -> DataFrame:
    """Run data quality checks on contest labels and return one row per contest and failed check."""
    votes = F.col("candidatevotes")
    total_votes = F.col("totalvotes")
    top_votes = F.col("top_votes")
    contests_df = outcomes.groupBy(*CONTEST).agg(F.max(votes).alias("top_votes"))
    distinct_lines_df = outcomes.groupBy(*outcomes.columns).agg(
        F.count("*").alias("copies")
    )
    candidates_df = (
        join_skewed(distinct_lines_df, contests_df, CONTEST, counts_from=outcomes)
        .groupBy(*CONTEST, "top_votes", "candidate")
        .agg(
            F.sum("copies").alias("n_lines"),
            F.sum(F.when(votes == top_votes, F.col("copies")).otherwise(0)).alias(
                "n_leading"
            ),
            F.sum(votes * F.col("copies")).alias("votes"),
            F.max(total_votes).alias("total"),
            F.bool_or(total_votes.isNull() | (total_votes <= 0)).alias("bad_total"),
            F.max("copies").alias("copies"),
        )
    )
    is_trailing = F.col("candidate").isNotNull() & (F.col("n_leading") == 0)
    checks = {
        "no_votes": top_votes.isNull(),
        "tied": F.sum("n_leading") > 1,
        "bad_total": F.bool_or("bad_total"),
        "sum_mismatch": F.sum("votes") != F.max("total"),
        "repeated_row": F.max("copies") > 1,
        "split_leader": F.bool_or(is_trailing & (F.col("votes") > top_votes)),
    }
    checked_df = candidates_df.groupBy(*CONTEST, "top_votes").agg(
        F.sum("n_lines").alias("n_lines"),
        F.array(*(F.when(condition, name) for name, condition in checks.items())).alias(
            "findings"
        ),
    )
    findings_df = checked_df.select(
        *CONTEST, F.explode("findings").alias("finding"), "n_lines", top_votes
    )
    return findings_df.filter(F.col("finding").isNotNull())
