"""Compute each party's latest polling average per race from raw poll answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions.dates import parse_short_date, utc_date, week_start
from seatcast.functions.numbers import nan_to_null
from seatcast.operators.frames import with_pushdown_barrier
from seatcast.operators.groups import aggregate_top_rows, filter_max_rows_per_group
from seatcast.operators.joins import broadcast_if_small
from seatcast.operators.ranking import with_rank
from seatcast.sources import storage
from seatcast.sources.keyed_table import KeyedTable

MAJOR_PARTIES = ("REP", "DEM")
SHARE_COLUMNS = tuple(party.lower() for party in MAJOR_PARTIES)
RACE = ("cycle", "state_po", "district")
RACE_PARTY = (*RACE, "party")
AS_OF_MONTHS = (8, 9, 10, 11)


def with_state_code(
    polls: DataFrame, state_codes: DataFrame, how: str = "inner", code: str = "state_po"
) -> DataFrame:
    """Add the state code by joining on an exact match of ``state`` to the state name."""
    lookup = state_codes.select(F.col("state_name").alias("state"), code)
    return polls.join(broadcast_if_small(lookup), "state", how)


def get_major_party_answers(polls: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Return major-party answers in known states.

    Renames ``seat_number`` to ``district`` and replaces NaN in ``pct`` with null.
    """
    joined = with_state_code(
        polls.filter(F.col("party").isin(*MAJOR_PARTIES)), state_codes
    )
    renamed = joined.withColumnRenamed("seat_number", "district")
    return renamed.withColumn("pct", nan_to_null(F.col("pct")))


def get_dated_answers(polls: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Return major-party answers with a district and a valid end date, ready for averaging."""
    return _with_parsed_dates(get_major_party_answers(polls, state_codes))


def compute_latest_totals(
    answers: DataFrame, keys: Sequence[str] = RACE_PARTY, combine_days: bool = True
) -> DataFrame:
    """Compute counts and sums for each group's latest date. These can be merged across batches."""
    return aggregate_top_rows(
        answers,
        keys,
        "end_date",
        {
            "n_answers": F.count("*"),
            "pct_sum": F.sum("pct"),
            "pct_count": F.count("pct"),
        },
        combine_levels=combine_days,
    )


def compute_latest_averages(
    answers: DataFrame, keys: Sequence[str] = RACE_PARTY, combine_days: bool = True
) -> DataFrame:
    """Compute the unweighted mean of each group's answers on its latest date."""
    return _with_mean(compute_latest_totals(answers, keys, combine_days))


def get_latest_answers(polls: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Return the answers that contribute to each latest average."""
    unparsed = get_major_party_answers(polls, state_codes)
    answers = _with_parsed_dates(unparsed)
    selected = answers.select(
        *RACE_PARTY, "end_date", "poll_id", "question_id", "pollster", "pct"
    )
    return filter_max_rows_per_group(
        selected, RACE_PARTY, "end_date", counts_from=unparsed.select(*RACE_PARTY)
    )


def pivot_party_shares(
    answers: DataFrame, parties: Sequence[str] = MAJOR_PARTIES
) -> DataFrame:
    """Pivot the latest averages to one row per race and one column per party."""
    if len(parties) == 1:
        # A single party already has one row per race, so no pivot is needed.
        party_answers = answers.filter(F.col("party") == parties[0])
        averages = compute_latest_averages(party_answers, RACE, combine_days=False)
        return averages.select(*RACE, F.col("pct").alias(parties[0].lower()))
    shares = (
        F.max(F.when(F.col("party") == party, F.col("pct"))).alias(party.lower())
        for party in parties
    )
    return compute_latest_averages(answers).groupBy(*RACE).agg(*shares)


def compute_race_margins(answers: DataFrame) -> DataFrame:
    """Compute the REP margin per race and rank each cycle's races from closest to safest."""
    margins = pivot_party_shares(answers).withColumn(
        "margin", F.round(F.col("rep") - F.col("dem"), 6)
    )
    return with_rank(margins, ["cycle"], F.abs("margin"), "closeness")


def compute_averages_as_of(
    answers: DataFrame, months: Sequence[int] = AS_OF_MONTHS
) -> DataFrame:
    """Compute the latest averages as of the first of each month, from polls published earlier."""
    as_of_dates = F.array(
        *(F.make_date("cycle", F.lit(month), F.lit(1)) for month in months)
    )
    published = answers.withColumn("as_of", F.explode(as_of_dates)).filter(
        utc_date(F.col("created_at")) < F.col("as_of")
    )
    return compute_latest_averages(
        published, ["cycle", "as_of", "state_po", "district", "party"]
    )


def find_date_order_conflicts(answers: DataFrame) -> DataFrame:
    """Find groups whose lexicographically greatest date string is not their latest date.

    Returns the mean share under each ordering.
    """
    by_text = answers.groupBy(*RACE_PARTY, "end_date", "end_text").agg(
        F.sum("pct").alias("pct_sum"), F.count("pct").alias("pct_count")
    )
    text_stats = F.struct(
        "end_text", "end_date", F.try_divide("pct_sum", "pct_count").alias("pct")
    )
    by_date = by_text.groupBy(*RACE_PARTY, "end_date").agg(
        F.max(text_stats).alias("greatest"),
        F.try_divide(F.sum("pct_sum"), F.sum("pct_count")).alias("pct"),
    )
    by_group = by_date.groupBy(*RACE_PARTY).agg(
        F.max("greatest").alias("greatest"),
        F.max("end_date").alias("date_latest"),
        F.max_by("pct", "end_date").alias("date_pct"),
    )
    return by_group.filter(F.col("greatest.end_date") != F.col("date_latest")).select(
        *RACE_PARTY,
        F.col("greatest.end_text").alias("text_latest"),
        "date_latest",
        F.col("greatest.pct").alias("text_pct"),
        "date_pct",
    )


def compute_weekly_means(polls: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Compute each major party's mean share per state and publication week (batch or streaming)."""
    week = week_start(utc_date(F.col("created_at"))).alias("week_start")
    return (
        get_major_party_answers(polls, state_codes)
        .filter(F.col("pct").isNotNull())
        .groupBy("cycle", week, "state_po", "party")
        .agg(F.count("*").alias("n_answers"), F.avg("pct").alias("mean_pct"))
    )


def summarize_state_spellings(polls: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Count rows and races per distinct ``state`` value and add its state code, if any."""
    spellings = (
        polls.groupBy("state", "cycle", "seat_number")
        .count()
        .groupBy("state")
        .agg(F.sum("count").alias("n_rows"), F.count("seat_number").alias("n_races"))
    )
    joined = with_state_code(spellings, state_codes, "left")
    return joined.select("state", "state_po", "n_rows", "n_races")


def load_polls(polls: DataFrame, state_codes: DataFrame, output_dir: str) -> DataFrame:
    """Write valid rows to ``polls`` and invalid rows to ``quarantine``, and return their counts."""
    joined = with_state_code(polls, state_codes, "left")
    end_date = F.col("end_day")
    parsed = with_pushdown_barrier(
        joined, "end_day", _parse_date_column(joined, "end_date")
    )
    status = (
        F.when(F.col("state_po").isNull(), "unknown_state")
        .when(F.col("seat_number").isNull(), "no_seat")
        .when(end_date.isNull(), "bad_date")
        .when(F.col("pct").between(0, 100), "ok")
        .otherwise("bad_pct")
    )
    with_status = parsed.withColumn("status", status)
    is_valid = F.col("status") == "ok"
    valid_df = (
        with_status.filter(is_valid)
        .withColumn("end_date", end_date)
        .select(*polls.columns, "state_po")
        .withColumnRenamed("seat_number", "district")
    )
    loaded = storage.write_table(
        valid_df, f"{output_dir}/polls", partition_by=["cycle"]
    )
    invalid_df = with_status.filter(~is_valid).select(*polls.columns, "status")
    quarantined = storage.write_table(invalid_df, f"{output_dir}/quarantine")
    return (
        loaded.select("cycle", F.lit("ok").alias("status"), "poll_id")
        .unionByName(quarantined.select("cycle", "status", "poll_id"))
        .groupBy("cycle", "status")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("poll_id").alias("n_polls"))
    )


class PollAverageTable:
    """A table of latest averages, updated idempotently without rereading earlier batches.

    Answers with a later date replace the stored average, those with the same date are merged into
    it, and those with an earlier date are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, RACE_PARTY, period="cycle")

    def absorb(self, answers: DataFrame, batch_id: int) -> bool:
        """Merge a batch from ``get_dated_answers``. Return False if it was already applied."""
        totals = compute_latest_totals(answers).withColumn(
            "last_delivery", F.lit(batch_id)
        )
        return self.table.merge(totals, batch_id, _combine_totals)

    def averages(self) -> DataFrame:
        """Return the current averages, each with the ID of the last contributing batch."""
        stored = _with_mean(self.table.read())
        return stored.select(
            *RACE_PARTY, "end_date", "n_answers", "pct", "last_delivery"
        )


def _with_parsed_dates(answers: DataFrame) -> DataFrame:
    with_district = answers.withColumnRenamed("end_date", "end_text").filter(
        F.col("district").isNotNull()
    )
    parsed = with_pushdown_barrier(
        with_district, "end_date", _parse_date_column(with_district, "end_text")
    )
    return parsed.filter(F.col("end_date").isNotNull())


def _parse_date_column(polls: DataFrame, name: str) -> Column:
    """Parse the column as a date if needed: imported polls have dates, raw polls have strings."""
    return (
        F.col(name) if (name, "date") in polls.dtypes else parse_short_date(F.col(name))
    )


def _combine_totals(totals: DataFrame) -> DataFrame:
    sums = {name: F.sum(name) for name in ("n_answers", "pct_sum", "pct_count")}
    return aggregate_top_rows(
        totals, RACE_PARTY, "end_date", sums | {"last_delivery": F.max("last_delivery")}
    )


def _with_mean(totals: DataFrame) -> DataFrame:
    mean = F.try_divide("pct_sum", "pct_count")
    return totals.withColumn("pct", mean).drop("pct_sum", "pct_count")
