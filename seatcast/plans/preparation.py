"""Build labelled train and test sets from raw snapshots, outcomes and polls."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.functions.columns import double_array
from seatcast.functions.numbers import flag
from seatcast.models.basis import SvdBasis
from seatcast.operators.encoding import one_hot_columns, with_missing_indicators
from seatcast.operators.frames import union_all, union_tagged
from seatcast.operators.joins import join_skewed
from seatcast.operators.splits import with_row_ids
from seatcast.plans import components, outcomes, polls, screening
from seatcast.plans.districts import (
    DATASET_YEARS,
    covered,
    geo_id,
    filter_years,
    is_covered,
)
from seatcast.plans.feature_sets import LABEL, score_columns
from seatcast.session import map_concurrently, run_concurrently
from seatcast.sources.csv_files import read_csv, write_csv
from seatcast.sources.storage import checkpoint
from seatcast.sources.tables import Tables

DECIDED_YEARS = tuple(DATASET_YEARS.values())
RACE = ("year", "state_po", "district")
WINNER_COLUMNS = (
    "geo_id",
    "state_po",
    "district",
    "candidate",
    "candidatevotes",
    "totalvotes",
)
POLL_COLUMNS = ("rep", "dem", "rep_indicator", "dem_indicator")


@dataclass(frozen=True)
class PreparedDataset:
    """Labelled rows with component ``scores``, plus the SVD basis and winners they derive from."""

    rows: DataFrame
    basis: SvdBasis
    winners: DataFrame


def get_poll_shares(
    inputs: Tables, *years: int, parties: Sequence[str] = polls.MAJOR_PARTIES
) -> DataFrame:
    """Return each party's latest average per race for the given election years."""
    polls_df = inputs["house_polls"].filter(F.col("cycle").isin(*years))
    shares = polls.pivot_party_shares(
        polls.get_dated_answers(polls_df, inputs["state_codes"]), parties
    )
    return shares.withColumnRenamed("cycle", "year")


def with_polls(
    df: DataFrame, shares: DataFrame, counts_from: DataFrame | None = None
) -> DataFrame:
    """Join each race's poll averages, filling missing values with 0 and flagging them with 1."""
    joined = join_skewed(df, shares, RACE, "left", counts_from=counts_from)
    return with_missing_indicators(
        joined, [c for c in polls.SHARE_COLUMNS if c in shares.columns]
    )


def polled_winners(inputs: Tables, years: Sequence[int]) -> DataFrame:
    """Return the given years' winners with their labels and poll averages.

    The result is checkpointed because several steps read it.
    """
    outcomes_df = filter_years(inputs["house_outcomes"], *years)
    winners = outcomes.winners(outcomes_df).withColumn(LABEL, flag(outcomes.is_rep()))
    return checkpoint(
        with_polls(winners, get_poll_shares(inputs, *years), counts_from=outcomes_df)
    )


def label_districts(winners: DataFrame, districts: DataFrame) -> DataFrame:
    """Join the winners that have votes to ``districts``, keeping all district columns.

    ``districts`` must have one row per ``year`` and ``geo_id``.
    """
    with_votes = winners.filter(outcomes.has_votes())
    has_no_arrays = not any(dtype.startswith("array") for _, dtype in districts.dtypes)
    return join_skewed(
        with_votes, districts, ["year", "geo_id"], may_broadcast=has_no_arrays
    )


def build_district_table(
    inputs: Tables, years: Sequence[int] = DECIDED_YEARS
) -> DataFrame:
    """Return labels and poll averages for the surveyed districts, without component scores."""
    districts = {
        y: covered(df).select("geo_id") for y, df in inputs.snapshots(*years).items()
    }
    labelled = label_districts(
        polled_winners(inputs, years), union_tagged(districts, "year")
    )
    return labelled.select("year", *WINNER_COLUMNS, LABEL, *POLL_COLUMNS)


def prepare(
    inputs: Tables,
    years: Sequence[int] = DECIDED_YEARS,
    undecided: screening.Snapshots | None = None,
) -> PreparedDataset:
    """Screen and align snapshots, project them onto the training year's basis, and add labels.

    The ``undecided`` snapshots are used only for feature screening.
    """

    def fit_and_project() -> tuple[SvdBasis, DataFrame]:
        matrix = screening.align_features(
            {**inputs.snapshots(*years), **(undecided or {})}
        )
        basis = components.fit_truncated_basis(matrix)
        return basis, components.project(
            filter_years(matrix.rows, *years).drop("state"), basis
        )

    get_winners = partial(polled_winners, inputs, years)
    (basis, scores), winners = run_concurrently(
        inputs.spark, fit_and_project, get_winners
    )
    return PreparedDataset(checkpoint(label_districts(winners, scores)), basis, winners)


def with_score_columns(df: DataFrame, rank: int) -> DataFrame:
    """Expand the ``scores`` array into the columns ``c0``, ``c1``, ..."""
    columns = {
        name: F.col("scores")[index] for index, name in enumerate(score_columns(rank))
    }
    return df.withColumns(columns).drop("scores")


def write_training_sets(inputs: Tables, output_dir: str) -> DataFrame:
    """Write ``train_set``, ``test_set`` and ``top_feature_contributions`` as CSV; save the basis.

    Both sets have the same schema: a ``row_id`` derived from the winner's row, the outcome columns,
    the label, the poll columns, a one-hot column for each non-label party that won in the training
    year, and the scores. Returns the written rows, tagged by ``dataset``.
    """
    spark, prepared = inputs.spark, prepare(inputs)
    basis = prepared.basis
    parties = [
        p
        for p in outcomes.get_party_vocabulary(prepared.winners)
        if p != outcomes.LABEL_PARTY
    ]
    # Exclude scores and averages from the ID: their floating-point error depends on partitioning.
    id_columns = prepared.rows.drop("scores", *POLL_COLUMNS).columns
    expanded = with_score_columns(with_row_ids(prepared.rows, id_columns), basis.rank)
    encoded = one_hot_columns(expanded, "party", parties)

    def write_dataset(dataset: str) -> DataFrame:
        path = f"{output_dir}/{dataset}_set"
        write_csv(filter_years(encoded, DATASET_YEARS[dataset]), path)
        return read_csv(spark, path, encoded.schema)

    written = map_concurrently(spark, write_dataset, DATASET_YEARS)
    components.write_contributions(
        components.get_top_contributions(spark, basis),
        f"{output_dir}/top_feature_contributions",
    )
    basis.save(spark, f"{output_dir}/basis")

    scores = double_array(score_columns(basis.rank)).alias("scores")
    output_columns = (*WINNER_COLUMNS, LABEL, scores, *POLL_COLUMNS)
    return union_tagged(
        {name: df.select(*output_columns) for name, df in written.items()}, "dataset"
    )


def join_coverage(inputs: Tables, years: Sequence[int] = DECIDED_YEARS) -> DataFrame:
    """Report survey status and outcome and poll row counts for each district key in any source."""
    renamed = inputs["house_polls"].withColumnsRenamed(
        {"cycle": "year", "seat_number": "district"}
    )
    answers = polls.with_state_code(renamed, inputs["state_codes"], code="state_fips")
    survey_tag = F.when(is_covered(), "covered").otherwise("excluded")
    source_keys = [
        snapshot.select(F.lit(year).alias("year"), "geo_id", survey_tag.alias("source"))
        for year, snapshot in inputs.snapshots(*years).items()
    ]
    for source, df in (("outcome", inputs["house_outcomes"]), ("poll", answers)):
        with_district = filter_years(df, *years).filter(F.col("district").isNotNull())
        source_keys.append(
            with_district.select("year", geo_id(), F.lit(source).alias("source"))
        )

    def count_rows(source: str):
        return F.count_if(F.col("source") == source)

    survey_status = F.when(count_rows("covered") > 0, "covered").when(
        count_rows("excluded") > 0, "excluded"
    )
    return (
        union_all(source_keys)
        .groupBy("year", "geo_id")
        .agg(
            survey_status.otherwise("absent").alias("survey"),
            count_rows("outcome").alias("n_outcome_rows"),
            count_rows("poll").alias("n_poll_rows"),
        )
    )
