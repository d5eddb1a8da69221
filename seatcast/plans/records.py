"""Ingest raw survey API records into one snapshot per year."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions import payloads
from seatcast.functions.text import matches
from seatcast.operators import wide
from seatcast.operators.frames import (
    collect_bounded,
    create_local_dataframe,
    union_all,
    with_pushdown_barrier,
)
from seatcast.operators.joins import join_skewed
from seatcast.operators.packing import as_packed_column, get_packed_variables
from seatcast.plans.catalog import get_requested_variables
from seatcast.session import map_concurrently
from seatcast.sources import storage
from seatcast.sources.tables import Tables, snapshot_name

DISTRICT_YEAR_KEYS = ("year", "geo_id")
IDENTITY_KEYS = ("GEO_ID", "state", "congressional district")
MAX_YEARS = 1_000


def with_keys_and_status(records: DataFrame) -> DataFrame:
    """Add ``geo_id``, ``state`` and a ``status``: ``malformed``, ``no_key`` or ``usable``."""
    header = payloads.parse_variant_fields(F.col("payload"), ["GEO_ID", "state"])
    geo_id, state = (
        payloads.extract_string(F.col("header")[key]) for key in ("GEO_ID", "state")
    )
    has_key = (geo_id != "") & matches(state, "[0-9]{1,2}")
    status = F.when(F.col("header").isNull(), "malformed").when(has_key, "usable")
    return with_pushdown_barrier(records, "header", header).select(
        "record_id",
        "year",
        "fetched_at",
        "payload",
        F.when(has_key, geo_id).alias("geo_id"),
        F.when(has_key, state.cast("int")).alias("state"),
        status.otherwise("no_key").alias("status"),
    )


def usable(records: DataFrame) -> DataFrame:
    """Return the well-formed records that have a district key."""
    return records.filter(_is_usable()).drop("status")


def get_unusable_records(records: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their payload and rejection reason."""
    rejected = records.filter(~_is_usable())
    return rejected.select("record_id", "year", "fetched_at", "payload", "status")


def newest(records: DataFrame) -> DataFrame:
    """Deduplicate to the last fetched record per district and year, breaking ties by highest ID."""
    non_key_columns = [
        name for name in records.columns if name not in DISTRICT_YEAR_KEYS
    ]
    latest = F.max_by(F.struct(*non_key_columns), _recency_key()).alias("winner")
    return (
        records.groupBy(*DISTRICT_YEAR_KEYS)
        .agg(latest)
        .select(*DISTRICT_YEAR_KEYS, "winner.*")
    )


def with_values(records: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Replace ``payload`` with ``values``: each variable's numeric value, or null if missing."""
    values = payloads.extract_numbers(F.col("payload"), variables)
    return records.withColumn("values", values).drop("payload")


def validate_records(
    records: DataFrame, requested: Mapping[int, Sequence[str]], quarantine_dir: str
) -> DataFrame:
    """Assign each record a status, count absent and unexpected keys, and quarantine rejects."""
    # Safe to broadcast: one row per year, and ``get_requested_variables`` enforces a size limit.
    requested_df = create_local_dataframe(
        records.sparkSession, requested.items(), "year int, names array<string>"
    )
    expected = F.coalesce("names", F.array())
    payload_keys = F.when(F.col("status") != "malformed", F.json_object_keys("payload"))
    unexpected = F.array_except(
        F.array_except("keys", expected), F.lit(list(IDENTITY_KEYS))
    )
    validated = (
        with_keys_and_status(records)
        .join(F.broadcast(requested_df), "year", "left")
        .withColumn("keys", payload_keys)
        .withColumns(
            {
                "n_absent": F.array_size(F.array_except(expected, "keys")),
                "n_unexpected": F.array_size(unexpected),
                "payload": F.when(~_is_usable(), F.col("payload")),
            }
        )
        .drop("keys", "names")
    )
    deduplicated = storage.checkpoint(
        validated.groupBy(*validated.columns).agg(F.count("*").alias("deliveries"))
    )
    storage.write_table(get_unusable_records(deduplicated), quarantine_dir)

    latest = (
        usable(deduplicated)
        .groupBy(*DISTRICT_YEAR_KEYS)
        .agg(F.max(_recency_key()).alias("last"))
    )
    status = (
        F.when(~_is_usable(), F.col("status"))
        .when(F.col("record_id") == F.col("last.record_id"), "kept")
        .otherwise("superseded")
    )
    return join_skewed(
        deduplicated.drop("payload"), latest, DISTRICT_YEAR_KEYS, "left"
    ).select(
        "record_id",
        "year",
        "deliveries",
        status.alias("status"),
        "n_absent",
        "n_unexpected",
    )


def ingest(
    inputs: Tables, output_dir: str, years: Sequence[int] | None = None
) -> dict[int, DataFrame]:
    """Write a packed snapshot for each year without a complete one; return the stored snapshots.

    ``years`` defaults to all years with records. Unusable records go to ``quarantine_<year>``.
    The output directory can be used as the snapshot input for other jobs.
    """
    spark = inputs.spark
    records = inputs["survey_records"]
    if years is None:
        distinct_years = collect_bounded(
            records.select("year").distinct(), MAX_YEARS, "survey years"
        )
        years = sorted(distinct_years["year"].to_pylist())
    paths = {
        year: Tables(spark, output_dir).location(snapshot_name(year)) for year in years
    }

    if missing_years := [
        year for year in years if not storage.is_complete(spark, paths[year])
    ]:
        requested = get_requested_variables(
            *inputs.read("survey_variables", "wanted_tables")
        )

        def build_snapshot(year: int) -> None:
            variables = requested.get(year, [])
            with_status = with_keys_and_status(records.filter(F.col("year") == year))
            parsed = storage.checkpoint(_parse_payloads(with_status, variables))
            storage.write_table(
                get_unusable_records(parsed).distinct(),
                f"{output_dir}/quarantine_{year}",
            )
            districts = newest(usable(parsed).drop("payload"))
            values = as_packed_column(F.col("values"), variables)
            storage.write_table(
                districts.select("geo_id", "state", values), paths[year]
            )

        map_concurrently(spark, build_snapshot, missing_years)
    return {year: spark.read.parquet(path) for year, path in paths.items()}


def unpivot_snapshots(
    spark: SparkSession, snapshots: Mapping[int, DataFrame]
) -> DataFrame:
    """Unpivot packed snapshots to one row per year, district and variable."""

    def unpivot_snapshot(year: int, snapshot: DataFrame) -> DataFrame:
        keys = ("geo_id", "state")
        variables = get_packed_variables(snapshot)
        return wide.unpivot_variables(snapshot, variables, keys).select(
            F.lit(year).alias("year"), *keys, wide.variable_name(variables), "value"
        )

    schema = "year int, geo_id string, state int, variable string, value double"
    by_year = (unpivot_snapshot(year, snapshot) for year, snapshot in snapshots.items())
    return union_all([create_local_dataframe(spark, [], schema), *by_year])


def _parse_payloads(records: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Parse usable payloads into ``values`` and keep the rest raw, so none is read twice."""
    values = F.when(_is_usable(), payloads.extract_numbers(F.col("payload"), variables))
    payload = F.when(~_is_usable(), F.col("payload"))
    # In a single projection, the lambdas inside ``values`` would read the nulled-out payload.
    return records.withColumn("values", values).withColumn("payload", payload)


def _is_usable() -> Column:
    return F.col("status") == "usable"


def _recency_key() -> Column:
    return F.struct("fetched_at", "record_id")
