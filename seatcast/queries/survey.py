"""Queries that list the survey variables to request and ingest the returned records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatcast.plans import catalog, records
from seatcast.sources.storage import new_scratch_dir
from seatcast.sources.tables import Tables


def survey_variable_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog and companion variables to request per year for the selected tables."""
    return catalog.build_variable_list(
        *Tables(spark, data_dir).read("survey_variables", "wanted_tables")
    )


def survey_record_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each raw record's status and key mismatches, and quarantine invalid records."""
    tables = Tables(spark, data_dir)
    requested_variables = catalog.get_requested_variables(
        *tables.read("survey_variables", "wanted_tables")
    )
    quarantine_dir = f"{output_dir or new_scratch_dir(spark, 'validation')}/quarantine"
    return records.validate_records(
        tables["survey_records"], requested_variables, quarantine_dir
    )


def ingest_survey_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one snapshot per year from the raw records and return their values in long format."""
    snapshots = records.ingest(
        Tables(spark, data_dir), output_dir or new_scratch_dir(spark, "snapshots")
    )
    return records.unpivot_snapshots(spark, snapshots)
