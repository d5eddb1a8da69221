"""Store snapshots, import and export them as CSV, and validate the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from seatcast.functions.columns import non_missing_values
from seatcast.operators import wide
from seatcast.operators.frames import create_local_dataframe, union_tagged
from seatcast.operators.packing import unpack_table, get_values_array
from seatcast.sources import csv_files, storage
from seatcast.sources.snapshots import get_variable_columns
from seatcast.sources.tables import Tables, snapshot_name

BIGINT_DIGITS = 18


def store_snapshots(source: Tables, target: Tables, years: Sequence[int]) -> DataFrame:
    """Copy snapshots that are missing or incomplete in ``target``; summarize the stored copies.

    The source is not read for years that are already complete.
    """
    reports = {}
    for year in years:
        name = snapshot_name(year)
        was_built = storage.materialize_once(
            target.spark, target.location(name), lambda: source[name]
        )
        stored = target[name]
        variables = get_variable_columns(stored)
        n_missing = len(variables) - F.size(
            non_missing_values(get_values_array(stored, variables))
        )
        reports[year] = stored.agg(
            F.lit("built" if was_built else "reused").alias("action"),
            F.count("*").alias("n_rows"),
            F.lit(len(variables)).alias("n_variables"),
            F.coalesce(F.sum(n_missing), F.lit(0)).alias("n_missing"),
        )
    return union_tagged(reports, "year")


def profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Infer a CSV snapshot's schema from all rows and report each variable's type and range."""
    snapshot = csv_files.read_csv(spark, path, infer_types=True)
    variables = get_variable_columns(snapshot)
    column_types = create_local_dataframe(
        spark,
        [
            (field.name, _normalize_inferred_type(field.dataType))
            for field in snapshot.schema
        ],
        "variable string, kind string",
    )
    ranges = wide.compute_value_ranges(snapshot, variables).join(
        column_types, "variable"
    )
    return ranges.select("variable", "kind", "n_missing", "min_value", "max_value")


def export_windows_1252(snapshot: DataFrame, path: str) -> DataFrame:
    """Export a snapshot as Windows-1252 CSV and flag district names changed by the round trip."""
    exported = unpack_table(snapshot)
    csv_files.write_windows_1252(exported, path)
    loaded = csv_files.read_windows_1252(snapshot.sparkSession, path, exported.schema)
    non_missing = non_missing_values(
        get_values_array(loaded, get_variable_columns(loaded))
    )
    summaries = loaded.select("geo_id", "name_e", non_missing.alias("present")).select(
        "geo_id",
        "name_e",
        F.size("present").alias("n_values"),
        F.array_max("present").alias("max_value"),
    )
    originals = snapshot.select("geo_id", F.col("name_e").alias("original"))
    name_changed = ~F.col("name_e").eqNullSafe(F.col("original"))
    return summaries.join(originals, "geo_id", "left").select(
        "geo_id", "name_e", name_changed.alias("changed"), "n_values", "max_value"
    )


def _normalize_inferred_type(data_type: DataType) -> str:
    """Map an inferred Spark type to ``empty``, ``integer`` or ``decimal``.

    Spark infers string for an empty column, and decimal for integers that overflow a bigint.
    """
    if data_type.simpleString() == "string":
        return "empty"
    exceeds_bigint = (
        isinstance(data_type, DecimalType) and data_type.precision > BIGINT_DIGITS
    )
    return (
        "integer"
        if exceeds_bigint or isinstance(data_type, IntegralType)
        else "decimal"
    )
