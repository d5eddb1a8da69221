"""Import raw CSV files as typed input tables, with per-column reconciliation statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

from seatcast.functions.columns import quoted
from seatcast.operators import wide
from seatcast.operators.frames import union_tagged
from seatcast.operators.packing import (
    VALUES_COLUMN,
    as_packed_column,
    get_packed_variables,
    unpack_table,
    get_values_array,
)
from seatcast.session import map_concurrently
from seatcast.sources import storage
from seatcast.sources.formats import CsvFormat
from seatcast.sources.tables import MAX_PLANNED_COLUMNS, Tables, get_column_types

# Functions that convert non-numeric values to numbers for the column's control total.
MEASURES = {"string": F.length, "date": F.unix_date, "timestamp": F.unix_seconds}
# Temporary column names contain a space to avoid collisions, as source column names never do.
UNREADABLE = "unreadable texts"
FRACTIONAL = "fractional flags"


def import_tables(
    inputs: Tables, output_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Convert the named CSV tables (default: all) to Parquet for downstream jobs, keeping all rows.

    Missing and malformed values become null, and the malformed strings go to ``quarantine``.
    Returns both counts per column, plus the row count and a control total for reconciliation.
    """
    if not (names := names or inputs.csv_tables()):
        raise FileNotFoundError(
            f"{inputs.folder} has no CSV file that is named after a table"
        )
    store = Tables(inputs.spark, output_dir)
    reports = map_concurrently(
        inputs.spark, partial(_import_table, inputs, store), names
    )
    return union_tagged(reports, "table_name")


def _import_table(inputs: Tables, store: Tables, name: str) -> DataFrame:
    raw_df, csv = inputs.texts(name), inputs.csv_format(name)
    if (variables := get_packed_variables(raw_df)) is None:
        raw_df, variables = (
            raw_df.withColumn(VALUES_COLUMN, F.array().cast("array<string>")),
            [],
        )
    declared_types = get_column_types(name)
    dtypes = {
        column: declared_types.get(column, StringType())
        for column in raw_df.drop(VALUES_COLUMN).columns
    }
    columns = [*dtypes, *variables]

    observation = Observation()
    n_malformed_rows = F.count(UNREADABLE).alias("n_flawed")
    parsed_df = storage.checkpoint(
        _parse_columns(raw_df, csv, dtypes, variables).observe(
            observation, n_malformed_rows
        )
    )
    # If nothing is malformed, write an empty quarantine table without another scan.
    quarantine_source_df = (
        parsed_df if observation.get["n_flawed"] else parsed_df.limit(0)
    )
    malformed_df = quarantine_source_df.select(
        F.posexplode(UNREADABLE).alias("position", "text")
    ).dropna()
    column_name = wide.variable_name(columns).alias("column_name")
    quarantine_df = storage.write_table(
        malformed_df.select(F.lit(name).alias("table_name"), column_name, "text"),
        f"{store.folder}/quarantine/{name}",
    )
    stored_df = storage.write_table(
        _apply_variable_types(parsed_df, variables), store.location(name)
    )

    totals_df = _count_column_values(
        stored_df, list(dtypes), variables
    ).withColumnRenamed("variable", "column_name")
    n_unreadable = F.coalesce("count", F.lit(0))
    return totals_df.join(
        quarantine_df.groupBy("column_name").count(), "column_name", "left"
    ).select(
        "column_name",
        "n_rows",
        (F.col("n_rows") - F.col("n_values") - n_unreadable).alias("n_missing"),
        n_unreadable.alias("n_unreadable"),
        "total",
    )


def _parse_columns(
    raw_df: DataFrame,
    csv: CsvFormat,
    dtypes: dict[str, DataType],
    variables: Sequence[str],
) -> DataFrame:
    """Parse raw strings into typed columns, adding metadata for quarantine and type inference.

    ``UNREADABLE`` holds the malformed strings by column position, or null if the row has none.
    ``FRACTIONAL`` flags each variable whose value is numeric but not formatted as an int.
    """

    def raw_col(name: str) -> Column:
        return F.col(quoted(f"{name} text"))

    def get_malformed_text(text: Column, value: Column, dtype: DataType) -> Column:
        return F.when(value.isNull() & csv.is_unreadable(text, dtype), text)

    values = F.transform(
        raw_col(VALUES_COLUMN), lambda text: csv.parsed(text, DoubleType())
    )
    raw_and_parsed_df = raw_df.toDF(
        *(f"{name} text" for name in raw_df.columns)
    ).select(
        "*",
        *(
            csv.parsed(raw_col(name), dtype).alias(name)
            for name, dtype in dtypes.items()
        ),
        as_packed_column(values, variables),
    )
    scalar_errors = (
        get_malformed_text(raw_col(name), F.col(quoted(name)), dtypes[name])
        for name in dtypes
    )
    variable_errors = F.zip_with(
        raw_col(VALUES_COLUMN),
        VALUES_COLUMN,
        lambda text, value: get_malformed_text(text, value, DoubleType()),
    )
    return raw_and_parsed_df.withColumn(
        UNREADABLE, F.concat(F.array(*scalar_errors), variable_errors)
    ).select(
        *map(quoted, dtypes),
        VALUES_COLUMN,
        F.when(F.exists(UNREADABLE, F.isnotnull), F.col(UNREADABLE)).alias(UNREADABLE),
        F.zip_with(raw_col(VALUES_COLUMN), VALUES_COLUMN, _is_fractional).alias(
            FRACTIONAL
        ),
    )


def _is_fractional(text: Column, value: Column) -> Column:
    # Check for "." first: such strings never cast to int, and each failed cast costs an exception.
    return value.isNotNull() & (text.contains(".") | text.try_cast("int").isNull())


def _apply_variable_types(parsed_df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Unpack variables and cast integral ones to int, unless there are too many for the planner."""
    typed_df = parsed_df.drop(UNREADABLE, FRACTIONAL)
    if len(variables) > MAX_PLANNED_COLUMNS:
        return typed_df
    flags_df = parsed_df.select(
        F.posexplode(FRACTIONAL).alias("position", "is_fractional")
    )
    fractional_df = flags_df.filter("is_fractional")
    fractional_rows = (
        fractional_df.select("position").distinct().collect() if variables else []
    )
    return unpack_table(
        typed_df,
        whole=set(variables) - {variables[row.position] for row in fractional_rows},
    )


def _count_column_values(
    df: DataFrame, scalar_cols: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    dtypes = dict(df.dtypes)
    numeric_cols = (
        MEASURES.get(dtypes[name], F.col)(quoted(name)).cast("double")
        for name in scalar_cols
    )
    values = F.concat(F.array(*numeric_cols), get_values_array(df, variables))
    long_df = df.select(F.posexplode_outer(values).alias("position", "value"))
    stats_df = long_df.groupBy("position").agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_values"),
        F.sum("value").alias("total"),
    )
    return wide.complete_variable_stats(
        df, [*scalar_cols, *variables], stats_df
    ).fillna(0)
