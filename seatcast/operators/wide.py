"""Aggregations over wide or packed tables with many numeric variables.

One aggregate per variable produces plans that take longer to compile than to run. These operators
unpivot the variables to long format and aggregate by position instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.functions.columns import constant_array
from seatcast.functions.numbers import nan_to_null
from seatcast.operators.frames import union_all
from seatcast.operators.packing import get_packed_variables, get_values_array

COLUMN_BATCH_SIZE = 96


def unpivot_variables(
    table: DataFrame, variables: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to rows of ``keys``, ``position`` in ``variables``, and ``value`` with NaN as null."""
    exploded_df = table.select(
        *keys, get_values_array(table, variables).alias("_values")
    ).select(*keys, F.posexplode_outer("_values").alias("position", "value"))
    # An outer explode keeps Spark from building the array a second time to check whether it is empty.
    unpivoted_df = exploded_df.filter(F.col("position").isNotNull())
    return unpivoted_df.withColumn("value", nan_to_null(F.col("value")))


def unpivot_in_column_batches(table: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Unpivot to ``position`` and ``value`` rows, with each task reading one batch of columns.

    Spark falls back to sort-based aggregation once a task holds more than 128 sketches or other
    object aggregates. Batches stay below that limit, and read each column of a columnar file only
    once. A packed table is not batched, because every batch would read it in full.
    """
    if get_packed_variables(table) is not None:
        return unpivot_variables(table, variables)
    return union_all(
        unpivot_variables(
            table, variables[start : start + COLUMN_BATCH_SIZE]
        ).withColumn("position", F.col("position") + start)
        for start in range(0, max(1, len(variables)), COLUMN_BATCH_SIZE)
    )


def variable_name(variables: Sequence[str]) -> Column:
    """Return the variable name for ``position``. Use after aggregating to avoid a lookup per cell."""
    return F.get(constant_array(variables), F.col("position")).alias("variable")


def is_invalid_cell() -> Column:
    """Return whether ``value`` is null or a negative sentinel code."""
    return F.col("value").isNull() | (F.col("value") < 0)


def complete_variable_stats(
    table: DataFrame, variables: Sequence[str], stats_df: DataFrame
) -> DataFrame:
    """Add variable names, rows for absent variables and the row count to per-``position`` stats.

    The table is not scanned if ``stats_df`` already has an ``n_rows`` column.
    """
    indexed_names = F.posexplode(constant_array(variables)).alias(
        "position", "variable"
    )
    if "n_rows" in stats_df.columns:
        variables_df = table.sparkSession.range(1, numPartitions=1).select(
            indexed_names
        )
    else:
        variables_df = table.agg(F.count("*").alias("n_rows")).select(
            indexed_names, "n_rows"
        )
    return variables_df.join(stats_df, "position", "left")


def screen(table: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Count each variable's missing and negative values, and flag it as ``kept`` if it has none."""
    invalid_counts_df = (
        unpivot_variables(table, variables)
        .filter(is_invalid_cell())
        .groupBy("position")
        .agg(
            F.count_if(F.col("value").isNull()).alias("n_missing"),
            F.count("value").alias("n_negative"),
        )
    )
    stats_df = complete_variable_stats(table, variables, invalid_counts_df).fillna(
        0, ["n_missing", "n_negative"]
    )
    is_valid = F.col("n_missing") + F.col("n_negative") == 0
    return stats_df.withColumn("kept", is_valid).drop("position")


def find_valid_variables(
    tables: Sequence[DataFrame], variables: Sequence[str]
) -> list[str]:
    """Return the variables that have no invalid values in any of the tables, using a single job."""
    invalid_df = union_all(
        unpivot_variables(table, variables).filter(is_invalid_cell())
        for table in tables
    )
    invalid_positions = {
        row.position for row in invalid_df.select("position").distinct().collect()
    }
    return [
        name
        for position, name in enumerate(variables)
        if position not in invalid_positions
    ]


def compute_value_ranges(table: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute each variable's missing value count, minimum and maximum."""
    stats_df = (
        unpivot_variables(table, variables)
        .groupBy("position")
        .agg(
            F.count_if(F.col("value").isNull()).alias("n_missing"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    variables_df = table.sparkSession.range(1).select(
        F.posexplode(constant_array(variables)).alias("position", "variable")
    )
    return (
        variables_df.join(stats_df, "position", "left")
        .drop("position")
        .fillna(0, ["n_missing"])
    )
