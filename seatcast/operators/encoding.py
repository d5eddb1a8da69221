"""Missing-value imputation and categorical encoding for model features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.functions.columns import constant_array
from seatcast.functions.numbers import flag, nan_to_null
from seatcast.operators.frames import collect_bounded

MAX_CATEGORIES = 100_000


def missing_flag(value: Column) -> Column:
    """Return 1 for null or NaN, otherwise 0."""
    return flag(value.isNull() | F.isnan(value))


def zero_filled(value: Column) -> Column:
    """Replace null and NaN with 0."""
    return F.coalesce(nan_to_null(value), F.lit(0))


def with_missing_indicators(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Zero-fill numeric columns and add ``<column>_indicator`` to flag the imputed values."""
    flagged_df = df.withColumns(
        {f"{name}_indicator": missing_flag(F.col(name)) for name in columns}
    )
    return flagged_df.withColumns({name: zero_filled(F.col(name)) for name in columns})


def fit_vocabulary(df: DataFrame, column: str) -> list[str]:
    """Return a column's distinct non-null values in code-point order."""
    values_df = df.select(column).dropna().distinct()
    return sorted(
        collect_bounded(values_df, MAX_CATEGORIES, f"values of {column}")[0].to_pylist()
    )


def one_hot_rows(df: DataFrame, column: str, vocabulary: Sequence[str]) -> DataFrame:
    """Replace a column with one row per category, with ``flag_name``, ``position`` and ``flag``."""
    other_columns = [name for name in df.columns if name != column]
    long_df = df.select(
        "*", F.posexplode(constant_array(vocabulary)).alias("position", "_code")
    )
    return long_df.select(
        *other_columns,
        F.concat(F.lit(f"{column}_"), "_code").alias("flag_name"),
        "position",
        flag(F.col(column) == F.col("_code")).alias("flag"),
    )


def one_hot_columns(df: DataFrame, column: str, vocabulary: Sequence[str]) -> DataFrame:
    """Replace a column with one 0/1 column ``<column>_<category>`` per category.

    Null and unknown values encode as all zeros. Spark column names are case-insensitive, so a
    colliding name gets trailing underscores until it is unique.
    """
    used_names = {name.lower() for name in df.columns}
    flags = {}
    for category in vocabulary:
        name = f"{column}_{category}"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        flags[name] = flag(F.col(column) == category)
    return df.withColumns(flags).drop(column)
