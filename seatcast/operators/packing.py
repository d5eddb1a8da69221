"""Wide and packed layouts for tables with many numeric variables.

A *wide* table has one column per variable. Spark's planning time is quadratic in the column count,
and reaches minutes per action at several thousand columns. A *packed* table stores the variables in
one array column, with their names in its metadata. The metadata survives filters and Parquet I/O.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.functions.columns import constant_array, double_array, quoted

VALUES_COLUMN = "values"


def as_packed_column(values: Column, variables: Sequence[str]) -> Column:
    """An ``array<double>`` as the column that makes a table a packed one."""
    return values.alias(VALUES_COLUMN, metadata={"variables": list(variables)})


def get_packed_variables(df: DataFrame) -> list[str] | None:
    """Return a packed table's variable names in array order, or None for a wide table."""
    return (
        df.schema[VALUES_COLUMN].metadata.get("variables")
        if VALUES_COLUMN in df.columns
        else None
    )


def get_values_array(df: DataFrame, variables: Sequence[str]) -> Column:
    """The named variables of a table of either layout, in order, as one ``array<double>``."""
    packed_variables = get_packed_variables(df)
    if packed_variables is None:
        return double_array(variables)
    if packed_variables == list(variables):
        return F.col(VALUES_COLUMN)
    index_by_name = _first_index_by_name(packed_variables)
    indices = constant_array([index_by_name[name] for name in variables], "int")
    return F.transform(indices, lambda index: F.get(VALUES_COLUMN, index))


def unpack_table(df: DataFrame, whole: Collection[str] = ()) -> DataFrame:
    """Return the table in wide layout. Packed variables listed in ``whole`` are cast to int."""
    packed_variables = get_packed_variables(df)
    if packed_variables is None:
        return df
    other_columns = (quoted(name) for name in df.columns if name != VALUES_COLUMN)
    variable_exprs = (
        f"{'int' if name in whole else 'double'}({quoted(VALUES_COLUMN)}[{index}]) AS {quoted(name)}"
        for name, index in _first_index_by_name(packed_variables).items()
    )
    return df.selectExpr(*other_columns, *variable_exprs)


def _first_index_by_name(names: Sequence[str]) -> dict[str, int]:
    index_by_name: dict[str, int] = {}
    for index, name in enumerate(names):
        index_by_name.setdefault(name, index)
    return index_by_name
