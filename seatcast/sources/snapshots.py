"""Survey snapshots: one row per district with up to thousands of variables, wide or array-packed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from seatcast.functions.columns import double_array, quoted
from seatcast.operators.packing import (
    VALUES_COLUMN,
    as_packed_column,
    get_packed_variables,
)
from seatcast.sources.formats import CsvFormat, column_name

# Geography and identifier fields in survey extracts and the survey API, as opposed to
# measurements. Names are in the normalized form returned by ``column_name``.
CONTEXT_COLUMNS = frozenset("""
    gisjoin year stusab regiona divisiona state statea countya cousuba placea tracta blkgrpa
    concita aianhha res_onlya trusta aihhtli aitscea anrca cbsaa csaa metdiva nectaa cnectaa
    nectadiva uaa cdcurra sldua sldla zcta5a submcda sdelma sdseca sdunia pci pumaa geoid bttra
    btbga name_e geo_id tl_geo_id name_m aitsa congressional_district
    """.split())


def get_variable_columns(snapshot_df: DataFrame) -> list[str]:
    """Return the snapshot's variable names, sorted by code point."""
    packed_variables = get_packed_variables(snapshot_df)
    return sorted(
        set(snapshot_df.columns if packed_variables is None else packed_variables)
        - CONTEXT_COLUMNS
    )


def normalized(snapshot_df: DataFrame) -> DataFrame:
    """Normalize column names and parse numeric strings, preserving the wide or packed layout.

    If names differ only in case, the first is used. Strings are parsed as they are for CSV input.
    """
    if (packed_variables := get_packed_variables(snapshot_df)) is not None:
        return snapshot_df.withMetadata(
            VALUES_COLUMN, {"variables": list(map(column_name, packed_variables))}
        )
    renamed_df = rename_and_deduplicate_columns(snapshot_df, column_name)
    numeric_types = dict.fromkeys(get_variable_columns(renamed_df), DoubleType()) | {
        "state": LongType()
    }
    parsed_columns = {
        name: CsvFormat().parsed_strictly(
            F.col(quoted(name)), numeric_types[name], F.lit(name)
        )
        for name, dtype in renamed_df.dtypes
        if dtype == "string" and name in numeric_types
    }
    return renamed_df.withColumns(parsed_columns) if parsed_columns else renamed_df


def rename_and_deduplicate_columns(
    df: DataFrame, rename_fn: Callable[[str], str]
) -> DataFrame:
    """Rename all columns, keeping the first occurrence of any duplicate name."""
    names = list(map(rename_fn, df.columns))
    if names == df.columns:
        return df
    first_index = {name: index for index, name in reversed(list(enumerate(names)))}
    unique_names = [
        name if first_index[name] == i else f"{name} {i}"
        for i, name in enumerate(names)
    ]
    return df.toDF(*unique_names).drop(*set(unique_names).difference(names))


def pack_variables(snapshot_df: DataFrame) -> DataFrame:
    """Pack the variables of a ``normalized`` snapshot into a single array column."""
    if get_packed_variables(snapshot_df) is not None:
        return snapshot_df
    variables = get_variable_columns(snapshot_df)
    return snapshot_df.select(
        *_get_context_columns(snapshot_df),
        as_packed_column(double_array(variables), variables),
    )


def pack_string_variables(snapshot_df: DataFrame) -> DataFrame:
    """Pack a snapshot's string variables into a single array column without parsing them."""
    variables = get_variable_columns(snapshot_df)
    string_array = F.expr(
        f"CAST(array({', '.join(map(quoted, variables))}) AS ARRAY<STRING>)"
    )
    return snapshot_df.select(
        *_get_context_columns(snapshot_df), as_packed_column(string_array, variables)
    )


def _get_context_columns(snapshot_df: DataFrame) -> list[str]:
    return [name for name in snapshot_df.columns if name in CONTEXT_COLUMNS]
