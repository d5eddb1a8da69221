"""Parsing rules for headers, dates and missing values in source CSV files."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    TimestampType,
)

from seatcast.functions.dates import parse_short_date

TIMEZONE_PATTERN_LETTERS = re.compile("[OVXZxz]")


def column_name(header: str) -> str:
    """Normalize a source header to lowercase, replacing spaces with underscores."""
    return header.lower().replace(" ", "_")


@dataclass(frozen=True)
class CsvFormat:
    """Parsing options for a CSV source.

    ``headers`` maps source headers to column names. Formats are Spark datetime patterns; dates
    default to ``M/d/yy`` and timestamps to ISO. A timestamp format without a time zone implies UTC.
    Empty strings are treated as missing, as are ``null_markers`` in numeric columns. Any other
    value that cannot be parsed as its column's type is flagged by ``is_unreadable``. Set
    ``multi_line`` to declare whether fields contain newlines and skip auto-detection.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    date_format: str | None = None
    timestamp_format: str | None = None
    null_markers: Sequence[str] = ("None", "NaN")
    multi_line: bool | None = None

    def column_of(self, header: str) -> str:
        return self.headers.get(header) or column_name(header)

    def parsed(self, col: Column, dtype: DataType) -> Column:
        """Parse a string column as ``dtype``, returning null for missing or unparseable values."""
        return F.when(~self._is_missing(col, dtype), self._converted(col, dtype))

    def is_unreadable(self, col: Column, dtype: DataType) -> Column:
        return ~self._is_missing(col, dtype) & self._converted(col, dtype).isNull()

    def parsed_strictly(self, col: Column, dtype: DataType, col_name: Column) -> Column:
        """Parse a string column. Missing values become null; unparseable values fail the job."""
        error_message = F.format_string(
            f"Column %s holds '%s', which is no {dtype.simpleString()}. Name its format or null "
            "marker, or import the file, which sets such values aside",
            col_name,
            col,
        )
        value = F.coalesce(self._converted(col, dtype), F.raise_error(error_message))
        return F.when(~self._is_missing(col, dtype), value)

    def _is_missing(self, col: Column, dtype: DataType) -> Column:
        return col.isin(
            "", *(self.null_markers if isinstance(dtype, NumericType) else ())
        )

    def _converted(self, col: Column, dtype: DataType) -> Column:
        if isinstance(dtype, DateType):
            pattern = self.date_format
            return F.try_to_date(col, pattern) if pattern else parse_short_date(col)
        if isinstance(dtype, TimestampType) and (pattern := self.timestamp_format):
            if not TIMEZONE_PATTERN_LETTERS.search(re.sub("'[^']*'", "", pattern)):
                col = F.concat(col, F.lit(" Z"))
                pattern = f"{pattern} X"
            return F.try_to_timestamp(col, F.lit(pattern))
        if isinstance(dtype, IntegralType):
            # pandas writes integers as floats (e.g. 12.0) when a column has missing values.
            col = F.regexp_replace(col, r"\.0+$", "")
        return col.try_cast(dtype)
