"""Round-trip-safe CSV readers and writers for UTF-8 and Windows-1252."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatcast.functions.columns import quoted
from seatcast.sources import storage

DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
MAX_COLUMNS = 100_000
LEAST_SHARED_BYTES = 16 << 20

# An empty field is always read as null. Setting the null marker to Unicode non-characters stops
# Spark from also reading the quoted empty string "" as null.
UNUSED_NULL_MARKER = f"{chr(0xFDD0)}null{chr(0xFDEF)}"

# Windows-1252 matches Latin-1 except for these characters, encoded as bytes 0x80 to 0x9F.
WINDOWS_CHARACTERS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
WINDOWS_BYTES = WINDOWS_CHARACTERS.encode("cp1252").decode("latin-1")
OUTSIDE_WINDOWS_1252 = rf"[^\x00-\x7F\xA0-\xFF{WINDOWS_CHARACTERS}]"


def write_csv(
    df: DataFrame,
    output_dir: str,
    partition_by: Sequence[str] = (),
    encoding: str = "UTF-8",
) -> None:
    """Write CSV with a header, overwriting any existing output. Nulls become empty fields."""
    writer = storage.get_overwrite_writer(df, output_dir).partitionBy(*partition_by)
    writer.options(**DIALECT, encoding=encoding).csv(output_dir)


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType | str | None = None,
    *,
    infer_types: bool = False,
    encoding: str = "UTF-8",
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV with a header, failing on malformed rows or a header that doesn't match ``schema``.

    Without a schema, columns are strings unless ``infer_types`` is set, which requires a full scan.
    A file is splittable across tasks only if no field contains a newline. If ``multi_line`` is
    unset, small inputs use multiline mode and larger ones are checked with a quick parallel scan.
    """
    if multi_line is None:
        is_small = storage.size(spark, location) <= LEAST_SHARED_BYTES
        multi_line = is_small or _needs_multiline_read(spark, location)
    reader = spark.read.options(
        **DIALECT,
        encoding=encoding,
        multiLine=multi_line,
        maxColumns=MAX_COLUMNS,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue=UNUSED_NULL_MARKER,
        inferSchema=infer_types,
    )
    return reader.csv(location, schema=schema)


def write_windows_1252(df: DataFrame, output_dir: str) -> None:
    """Write CSV in Windows-1252, replacing each unsupported code point with a question mark.

    Spark supports this charset only through a session-wide legacy flag, so strings are mapped to
    the Latin-1 characters with the same byte values.
    """

    def encode(col: Column) -> Column:
        encodable = F.regexp_replace(col, OUTSIDE_WINDOWS_1252, "?")
        return F.translate(encodable, WINDOWS_CHARACTERS, WINDOWS_BYTES)

    encoded_df = _transform_string_columns(df, encode).toDF(
        *map(_encode_column_name, df.columns)
    )
    write_csv(encoded_df, output_dir, encoding="ISO-8859-1")


def read_windows_1252(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read CSV encoded in Windows-1252."""
    encoded_schema = StructType()
    for field in schema:
        encoded_schema.add(_encode_column_name(field.name), field.dataType)
    raw_df = read_csv(spark, location, encoded_schema, encoding="ISO-8859-1").toDF(
        *schema.names
    )
    return _transform_string_columns(
        raw_df, lambda col: F.translate(col, WINDOWS_BYTES, WINDOWS_CHARACTERS)
    )


def _needs_multiline_read(spark: SparkSession, location: str) -> bool:
    """Check for quoted newlines, or whitespace-only lines that single-line mode would skip."""
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    needs_multiline = (quote_count % 2 == 1) | line.rlike(r"\A[\x00-\x20]+\z")
    return spark.read.text(location).filter(needs_multiline).count() > 0


def _encode_column_name(name: str) -> str:
    return name.encode("cp1252", errors="replace").decode("latin-1")


def _transform_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns(
        {
            name: transform(F.col(quoted(name)))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )
