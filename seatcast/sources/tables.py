"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, StringType, StructType

from seatcast.functions.columns import constant_array
from seatcast.functions.dates import parse_short_date
from seatcast.operators.frames import create_local_dataframe, require_columns
from seatcast.operators.packing import (
    VALUES_COLUMN,
    as_packed_column,
    get_packed_variables,
)
from seatcast.session import map_concurrently
from seatcast.sources import storage
from seatcast.sources.csv_files import read_csv
from seatcast.sources.formats import CsvFormat
from seatcast.sources.snapshots import (
    normalized,
    pack_variables,
    pack_string_variables,
    rename_and_deduplicate_columns,
)
from seatcast.sources.states import STATE_CODES

SCHEMAS = {
    "house_polls": """
        poll_id bigint, question_id bigint, pollster string, cycle int, state string,
        seat_number bigint, end_date string, created_at timestamp, party string, pct double""",
    "house_outcomes": """
        year int, state_po string, state_fips bigint, district bigint, candidate string,
        party string, writein boolean, candidatevotes bigint, totalvotes bigint""",
    "state_codes": "state_name string, state_po string, state_fips bigint",
    "survey_records": "record_id bigint, year int, fetched_at timestamp, payload string",
    "survey_variables": "name string, year int, table_id string, attributes string, concept string",
    "wanted_tables": "table_id string",
    "model_inputs": "row_id bigint, year int, state_po string, "
    + "".join(f"c{index} double, " for index in range(16))
    + "rep double, rep_indicator int, party_rep int",
    "forest_nodes": """
        model string, boost_round int, tree int, node int, feature string, threshold double,
        left_node int, right_node int, leaf_value double""",
    "prediction_log": """
        prediction_id bigint, model_id bigint, split string, fold int, label int,
        probability double, scored_at timestamp""",
    "saved_basis": "component int, variable string, loading double",
    "saved_forest": """
        boost_round int, tree int, node int, feature string, threshold double,
        left_node int, right_node int, leaf_value double, cover double""",
}
# Declared columns that may be missing from the input because only some reports use them.
OPTIONAL_COLUMNS = frozenset(
    ("poll_id", "question_id", "pollster", "created_at", "writein", "concept", "cover")
)
# A poll's end date is an M/d/yy string in the raw data and a date after import.
END_DATE = "end_date"
FORMATS = ("parquet", "csv")
SNAPSHOT_PREFIX = "snapshot_"
SNAPSHOT_KEYS = "geo_id string, state bigint"
MAX_PLANNED_COLUMNS = 1_000


def snapshot_name(year: int) -> str:
    return f"{SNAPSHOT_PREFIX}{year}"


@dataclass(frozen=True)
class Tables:
    """Reads input tables from files or directories named ``<table>.parquet`` or ``<table>.csv``.

    Only ``state_codes`` may be missing, in which case the default codes are used. ``csv_formats``
    provides per-table overrides of the default CSV format.
    """

    spark: SparkSession
    folder: str
    csv_formats: Mapping[str, CsvFormat] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared types. Undeclared columns pass through."""
        if name == "state_codes" and not self._formats(name):
            return create_local_dataframe(self.spark, STATE_CODES, SCHEMAS[name])
        return self._read_csv(name) if self.is_csv(name) else self._read_parquet(name)

    def read(self, *names: str) -> list[DataFrame]:
        return [self[name] for name in names]

    def schema(self, name: str) -> StructType:
        """Return a table's declared schema, or the stored schema for a snapshot."""
        return self[name].schema if _is_snapshot(name) else _get_declared_schema(name)

    def snapshot(self, year: int) -> DataFrame:
        """Load a year's survey snapshot and prepare it for repeated scans.

        CSV inputs and tables too wide for fast query planning are packed and checkpointed first.
        Variable names and values are the same in either layout.
        """
        name = snapshot_name(year)
        snapshot_df = self[name]
        if self.is_csv(name) or len(snapshot_df.columns) > MAX_PLANNED_COLUMNS:
            return storage.checkpoint(pack_variables(snapshot_df))
        return snapshot_df

    def snapshots(self, *years: int) -> dict[int, DataFrame]:
        return map_concurrently(self.spark, self.snapshot, years)

    def location(self, name: str, extension: str = "parquet") -> str:
        return f"{self.folder}/{name}.{extension}"

    def is_csv(self, name: str) -> bool:
        """Return whether a table is read from CSV. Parquet takes precedence if both exist."""
        if not (formats := self._formats(name)):
            raise FileNotFoundError(
                f"{self.folder} has neither {name}.parquet nor {name}.csv"
            )
        return formats[0] == "csv"

    def csv_tables(self) -> list[str]:
        """Return the names of the tables available as CSV."""
        files = storage.glob(self.spark, self.location("*", "csv"))
        names = (file.rpartition("/")[2].removesuffix(".csv") for file in files)
        return [name for name in names if name in SCHEMAS or _is_snapshot(name)]

    def csv_format(self, name: str) -> CsvFormat:
        return self.csv_formats.get(name, CsvFormat())

    def texts(self, name: str) -> DataFrame:
        """Read a CSV table as raw strings with normalized column names. Snapshots are packed."""
        csv_format = self.csv_format(name)
        raw_df = read_csv(
            self.spark, self.location(name, "csv"), multi_line=csv_format.multi_line
        )
        renamed_df = rename_and_deduplicate_columns(raw_df, csv_format.column_of)
        require_columns(renamed_df, _get_required_columns(name), name)
        return pack_string_variables(renamed_df) if _is_snapshot(name) else renamed_df

    def _formats(self, name: str) -> list[str]:
        return [
            fmt
            for fmt in FORMATS
            if storage.exists(self.spark, self.location(name, fmt))
        ]

    def _read_csv(self, name: str) -> DataFrame:
        raw_df = self.texts(name)
        csv_format = self.csv_format(name)
        column_types = get_column_types(name)
        if END_DATE in column_types and not csv_format.date_format:
            del column_types[END_DATE]
            _validate_short_date_format(raw_df, name)
        parsed_columns = {
            column: csv_format.parsed_strictly(
                F.col(column), dtype, F.lit(f"{column} of {name}")
            )
            for column, dtype in column_types.items()
            if column in raw_df.columns and dtype != StringType()
        }
        if (variables := get_packed_variables(raw_df)) is None:
            return raw_df.withColumns(parsed_columns)
        names = constant_array(variables)
        values = F.transform(
            VALUES_COLUMN,
            lambda x, i: csv_format.parsed_strictly(x, DoubleType(), names[i]),
        )
        typed_df = raw_df.withColumns(parsed_columns)
        return typed_df.select(
            *typed_df.drop(VALUES_COLUMN).columns, as_packed_column(values, variables)
        )

    def _read_parquet(self, name: str) -> DataFrame:
        df, declared_schema = self.spark.read.parquet(
            self.location(name)
        ), _get_declared_schema(name)
        df = normalized(df) if _is_snapshot(name) else df
        require_columns(df, _get_required_columns(name), name)
        if _is_snapshot(name):
            return df
        fields = [
            (
                declared_schema[f.name]
                if f.name in declared_schema.names and f.dataType != DateType()
                else f
            )
            for f in df.schema
        ]
        return self.spark.read.schema(StructType(fields)).parquet(self.location(name))


def get_column_types(name: str) -> dict[str, DataType]:
    """Return the data type of each declared column after parsing."""
    return {
        f.name: DateType() if f.name == END_DATE else f.dataType
        for f in _get_declared_schema(name)
    }


def _is_snapshot(name: str) -> bool:
    return name.startswith(SNAPSHOT_PREFIX)


def _get_declared_schema(name: str) -> StructType:
    return StructType.fromDDL(SNAPSHOT_KEYS if _is_snapshot(name) else SCHEMAS[name])


def _get_required_columns(name: str) -> list[str]:
    return [
        column
        for column in _get_declared_schema(name).names
        if column not in OPTIONAL_COLUMNS
    ]


def _validate_short_date_format(raw_df: DataFrame, name: str) -> None:
    """Raise ``ValueError`` if end dates are present but none parses as M/d/yy.

    An invalid date only drops its own row, but a file in another format would lose every row.
    """
    dates_df = raw_df.select(END_DATE).filter(F.col(END_DATE) != "")
    if (
        dates_df.filter(parse_short_date(F.col(END_DATE)).isNotNull()).isEmpty()
        and not dates_df.isEmpty()
    ):
        raise ValueError(
            f"No {END_DATE} of {name} is written M/d/yy; name its date_format"
        )
