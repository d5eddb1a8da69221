"""Shared test helpers."""

from __future__ import annotations

import contextlib
import io
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from seatcast.models.search import Grid
from seatcast.sources.tables import SCHEMAS

TABLES = (
    *SCHEMAS.keys() - {"saved_basis", "saved_forest"},
    "snapshot_2020",
    "snapshot_2022",
)
SMALL_GRID = Grid(max_depth=(2, 3), gamma=(0.0,), learning_rate=(0.25, 0.5))


def sample_dir(scale: str = "sf0.01") -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in TABLES:
        path = Path(data_dir, f"{table_name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'")
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def is_close(got, wanted) -> bool:
    """Return whether two values or nested sequences are equal, with a tolerance for floats."""
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: list(map(_sort_key, row))
    )


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((differences > 0) + (differences == 0) / 2))


def read_arrow(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def copy_tables(source_dir: str, target_dir: Path, **overrides: pa.Table) -> str:
    """Copy the input tables, replacing those named in ``overrides``, and return the target path."""
    target_dir.mkdir()
    for table_name in TABLES:
        table = (
            overrides[table_name]
            if table_name in overrides
            else read_arrow(source_dir, table_name)
        )
        pq.write_table(table, target_dir / f"{table_name}.parquet")
    return str(target_dir)


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def simulate_interrupted_write(output_dir: Path) -> None:
    """Create a synthetic truncated Parquet file, as an interrupted write would leave behind."""
    output_dir.mkdir(parents=True, exist_ok=True)
    (output_dir / "part-00000.snappy.parquet").write_text("PAR1")


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns_floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    rows = zip(*(column.to_pylist() for column in columns_floats_last), strict=True)
    return sorted(rows, key=lambda row: list(map(_sort_key, row)))


def _sort_key(value):
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.8g}"))
    return (0, 0) if value is None else (1, value)
