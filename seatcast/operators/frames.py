"""Helpers to validate and union DataFrames, and to move small datasets to and from the driver."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


class TooLargeError(ValueError):
    """Raised when data that must fit in one process, such as a vocabulary, exceeds its limit."""


def require_columns(df: DataFrame, required: Iterable[str], description: str) -> None:
    """Raise an error listing any missing columns, identifying the input by ``description``."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{description} lacks required columns: {', '.join(missing)}"
        )


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    Spark pushes a filter below a projection by copying the expression, but not below a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def fingerprint(df: DataFrame) -> str:
    """Return a checksum of all rows, duplicates included, independent of order and partitioning."""
    hashes = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20, 0)")
    return "{}:{}".format(*df.agg(F.count("*"), F.sum(hashes)).first())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_staged(dfs: Sequence[DataFrame], *keys: str) -> DataFrame:
    """Union DataFrames, repartitioning each by ``keys`` so that it runs as a separate stage.

    A single DataFrame is returned unchanged.
    """
    if len(dfs) == 1:
        return dfs[0]
    n_partitions = dfs[0].sparkSession.sparkContext.defaultParallelism
    return union_all(df.repartition(n_partitions, *keys) for df in dfs)


def union_tagged(dfs: Mapping[object, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames, prepending each one's key as ``tag_column``."""
    return union_all(
        df.select(F.lit(key).alias(tag_column), "*") for key, df in dfs.items()
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect all rows to the driver. Raise rather than truncate if they exceed ``limit``."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise TooLargeError(f"There are more than {limit:,} {description}")
    return table


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow so that Spark knows its exact size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
