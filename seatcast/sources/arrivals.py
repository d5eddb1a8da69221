"""Parquet streaming sources for landing directories and table replays."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatcast.functions.columns import quoted
from seatcast.sources import storage
from seatcast.sources.tables import Tables

MAX_FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(source_dir)


def replay_as_stream(
    tables: Tables, table_name: str, staging_dir: str, min_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table in at least ``min_batches`` micro-batches, if it has that many rows.

    A directory with enough Parquet files is read in place. Any other table is first split into
    files in ``staging_dir``. Staging runs only once and does not shuffle.
    """
    spark = tables.spark
    schema = tables.schema(table_name)
    df = tables[table_name].selectExpr(*map(quoted, schema.names))
    source_dir = tables.location(table_name)
    if tables.is_csv(table_name) or len(df.inputFiles()) < min_batches:
        source_dir = staging_dir
        if not storage.is_complete(spark, source_dir):
            n_files = min_batches * max(1, df.rdd.getNumPartitions())
            storage.write_table(
                df, source_dir, rows_per_file=math.ceil(df.count() / n_files)
            )
        df = spark.read.schema(schema).parquet(source_dir)
    files_per_batch = min(
        max(1, len(df.inputFiles()) // min_batches), MAX_FILES_PER_BATCH
    )
    return read_file_stream(spark, source_dir, schema, files_per_batch)
