"""Helpers for shuffling small per-word records without the overhead of one Spark row per word.

Each task packs its records into one row of parallel arrays per shard. The shard count scales with
the input size, which keeps per-task memory bounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession

from seatcast.llm.arrays import to_list_array, chunk_by_bytes, lengths_to_offsets
from seatcast.session import temporary_settings
from seatcast.sources.storage import ManagedFolders, checkpoint

TEXT_BYTES_PER_SHARD = 8 << 20
BYTES_PER_INSTALMENT = 32 << 20
MAX_PARTITIONS = 200_000
BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark's default batches of up to 64 MB would be held in several copies across the JVM and Python.
FRUGAL_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    BATCH_SIZE: "4000000",
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shard_count(
    spark: SparkSession, size: int, per_shard: int = TEXT_BYTES_PER_SHARD
) -> int:
    """Return a shard count that bounds shard size and is at least the shuffle partition count."""
    return max(get_shuffle_partitions(spark), math.ceil(size / per_shard))


def pack_by_shard(shards: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per non-empty shard, with an array column for each field."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    sizes = np.bincount(shards)
    nonempty_shards = np.flatnonzero(sizes)
    offsets = lengths_to_offsets(sizes[nonempty_shards])
    arrays = {
        name: to_list_array(offsets, values[order]) for name, values in fields.items()
    }
    return pa.record_batch({"shard": nonempty_shards.astype(np.int32), **arrays})


def unpack_fields(
    packed_rows: pa.Table | pa.RecordBatch, *fields: str
) -> list[np.ndarray]:
    """Flatten the given fields of packed rows into one NumPy array each."""
    return [pc.list_flatten(packed_rows[name]).to_numpy() for name in fields]


def group_by_shard(df: DataFrame, shards: int, *order: Column) -> GroupedData:
    """Group rows by their ``shard`` column, distributing shards evenly across partitions."""
    partitioned = df.repartitionById(min(shards, MAX_PARTITIONS), "shard")
    return partitioned.sortWithinPartitions("shard", *order).groupBy("shard")


def iter_shard_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Iterate over a shard's rows in size-bounded chunks.

    A shard spans multiple chunks when many tasks emit the same hot key.
    """
    return map(pa.Table.from_batches, chunk_by_bytes(batches, BYTES_PER_INSTALMENT))


def prefer_small_batches(spark: SparkSession) -> None:
    """Set a small session-wide Arrow batch size for lazy results, unless one is configured."""
    if spark.conf.get(BATCH_SIZE, None) is None:
        spark.conf.set(BATCH_SIZE, FRUGAL_SETTINGS[BATCH_SIZE])


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder and let Spark clean up its shuffle files."""
    with temporary_settings(df.sparkSession, FRUGAL_SETTINGS):
        return checkpoint(df.select("*"))


@contextmanager
def settled_meanwhile(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``checkpoint_and_release`` whose tables are deleted on exit."""
    temp_folders = ManagedFolders(spark)

    def materialize(df: DataFrame) -> DataFrame:
        with temporary_settings(spark, FRUGAL_SETTINGS):
            return spark.read.schema(df.schema).parquet(
                temp_folders.write(df, "working")
            )

    try:
        yield materialize
    finally:
        temp_folders.keep_only(())


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
