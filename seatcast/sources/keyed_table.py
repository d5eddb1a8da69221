"""A Parquet table that supports idempotent upserts, tracked by batch ID."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatcast.operators.frames import collect_bounded
from seatcast.sources import storage

VERSION, PART = "_version", "_part"
GROWTH_FACTOR = 4
MAX_PARTITIONS = 1_000_000


class TableState(NamedTuple):
    """Table metadata recorded in the manifest after each batch.

    ``parts`` maps each partition to the versions that contain its rows. ``batches`` stores the
    applied batch IDs as inclusive ranges. ``most_rows`` is an upper bound on the row count.
    """

    version: int
    buckets: int
    most_rows: int
    parts: dict[str, list[int]]
    batches: list[list[int]]
    schema: dict | None = None

    def has(self, batch: int) -> bool:
        return any(first <= batch <= last for first, last in self.batches)

    def batches_with(self, batch: int) -> list[list[int]]:
        if self.batches and self.batches[-1][1] == batch - 1:
            return [*self.batches[:-1], [self.batches[-1][0], batch]]
        return [*self.batches, [batch, batch]]


class KeyedTable:
    """A single-writer table with one row per non-null key.

    Rows are partitioned by an optional ``period`` (a numeric or date key column) and by a hash
    bucket of the key. Whenever the average bucket size may exceed ``rows_per_bucket``, the table is
    rebucketed with capacity for four times its current row count.

    A batch reads only the affected partitions and writes its changed rows as a new version. The
    version is committed once its manifest is complete, so an interrupted write leaves the previous
    state readable. A partition that spans ``compact_every`` versions is compacted. Versions written
    by this instance are deleted once neither the current nor the previous state references them.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        keys: Sequence[str],
        period: str | None = None,
        compact_every: int = 8,
        rows_per_bucket: int = 1_000_000,
    ):
        self.spark, self.folder = spark, table_dir
        self.keys, self.period = list(keys), period
        self.compact_every = compact_every
        self.rows_per_bucket = rows_per_bucket
        self._own = storage.ManagedFolders(spark)

    def applied_batches(self) -> list[int]:
        """Return the committed batch IDs in the order they were applied."""
        return [
            batch
            for first, last in self._state().batches
            for batch in range(first, last + 1)
        ]

    def read(self) -> DataFrame:
        """Return the current rows. Only partitions with multiple versions are shuffled."""
        state = self._state()
        if state.schema is None:
            raise storage.IncompleteOutputError(
                f"No batch has been stored in {self.folder}"
            )
        uncompacted = {
            partition
            for partition, versions in state.parts.items()
            if len(versions) > 1
        }
        compacted_df = self._scan(state, state.parts.keys() - uncompacted)
        return compacted_df.unionByName(
            self._newest(self._scan(state, uncompacted))
        ).drop(VERSION)

    def upsert(self, updates_df: DataFrame, batch: int) -> bool:
        """Update or insert one row per key. Return False if the batch was already applied."""
        return self.merge(updates_df, batch, combine=None)

    def merge(
        self,
        updates_df: DataFrame,
        batch: int,
        combine: Callable[[DataFrame], DataFrame] | None,
    ) -> bool:
        """Merge a batch with one row per key into the existing rows with matching keys.

        ``combine`` reduces multiple rows per key to one. Return False without evaluating
        ``updates_df`` if the batch was already applied.
        """
        state = self._state()
        if state.has(batch):
            return False
        df = updates_df.persist()
        try:
            counts_df = df.groupBy(self._part(state.buckets)).count()
            partition_counts = dict(
                zip(
                    *collect_bounded(counts_df, MAX_PARTITIONS, "parts")
                    .to_pydict()
                    .values()
                )
            )
            if combine and state.parts.keys() & partition_counts:
                existing_df = self._scan(state, partition_counts).join(
                    df, self.keys, "left_semi"
                )
                df = combine(df.unionByName(self._newest(existing_df).drop(VERSION)))
            self._commit(state, df, partition_counts, batch)
        finally:
            updates_df.unpersist()
        return True

    def _commit(
        self,
        prev_state: TableState,
        df: DataFrame,
        partition_counts: dict[str, int],
        batch: int,
    ) -> None:
        version = prev_state.version + 1
        num_buckets = prev_state.buckets
        max_rows = prev_state.most_rows + sum(partition_counts.values())
        needs_rebucketing = max_rows > num_buckets * self.rows_per_bucket
        partition_versions = {
            partition: versions
            for partition, versions in prev_state.parts.items()
            if not needs_rebucketing
            and (
                partition not in partition_counts or len(versions) < self.compact_every
            )
        }
        df = df.withColumn(VERSION, F.lit(version))
        if partitions_to_rewrite := prev_state.parts.keys() - partition_versions:
            df = self._newest(
                df.unionByName(self._scan(prev_state, partitions_to_rewrite))
            )
        if needs_rebucketing:
            max_rows = df.count()
            num_buckets = math.ceil(GROWTH_FACTOR * max_rows / self.rows_per_bucket)

        version_dir = self._own.claim(self._folder(version))
        partitioned_df = df.select("*", self._part(num_buckets)).hint("rebalance", PART)
        storage.get_overwrite_writer(partitioned_df, version_dir).partitionBy(
            PART
        ).parquet(version_dir)
        for partition_dir in storage.glob(self.spark, f"{version_dir}/{PART}=*"):
            partition = partition_dir.rpartition("=")[2]
            partition_versions[partition] = [
                *partition_versions.get(partition, ()),
                version,
            ]
        schema = prev_state.schema or df.schema.jsonValue()
        new_state = TableState(
            version,
            num_buckets,
            max_rows,
            partition_versions,
            prev_state.batches_with(batch),
            schema,
        )
        storage.write_manifest(self.spark, version_dir, new_state._asdict())
        retained_versions = {prev_state.version, version}.union(
            *prev_state.parts.values(), *partition_versions.values()
        )
        self._own.keep_only(set(map(self._folder, retained_versions)))

    def _state(self) -> TableState:
        for version_dir in reversed(storage.glob(self.spark, f"{self.folder}/v[0-9]*")):
            if manifest := storage.find_manifest(self.spark, version_dir):
                return TableState(**manifest)
        return TableState(version=-1, buckets=1, most_rows=0, parts={}, batches=[])

    def _folder(self, version: int) -> str:
        return f"{self.folder}/v{version:010d}"

    def _part(self, num_buckets: int) -> Column:
        # Hash the key as a string so its bucket does not depend on the integer type a batch uses.
        bucket = F.pmod(F.xxhash64(F.concat_ws("/", *self.keys)), num_buckets)
        return F.concat_ws("-", F.lit("p"), *filter(None, [self.period]), bucket).alias(
            PART
        )

    def _scan(self, state: TableState, partitions: Iterable[str]) -> DataFrame:
        partition_dirs = [
            f"{self._folder(version)}/{PART}={partition}"
            for partition in partitions
            for version in state.parts.get(partition, ())
        ]
        reader = self.spark.read.schema(StructType.fromJson(state.schema))
        return reader.option("recursiveFileLookup", True).parquet(*partition_dirs)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self.keys]
        return df.groupBy(*self.keys).agg(
            *(F.max_by(c, VERSION).alias(c) for c in value_columns)
        )
