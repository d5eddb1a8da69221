"""Storage for binned rows, which are written once, and each model's margins (log-odds).

Both are partitioned by *block*, a bounded group of slices, so a task can read a block's bins and
margins together without a shuffle. When there are fewer blocks than cores, several tasks (*lanes*)
read the same block and split the work, so adding cores does not produce more partial aggregates.

Each block is a separate scan, and every task returns the metrics of all scans in its stage. Blocks
are therefore read in small *waves*; otherwise total task result size would grow quadratically with
the number of blocks.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.models.slices import SLICE_SCHEMA, Slice
from seatcast.operators.frames import union_all
from seatcast.sources import storage

SLICES_PER_BLOCK = 8
MODELS_PER_TASK = 4
MAX_SCANS_PER_WAVE = 32
# Time to read a block, as a fraction of the time to process it.
READ_COST = 0.12
MARGIN_COLUMNS = ("model", "part", "margins")


class MarginSource(NamedTuple):
    """Storage location of a model's margins for one ``subset`` of the rows.

    In multi-pass training, ``best`` points to the margins of the best round before the latest,
    which stay in their original location.
    """

    table: str
    model: int
    subset: int
    best: MarginSource | None = None

    def after_round(self, table: str, model: int, was_best: bool) -> MarginSource:
        """Return the next round's source. ``was_best`` marks the current round as the best yet."""
        best = self._replace(best=None) if was_best else self.best
        return MarginSource(table, model, self.subset, best)


class Block(NamedTuple):
    """One model's slices within a block, as read by a single lane."""

    model: int
    number: int
    slices: list[Slice]
    lane: int
    n_lanes: int

    def owns(self, item_index: int) -> bool:
        """Return whether the work item at ``item_index`` is assigned to this lane."""
        return item_index % self.n_lanes == self.lane


class BlockStore:
    """Writes slices partitioned by model and block, and reads margins with their subset's bins."""

    def __init__(
        self, tables: storage.ManagedFolders, slices_df: DataFrame, n_slices: int
    ):
        self.spark, self._tables = tables.spark, tables
        self.n_blocks = math.ceil(n_slices / SLICES_PER_BLOCK)
        self.binned = self.write([slices_df], "bins")
        block_paths = storage.glob(self.spark, _folder(self.binned, 0, "*"))
        self._filled = [int(path.rpartition("=")[2]) for path in block_paths]
        self._no_rows = _empty_dataframe(self.spark, f"{SLICE_SCHEMA}, task string")

    def write(self, waves: Sequence[DataFrame], label: str) -> str:
        """Write full slices, or only their ``MARGIN_COLUMNS``, and return the table path."""
        partition_cols = {
            "owner": F.col("model"),
            "block": F.col("part") % self.n_blocks,
        }
        first_df, *remaining_dfs = (df.withColumns(partition_cols) for df in waves)
        table = self._tables.write(first_df, label, partition_by=list(partition_cols))
        for df in remaining_dfs:
            self._tables.append(df, table, partition_by=list(partition_cols))
        return table

    def read(self, sources: Mapping[int, MarginSource]) -> list[DataFrame]:
        """Read the sources' slices as one DataFrame per wave.

        Decode them with ``read_blocks``, which sets each slice's ``model`` to its source's key.
        """
        by_subset = defaultdict(list)
        for key, source in sources.items():
            by_subset[source.table, source.subset].append((key, source.model))
        tasks = [
            self._task(
                table, subset, block, key_model_pairs[offset : offset + MODELS_PER_TASK]
            )
            for (table, subset), key_model_pairs in by_subset.items()
            for offset in range(0, len(key_model_pairs), MODELS_PER_TASK)
            for block in self._filled
        ]
        n_cores = self.spark.sparkContext.defaultParallelism
        wave_size = min(n_cores, MAX_SCANS_PER_WAVE)
        offsets = range(0, max(1, len(tasks)), wave_size)
        return [
            self._wave(tasks[offset : offset + wave_size], n_cores)
            for offset in offsets
        ]

    def discard(self, table: str, model: int) -> None:
        """Delete one model's partition from a margins table. Does nothing for the bins table."""
        if table != self.binned:
            self._tables.remove_partition(table, f"owner={model}")

    def _wave(self, tasks: Sequence[DataFrame], n_cores: int) -> DataFrame:
        n_lanes = _choose_lane_count(len(tasks), n_cores)
        lanes_df = self.spark.range(0, n_lanes, 1, n_lanes).select(
            F.col("id").alias("lane"), F.lit(n_lanes).alias("n_lanes")
        )
        # Include the empty DataFrame: Spark runs a union of only single partitions as one task.
        return union_all([self._no_rows, *tasks]).crossJoin(
            lanes_df.hint("shuffle_replicate_nl")
        )

    def _task(
        self, table: str, subset: int, block: int, pairs: list[tuple[int, int]]
    ) -> DataFrame:
        paths = {_folder(table, model, block) for _, model in pairs}
        paths.add(_folder(self.binned, subset, block))
        block_df = self.spark.read.schema(SLICE_SCHEMA).parquet(*sorted(paths))
        return block_df.withColumn(
            "task", F.lit(json.dumps([subset, block, pairs]))
        ).coalesce(1)


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Decode one partition of ``BlockStore.read`` output into blocks."""
    binned_rows, margins = defaultdict(list), {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["bins"] is None:
                margin_row = {name: row[name] for name in MARGIN_COLUMNS}
                margins[row["task"], row["model"], row["part"]] = margin_row
            else:
                binned_rows[row["task"], row["lane"], row["n_lanes"]].append(row)

    tasks_with_margins = {task for task, _, _ in margins}
    for (task, lane, n_lanes), rows in binned_rows.items():
        _, block_id, key_model_pairs = json.loads(task)
        rows.sort(key=lambda row: row["part"])
        for key, model in key_model_pairs:
            if task in tasks_with_margins:
                rows = [row | margins[task, model, row["part"]] for row in rows]
            slices = [Slice.from_row(row | {"model": key}) for row in rows]
            yield Block(key, block_id, slices, lane, n_lanes)


def _choose_lane_count(n_tasks: int, n_cores: int) -> int:
    """Return the number of lanes per task that minimizes the estimated total runtime."""

    def estimate_runtime(n_lanes: int) -> float:
        return math.ceil(n_tasks * n_lanes / n_cores) * (1 / n_lanes + READ_COST)

    return min(range(1, n_cores + 1), key=estimate_runtime)


def _folder(table: str, model: int, block: int | str) -> str:
    return f"{table}/owner={model}/block={block}"


def _empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.emptyRDD(), schema)
