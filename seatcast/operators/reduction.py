"""Tree reduction of a DataFrame to a few NumPy arrays, using shuffles with a bounded fan-in."""

from __future__ import annotations

import io
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.operators.frames import union_staged
from seatcast.operators.matrices import arrow_to_matrix

MAX_MERGED_BYTES = 128 << 20
MAX_FETCHED_BYTES = 24 << 20
MAX_FAN_IN = 64
SUMMARY_SCHEMA = "key bigint, part bigint, summary binary"

MergeFn = Callable[[list[np.ndarray]], np.ndarray]


def reduce_arrays(
    df: DataFrame,
    summarize: Callable[
        [Iterable[pa.RecordBatch]], Iterator[tuple[int, int, np.ndarray]]
    ],
    merge: MergeFn,
    summary_bytes: Sequence[int],
    n_parts: int,
    finalize: Callable[[int, np.ndarray], np.ndarray] = lambda key, total: total,
    finalize_on_executors: bool = False,
    extra_dfs: Sequence[DataFrame] = (),
) -> dict[int, np.ndarray]:
    """Summarize each partition, merge the summaries by key, and apply ``finalize`` to each result.

    ``summarize`` yields ``(key, part, array)`` tuples for a partition. Each array takes at most
    ``summary_bytes``, and ``part`` is its index among that key's ``n_parts``. Arrays are merged in
    part order for determinism, and in levels so that no task receives more than ``MAX_MERGED_BYTES``
    regardless of the number of parts. The remaining summaries are collected as soon as they fit in
    ``MAX_FETCHED_BYTES``. ``finalize`` runs wherever the last merge does. With
    ``finalize_on_executors`` that is always an executor, which suits iterative algorithms: only the
    final arrays are collected, regardless of the number of parts. The DataFrames in ``extra_dfs``
    are treated as part of ``df``, but each is summarized in its own stage.
    """
    fan_in = min(MAX_FAN_IN, max(2, MAX_MERGED_BYTES // max(summary_bytes)))

    def build_output(
        key: int, part: int, summary: np.ndarray, remaining_parts: int
    ) -> pa.Table:
        return _serialize_summary(
            key, part, finalize(key, summary) if remaining_parts == 1 else summary
        )

    def summarize_partition(batches):
        for key, part, summary in summarize(batches):
            yield from build_output(key, part, summary, n_parts).to_batches()

    def merge_level(
        summary_dfs: Sequence[DataFrame], remaining_parts: int
    ) -> DataFrame:
        def merge_group(group_key, group):
            key, part = (field.as_py() for field in group_key)
            return build_output(
                key, part, merge(_deserialize_summaries(group)[key]), remaining_parts
            )

        keyed_dfs = [
            summary_df.withColumn("group", F.floor(F.col("part") / fan_in))
            for summary_df in summary_dfs
        ]
        combined_df = union_staged(keyed_dfs, "key", "group")
        return combined_df.groupBy("key", "group").applyInArrow(
            merge_group, SUMMARY_SCHEMA
        )

    input_dfs = df, *extra_dfs
    summary_dfs, remaining_parts = [
        input_df.mapInArrow(summarize_partition, SUMMARY_SCHEMA)
        for input_df in input_dfs
    ], n_parts
    max_collect_bytes = 0 if finalize_on_executors else MAX_FETCHED_BYTES
    while (
        remaining_parts > 1 and remaining_parts * sum(summary_bytes) > max_collect_bytes
    ):
        remaining_parts = math.ceil(remaining_parts / fan_in)
        summary_dfs = [merge_level(summary_dfs, remaining_parts)]
    collected = pa.concat_tables(summary_df.toArrow() for summary_df in summary_dfs)
    return {
        key: (
            finalize(key, merge(parts))
            if remaining_parts > 1 or len(parts) > 1
            else parts[0]
        )
        for key, parts in _deserialize_summaries(collected).items()
    }


def reduce_matrix(
    vectors: DataFrame,
    width: int,
    summarize: Callable[[np.ndarray], np.ndarray],
    merge: MergeFn,
    summary_bytes: int,
) -> np.ndarray | None:
    """Reduce a single-column DataFrame of vectors, one matrix per batch. Return None if empty."""

    def reduce_partition(batches):
        total = None
        for batch in batches:
            summary = summarize(arrow_to_matrix(batch.column(0), width))
            total = summary if total is None else merge([total, summary])
        if total is not None:
            yield 0, TaskContext.get().partitionId(), total

    n_parts = max(1, vectors.rdd.getNumPartitions())
    return reduce_arrays(
        vectors.toDF("vector"), reduce_partition, merge, [summary_bytes], n_parts
    ).get(0)


def _serialize_summary(key: int, part: int, summary: np.ndarray) -> pa.Table:
    buffer = io.BytesIO()
    np.save(buffer, summary)
    return pa.table({"key": [key], "part": [part], "summary": [buffer.getvalue()]})


def _deserialize_summaries(summaries: pa.Table) -> dict[int, list[np.ndarray]]:
    arrays_by_key = defaultdict(list)
    for row in sorted(summaries.to_pylist(), key=lambda row: row["part"]):
        arrays_by_key[row["key"]].append(np.load(io.BytesIO(row["summary"])))
    return arrays_by_key
