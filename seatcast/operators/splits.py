"""Exact-size holdout sets and folds that do not depend on row order or partitioning.

Each split computes a few boundary values and returns a column expression, so rows are never sorted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.functions.columns import quoted
from seatcast.functions.numbers import flag
from seatcast.operators.quantiles import compute_order_statistics
from seatcast.sources.storage import checkpoint

COPIES_PER_BLOCK = 100_000


def holdout_condition(df: DataFrame, key: str, share: float, seed: int) -> Column:
    """Return a condition that randomly selects ``ceil(share * n)`` of the ``n`` rows.

    ``key`` must be a unique integer. Its 64-bit hash is then unique too, so sampling has no ties.
    """
    if not 0 < share <= 1:
        raise ValueError(
            f"The held-out share must be above 0 and at most 1, not {share}"
        )
    return _random_sample_condition(
        df, key, seed, lambda n: math.ceil(Fraction(str(share)) * n)
    )


def sample_at_most(df: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Randomly downsample to ``limit`` rows if there are more. ``key`` must be a unique integer."""
    if df.count() <= limit:
        return df
    return checkpoint(
        df.filter(_random_sample_condition(df, key, seed, lambda n: limit))
    )


def stratified_fold(df: DataFrame, key: str, label: str, n_folds: int) -> Column:
    """Assign folds within each label as contiguous ranges of the unique ``key``, larger folds first."""

    def get_fold_boundaries(n: int) -> list[int]:
        fold_size, remainder = divmod(n, n_folds)
        return [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]

    keys_df = df.select(F.col(label).alias("series"), F.col(key).alias("value"))
    above_boundary_flags = (
        flag((F.col(label) == label_value) & (F.col(key) > boundary))
        for label_value, stats in compute_order_statistics(
            keys_df, get_fold_boundaries
        ).items()
        for boundary in stats.values
    )
    return sum(above_boundary_flags, F.lit(0))


def with_row_ids(df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
    """Add a ``row_id`` by hashing ``hash_cols`` and the row's index among its duplicates.

    Rows that match on ``hash_cols`` must match on all columns. Duplicates are counted before the
    shuffle and expanded again in blocks, so heavily duplicated rows do not cause task skew.
    """
    columns = list(map(quoted, df.columns))
    counts_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    block_starts = F.explode(F.sequence(F.lit(1), "_copies", F.lit(COPIES_PER_BLOCK)))
    blocks_df = counts_df.withColumn("_first", block_starts).repartition(
        *columns, "_first"
    )
    duplicate_indices = F.sequence(
        "_first", F.least("_copies", F.col("_first") + (COPIES_PER_BLOCK - 1))
    )
    row_id = F.xxhash64(F.to_json(F.struct(*map(quoted, sorted(hash_cols)))), "_copy")
    return blocks_df.withColumn("_copy", F.explode(duplicate_indices)).select(
        row_id.alias("row_id"), *columns
    )


def _random_sample_condition(
    df: DataFrame, key: str, seed: int, size: Callable[[int], int]
) -> Column:
    key_hash = F.xxhash64(F.lit(seed), F.col(key).cast("bigint"))
    hashes_df = df.select(F.lit(0).alias("series"), key_hash.alias("value"))
    stats_by_series = compute_order_statistics(hashes_df, lambda n: [size(n)])
    return key_hash <= stats_by_series[0].values[0] if stats_by_series else F.lit(False)
