"""Top-ranked rows per group, including ties, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.operators.joins import join_skewed


def aggregate_top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    at_top: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
    combine_levels: bool = True,
) -> DataFrame:
    """Return one row per group: its maximum ``order`` and aggregates of the rows at that maximum.

    ``overall`` holds additive aggregates to sum over the whole group instead. Rows with a null
    ``order`` are ignored. Both steps use map-side partial aggregation, so hot keys add no cost.

    ``combine_levels`` can be disabled if ``order`` has low cardinality, such as days. The first
    step spreads those values across tasks, so with many tasks a second partial aggregation only
    uses memory.
    """
    overall = overall or {}
    partial_df = (
        df.filter(F.col(order).isNotNull())
        .groupBy(*keys, order)
        .agg(
            *(agg_expr.alias(name) for name, agg_expr in {**at_top, **overall}.items())
        )
    )
    if not combine_levels:
        partial_df = partial_df.repartition(*keys)
    return partial_df.groupBy(*keys).agg(
        F.max(order).alias(order),
        *(F.max_by(name, order).alias(name) for name in at_top),
        *(F.sum(name).alias(name) for name in overall),
    )


def filter_max_rows_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    count_as: str | None = None,
    counts_from: DataFrame | None = None,
) -> DataFrame:
    """Return the rows with the maximum ``order`` in each group, keeping ties and duplicates.

    Rows with a null key or ``order`` are dropped. ``count_as`` adds a column with the number of
    rows kept per group. ``counts_from`` is a cheaper DataFrame to sample for hot keys.
    """
    if count_as:
        max_df = aggregate_top_rows(df, keys, order, {count_as: F.count("*")})
    else:
        max_df = df.groupBy(*keys).agg(F.max(order).alias(order))
    joined_df = join_skewed(
        df, max_df.withColumnRenamed(order, "_top"), keys, counts_from=counts_from
    )
    return joined_df.filter(F.col(order) == F.col("_top")).drop("_top")
