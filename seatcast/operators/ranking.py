"""Running totals and ranks over groups of any size.

A plain window processes a whole group in one task. These operators range-partition the rows into
buckets, apply the window per bucket, and accumulate only the bucket subtotals across the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seatcast.operators.joins import join_skewed
from seatcast.sources.storage import checkpoint

RANGE_BUCKET_COLUMN = "_slice"


def with_range_buckets(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` into balanced buckets and add their IDs. Ties share a bucket.

    The boundaries may differ between evaluations: use the result once, or checkpoint it.
    """
    return df.repartitionByRange(*order).withColumn(
        RANGE_BUCKET_COLUMN, F.spark_partition_id()
    )


def so_far(
    group_cols: Sequence[Column | str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a cumulative window from the start of each group through the current row."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``<measure>_running``, which includes the current row, and ``<measure>_total``.

    Rows must be unique on ``group_cols`` and ``order``, so aggregate ties first.
    """
    bucketed_df = checkpoint(with_range_buckets(df, [*group_cols, *order]))
    bucket_key = F.struct(RANGE_BUCKET_COLUMN, *group_cols).alias("_part")
    subtotals_df = bucketed_df.groupBy(RANGE_BUCKET_COLUMN, *group_cols).agg(
        *(F.sum(m).alias(m) for m in measures)
    )
    cross_bucket_window = so_far(group_cols, [RANGE_BUCKET_COLUMN])
    group_window = Window.partitionBy(*group_cols)
    offsets_df = subtotals_df.select(
        bucket_key,
        *(
            (F.sum(m).over(cross_bucket_window) - F.col(m)).alias(f"_{m}_before")
            for m in measures
        ),
        *(F.sum(m).over(group_window).alias(f"{m}_total") for m in measures),
    )
    bucket_window = so_far(["_part"], order)
    return (
        bucketed_df.select("*", bucket_key)
        .join(offsets_df, "_part")
        .select(
            *df.columns,
            *(
                (F.col(f"_{m}_before") + F.sum(m).over(bucket_window)).alias(
                    f"{m}_running"
                )
                for m in measures
            ),
            *(f"{m}_total" for m in measures),
        )
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the ascending rank of ``value`` per group, as in SQL ``RANK``; null for a null value."""
    values_df = checkpoint(df.withColumn("_value", value))
    counts_df = (
        values_df.filter(F.col("_value").isNotNull())
        .groupBy(*group_cols, "_value")
        .count()
    )
    ranks_df = with_running_totals(counts_df, group_cols, ["_value"], ["count"]).select(
        *group_cols, "_value", (F.col("count_running") - F.col("count") + 1).alias(name)
    )
    return join_skewed(values_df, ranks_df, [*group_cols, "_value"], "left").select(
        *df.columns, name
    )
