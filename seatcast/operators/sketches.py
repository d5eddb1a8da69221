"""Approximate quantiles per group, sketched at the scan's parallelism and merged in a tree."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.functions.columns import constant_array

MAX_FAN_IN = 64


def quantile_sketch(
    value: Column, probabilities: Sequence[float], accuracy: int
) -> Column:
    """Aggregate to one input value per probability, with relative rank error within ``1 / accuracy``."""
    return F.percentile_approx(value, constant_array(probabilities, "double"), accuracy)


def sketch_quantiles(
    df: DataFrame, key: str, probabilities: Sequence[float], accuracy: int
) -> DataFrame:
    """Return the non-null ``count`` and approximate ``quantiles`` of ``value`` for each ``key``.

    Each quantile is an input value with a relative rank error of at most ``1 / accuracy``. No task
    merges more than ``MAX_FAN_IN`` sketches per group. If there are more, each merge level emits
    evenly spaced quantiles, at a resolution that keeps the total error within the bound.
    """
    values = df.select(key, F.col("value").cast("double")).filter(
        F.col("value").isNotNull()
    )
    n_levels = math.ceil(math.log(max(2, values.rdd.getNumPartitions()), MAX_FAN_IN))
    if n_levels == 1:
        return _build_sketches(values, [key], probabilities, accuracy)

    steps = accuracy * n_levels
    midpoints = (np.arange(steps) + 0.5) / steps
    blocks_df = values.withColumn("block", F.floor(F.spark_partition_id() / MAX_FAN_IN))
    sketches_df = _build_sketches(blocks_df, [key, "block"], midpoints.tolist(), steps)
    for level in range(2, n_levels + 1):
        sketches_df = _merge_sketches(
            sketches_df, key, midpoints if level < n_levels else np.array(probabilities)
        )
    return sketches_df.drop("block")


def _build_sketches(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int,
) -> DataFrame:
    quantiles = quantile_sketch(F.col("value"), probabilities, accuracy)
    return values.groupBy(*keys).agg(
        F.count("*").alias("count"), quantiles.alias("quantiles")
    )


def _merge_sketches(
    sketches_df: DataFrame, key: str, probabilities: np.ndarray
) -> DataFrame:
    """Merge one level of sketches, weighting each evenly spaced quantile by its sketch's count."""

    def merge_group(group: pa.Table) -> pa.Table:
        values = pc.list_flatten(group["quantiles"]).to_numpy()
        counts = group["count"].to_numpy()
        order = values.argsort()
        ranks = counts.repeat(len(values) // len(counts))[order].cumsum(dtype=float)
        quantiles = values[order[ranks.searchsorted(probabilities * ranks[-1])]]
        key_columns = {name: group[name][:1] for name in (key, "block")}
        return pa.table(
            {**key_columns, "count": [counts.sum()], "quantiles": [quantiles]}
        )

    regrouped_df = sketches_df.withColumn("block", F.floor(F.col("block") / MAX_FAN_IN))
    schema = ", ".join(f"{name} {dtype}" for name, dtype in sketches_df.dtypes)
    return regrouped_df.groupBy(key, "block").applyInArrow(merge_group, schema)
