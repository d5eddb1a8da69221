"""Broadcast and salted joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from seatcast.operators.frames import create_local_dataframe

MAX_BROADCAST_ROWS = 100_000
ROWS_PER_SALT = 100_000
SAMPLED_ROWS_PER_SALT = 50
MAX_SALTED_KEYS = 10_000


def broadcast_if_small(lookup: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``lookup`` has at most ``limit`` rows. Larger tables are shuffled."""
    is_small = len(lookup.select(F.lit(1)).take(limit + 1)) <= limit
    return F.broadcast(lookup) if is_small else lookup


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    counts_from: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
    may_broadcast: bool = True,
) -> DataFrame:
    """Perform a many-to-one inner or left join, salting hot keys to spread them across tasks.

    The join keys are sampled eagerly to find those with more than about ``rows_per_salt`` rows. If
    there are none, this is a plain join. Otherwise their rows are salted by input partition ID,
    which also separates duplicate rows and is stable across task retries, and only the matching
    rows of ``lookup_df`` are replicated. The choice of salted keys affects only load balancing,
    never the result.

    ``counts_from`` is a cheaper DataFrame with the same keys to sample instead of ``df``.
    Disable ``may_broadcast`` if either side has array columns. Spark estimates each array as one
    element, and could broadcast a table many times larger than its threshold.
    """

    def join_lookup(
        left_df: DataFrame, right_df: DataFrame, on: list[str]
    ) -> DataFrame:
        return left_df.join(
            right_df if may_broadcast else right_df.hint("merge"), on, how
        )

    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is inner or left, not {how}")
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    hot_keys = _find_skewed_keys(
        df if counts_from is None else counts_from, key_hash, rows_per_salt
    )
    if not hot_keys:
        return join_lookup(df, lookup_df, list(keys))
    hot_keys_df = F.broadcast(
        create_local_dataframe(df.sparkSession, hot_keys, "_key bigint, _salts bigint")
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.withColumn("_key", key_hash).join(
            hot_keys_df, "_key", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = add_salt(df, F.spark_partition_id() % n_salts)
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return join_lookup(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")


def _find_skewed_keys(df: DataFrame, key: Column, rows_per_salt: int) -> list[Row]:
    """Return the most skewed keys in a sample, each with the number of salts it needs."""
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / rows_per_salt)
    n_salts = F.ceil(F.count("*") / (fraction * rows_per_salt)).alias("salts")
    salt_counts_df = df.sample(fraction, seed=0).groupBy(key).agg(n_salts)
    return (
        salt_counts_df.filter(F.col("salts") > 1)
        .orderBy(F.desc("salts"))
        .take(MAX_SALTED_KEYS)
    )
