"""Join each document's n-grams with an arbitrarily large weight table and sum the weights.

The table's frequent n-grams are the hot keys of the join. A bounded number of them are broadcast
and joined map-side, while the rest are shuffled and joined by shard. A Bloom filter, if small
enough, drops n-grams missing from the table before the shuffle. Neither optimization changes the
sums. An n-gram can be rare in the table yet common in the texts, so for a large corpus the join is
salted by input partition to limit skew, with the weight shards replicated once per salt.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from seatcast.llm.bloom import BITS_PER_KEY, BloomFilter, build_slice, collect_slices
from seatcast.llm.ngrams import Ngrams
from seatcast.llm.shards import (
    group_by_shard,
    pack_by_shard,
    checkpoint_and_release,
    shard_count,
    unpack_fields,
    unique_column_name,
)
from seatcast.llm.words import split_batches, total_text_bytes, text_or_empty
from seatcast.operators.frames import require_columns

MAX_HOT_NGRAMS = 1_000_000
MAX_SCREEN_BYTES = 32 << 20
WEIGHTS_PER_SHARD = 2_000_000
# This ratio keeps the replicated weight table at one sixteenth of the total text size.
TEXT_BYTES_PER_COPIED_WEIGHT = 256
SUMS = ("weight", "matches", "n_tokens", "copies")
REQUESTS = """shard int, text_key array<long>, ngram array<long>,
    weight array<double>, matches array<long>, n_tokens array<long>, copies array<long>"""
SUBTOTALS = "text_key long, weight double, matches long, n_tokens long, copies long"


def key_texts(documents: DataFrame) -> DataFrame:
    """Return each row's ``text`` with a ``text_key`` that handles null and duplicate IDs."""
    require_columns(documents, ["doc_id", "text"], "documents")
    return documents.select(
        _text_key().alias("text_key"), text_or_empty().alias("text")
    )


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Join ``results`` (one row per ``text_key``) to documents, replacing same-named columns."""
    join_key = unique_column_name(documents, "text_key")
    keyed_df = documents.drop(*results.drop("text_key").columns).withColumn(
        join_key, _text_key()
    )
    return keyed_df.join(
        results.withColumnRenamed("text_key", join_key), join_key
    ).drop(join_key)


def sum_ngram_weights(
    texts: DataFrame,
    weights: DataFrame,
    *,
    order: int,
    lower: bool,
    max_hot: int = MAX_HOT_NGRAMS,
) -> DataFrame:
    """Compute ``n_tokens``, ``matches`` and total ``weight`` for each key from ``key_texts``.

    ``weights`` has one row per ``ngram``, with its ``weight`` and its frequency in ``count``.
    It is scanned several times.
    """
    spark = texts.sparkSession
    text_bytes = total_text_bytes(texts)
    hot_threshold, n_rare = _find_hot_threshold(weights, max_hot)
    n_salts = max(
        1, text_bytes // (TEXT_BYTES_PER_COPIED_WEIGHT * max(n_rare, WEIGHTS_PER_SHARD))
    )
    shards = math.ceil(
        max(shard_count(spark, text_bytes) / n_salts, n_rare / WEIGHTS_PER_SHARD)
    )
    hot_table = (
        weights.where(F.col("count") >= hot_threshold)
        .select("ngram", "weight")
        .toArrow()
    )
    rare_df = weights.where(F.col("count") < hot_threshold).select("ngram", "weight")
    rare_df = rare_df.mapInArrow(
        partial(_pack_weights, shards=shards),
        "shard int, ngram array<long>, weight array<double>",
    )
    bloom_data = None
    if n_rare * BITS_PER_KEY // 8 + 16 * shards <= MAX_SCREEN_BYTES:
        grouped = group_by_shard(rare_df.drop("weight"), shards)
        bloom_data = collect_slices(
            grouped.applyInArrow(_build_bloom_slice, "shard int, bits binary"), shards
        )
    shortcuts = spark.sparkContext.broadcast(
        (*(column.to_numpy() for column in hot_table), bloom_data)
    )
    build_requests = partial(
        _build_lookup_requests,
        order=order,
        lower=lower,
        shortcuts=shortcuts,
        shards=shards,
    )

    def group_by_salted_shard(rows: DataFrame, salt: Column) -> GroupedData:
        shard = F.col("salt") * shards + F.col("shard")
        return group_by_shard(
            rows.withColumn("salt", salt).withColumn("shard", shard), n_salts * shards
        )

    subtotals = (
        group_by_salted_shard(
            texts.mapInArrow(build_requests, REQUESTS), F.spark_partition_id() % n_salts
        )
        .cogroup(
            group_by_salted_shard(
                rare_df, F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
            )
        )
        .applyInArrow(_lookup_weights, SUBTOTALS)
    )
    # Duplicate rows share a key and each contribute to its sums, so divide by the number of copies.
    sums = subtotals.groupBy("text_key").agg(
        (F.sum("weight") / F.sum("copies")).alias("weight"),
        F.expr("sum(matches) div sum(copies)").alias("matches"),
        F.max("n_tokens").alias("n_tokens"),
    )
    totals = checkpoint_and_release(sums)
    shortcuts.destroy()
    return totals


def _text_key() -> Column:
    return F.xxhash64("doc_id", text_or_empty())


def _find_hot_threshold(weights: DataFrame, max_hot: int) -> tuple[int, int]:
    """Return the count threshold for hot n-grams and the number of n-grams below it.

    The threshold is the smallest power of two, 2 or more, that at most ``max_hot`` counts reach.
    """
    bucket = F.length(F.bin("count")) - 1
    histogram = dict(weights.groupBy(bucket).count().collect())
    min_hot_bucket = next(
        candidate
        for candidate in range(1, 63)
        if sum(size for bucket, size in histogram.items() if bucket >= candidate)
        <= max_hot
    )
    return 2**min_hot_bucket, sum(
        size for bucket, size in histogram.items() if bucket < min_hot_bucket
    )


def _pack_weights(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ngrams = batch["ngram"].to_numpy()
        yield pack_by_shard(
            ngrams % shards, ngram=ngrams, weight=batch["weight"].to_numpy()
        )


def _build_bloom_slice(rows: pa.Table) -> pa.Table:
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "bits": [build_slice(unpack_fields(rows, "ngram"))],
        }
    )


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch],
    order: int,
    lower: bool,
    shortcuts: Broadcast,
    shards: int,
) -> Iterator[pa.RecordBatch]:
    """Yield two kinds of packed rows: rare n-gram lookups and per-text sums over hot n-grams."""
    hot_ngrams, hot_weights, bloom_data = shortcuts.value
    hot_index = pd.Index(hot_ngrams)
    for batch in split_batches(batches):
        ngrams = Ngrams(batch["text"], order, lower)
        text_keys = batch["text_key"].to_numpy()
        keys = np.column_stack(ngrams.keys).ravel()
        text_indices = np.repeat(ngrams.owners, order)
        positions = hot_index.get_indexer(keys)
        matched = np.flatnonzero(positions >= 0)
        unmatched = np.flatnonzero(positions < 0)
        if bloom_data:
            unmatched = unmatched[BloomFilter(*bloom_data).contains(keys[unmatched])]
        lookups = pack_by_shard(
            keys[unmatched] % shards,
            text_key=text_keys[text_indices[unmatched]],
            ngram=keys[unmatched],
        )
        hot_sums = pack_by_shard(
            text_keys % shards,
            text_key=text_keys,
            **_sum_by_text(
                text_indices[matched], hot_weights[positions[matched]], len(batch)
            ),
            n_tokens=ngrams.n_tokens,
            copies=np.ones(len(batch), np.int64),
        )
        combined = pa.concat_tables(
            map(pa.table, (lookups, hot_sums)), promote_options="default"
        )
        yield from combined.to_batches()


def _lookup_weights(requests: pa.Table, weights: pa.Table) -> pa.Table:
    text_keys, requested_ngrams = unpack_fields(
        requests.filter(requests["ngram"].is_valid()), "text_key", "ngram"
    )
    ngrams, values = unpack_fields(weights, "ngram", "weight")
    positions = pd.Index(ngrams).get_indexer(requested_ngrams)
    text_indices, unique_keys = pd.factorize(text_keys[positions >= 0])
    rare_sums = {
        "text_key": unique_keys,
        **_sum_by_text(
            text_indices, values[positions[positions >= 0]], len(unique_keys)
        ),
    }
    hot_sums = unpack_fields(
        requests.filter(requests["ngram"].is_null()), "text_key", *SUMS
    )
    tables = [pa.table(hot_sums, ["text_key", *SUMS]), pa.table(rare_sums)]
    return pa.concat_tables(tables, promote_options="default")


def _sum_by_text(
    text_indices: np.ndarray, weights: np.ndarray, n_texts: int
) -> dict[str, np.ndarray]:
    return {
        "weight": np.bincount(text_indices, weights, n_texts).astype(float),
        "matches": np.bincount(text_indices, minlength=n_texts),
    }
