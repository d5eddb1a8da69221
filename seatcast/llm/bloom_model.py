"""An n-gram language model backed by a log-frequency Bloom filter (Talbot and Osborne, 2007).

An n-gram seen c times is stored under 1 + floor(log2 c) variants, and its count is recovered by
probing variants until one is absent. This takes under two bytes per n-gram. No n-grams are pruned:
the filter grows with the corpus, and each slice is built on the shard that counts its n-grams.
A filter within the broadcast threshold is broadcast. A larger one stays partitioned and the probes
are shuffled to its slices. Both strategies give the same results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm.bloom import BloomFilter, build_slice, collect_slices
from seatcast.llm.model_store import load_model, save_model
from seatcast.llm.ngram_join import key_texts, sum_ngram_weights, join_results
from seatcast.llm.ngrams import START, Ngrams
from seatcast.llm.shards import (
    TEXT_BYTES_PER_SHARD,
    group_by_shard,
    iter_shard_chunks,
    pack_by_shard,
    checkpoint_and_release,
    shard_count,
    unpack_fields,
)
from seatcast.llm.words import split_batches, total_text_bytes, text_udf, text_or_empty
from seatcast.operators.frames import require_columns

ORDER = 2
MIN_SLICES = 16
MAX_BROADCAST_BYTES = 128 << 20
COUNTS_SCHEMA = "shard int, ngram array<long>, count array<long>, is_word boolean"
SLICES_SCHEMA = "shard int, bits binary, words array<struct<ngram: long, count: long>>, rounded double"
PROBES_SCHEMA = "shard int, ngram array<long>, block array<long>"
LEVELS_SCHEMA = "shard int, ngram array<long>, level array<tinyint>"
SCORES_SCHEMA = "text_key long, score double"


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation that gives more weight to more frequent contexts.

    A context seen ``half_trust_count`` times gets half of ``max_trust``. The remaining weight
    goes to the next shorter context, and finally to add-one smoothed unigram probabilities.
    """

    max_trust: float = 0.5
    half_trust_count: float = 100.0


DEFAULT_SMOOTHING = Smoothing()


@dataclass(frozen=True)
class BloomLanguageModel:
    """N-gram model over words (A-Z lowercased) and an end token. Null text is treated as empty.

    Scoring adds columns to every row, overwriting same-named ones. Ids may be null or duplicated.
    """

    slices: DataFrame
    n_slices: int
    order: int
    tokens: int
    vocabulary: int
    rounded_tokens: float
    filter_bytes: int

    @classmethod
    def fit(cls, documents: DataFrame, order: int = ORDER) -> BloomLanguageModel:
        """Count the n-grams of every row's ``text``. For empty input, all probabilities are 1."""
        if order < 1:
            raise ValueError("The order must be at least 1")
        require_columns(documents, ["text"], "documents")
        texts = documents.select(text_or_empty().alias("text"))
        shards = max(
            MIN_SLICES, math.ceil(total_text_bytes(texts) / TEXT_BYTES_PER_SHARD)
        )
        counts = texts.mapInArrow(
            partial(_count_ngrams, order=order, shards=shards), COUNTS_SCHEMA
        )
        slices = checkpoint_and_release(
            group_by_shard(counts, shards).applyInArrow(_build_slice, SLICES_SCHEMA)
        )
        totals = slices.agg(
            F.sum(
                F.aggregate(
                    "words.count", F.lit(0).cast("long"), lambda total, n: total + n
                )
            ),
            F.sum(F.size("words")),
            F.sum("rounded"),
            F.sum(F.octet_length("bits")),
        )
        return cls(slices, shards, order, *(total or 0 for total in totals.first()))

    def save(self, path: str) -> None:
        params = dict(vars(self))
        save_model(path, BloomLanguageModel, [params.pop("slices")], **params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BloomLanguageModel:
        (slices,), params = load_model(spark, path, BloomLanguageModel)
        return cls(slices, **params)

    def score(
        self,
        documents: DataFrame,
        *,
        baseline: bool = False,
        smoothing: Smoothing = DEFAULT_SMOOTHING,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Add ``score``, the log10 probability of the whole text.

        With ``baseline``, also add columns based on exact unigram counts: ``base_score`` (with
        add-one smoothing), ``n_tokens`` and ``n_known`` (how many tokens were seen in training).
        """
        outcomes = self.rounded_tokens + self.vocabulary + 1
        scorer = partial(
            _score_texts, order=self.order, outcomes=outcomes, smoothing=smoothing
        )
        texts = key_texts(documents)
        if self.filter_bytes <= max_broadcast_bytes:
            scores = self._score_in_place(texts, scorer)
        else:
            scores = self._score_in_blocks(texts, scorer)
        if baseline:
            scores = scores.join(self._baseline(texts), "text_key")
        return join_results(documents, scores)

    def _baseline(self, texts: DataFrame) -> DataFrame:
        unigrams = self.slices.select(F.inline("words"))
        weights = unigrams.withColumn("weight", F.log10(F.col("count") + 1))
        log_denominator = math.log10(self.tokens + self.vocabulary + 1)
        return sum_ngram_weights(texts, weights, order=1, lower=True).select(
            "text_key",
            "n_tokens",
            F.col("matches").alias("n_known"),
            (F.col("weight") - F.col("n_tokens") * log_denominator).alias("base_score"),
        )

    def _score_in_place(self, texts: DataFrame, scorer: Callable) -> DataFrame:
        """Score with a broadcast of the whole filter, destroyed once scores are checkpointed."""
        broadcast_filter = texts.sparkSession.sparkContext.broadcast(
            collect_slices(self.slices, self.n_slices)
        )

        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(
                scorer(
                    batch, partial(_lookup_levels, BloomFilter(*broadcast_filter.value))
                )
            )

        scored = texts.select(
            "text_key", text_udf(score_batch, "double")("text").alias("score")
        )
        scores = checkpoint_and_release(scored.dropDuplicates(["text_key"]))
        broadcast_filter.destroy()
        return scores

    def _score_in_blocks(self, texts: DataFrame, scorer: Callable) -> DataFrame:
        """Score blocks of texts, shuffling their distinct n-grams to the slices for level lookup."""
        order, n_slices = self.order, self.n_slices
        n_blocks = shard_count(texts.sparkSession, order * total_text_bytes(texts))
        texts = checkpoint_and_release(
            texts.distinct().withColumn(
                "shard", F.pmod("text_key", n_blocks).cast("int")
            )
        )

        def build_probes(block: pa.Table) -> pa.Table:
            ngrams = Ngrams(block["text"].combine_chunks(), order, lower=True)
            keys = pd.unique(np.concatenate(ngrams.keys))
            block_ids = np.full(len(keys), block["shard"][0].as_py())
            return pa.table(pack_by_shard(keys % n_slices, ngram=keys, block=block_ids))

        def score_block(block: pa.Table, probe_results: pa.Table) -> pa.Table:
            keys, levels = unpack_fields(probe_results, "ngram", "level")
            get_indices = pd.Index(keys).get_indexer
            scores = scorer(
                block["text"].combine_chunks(),
                lambda lookup_keys: levels[get_indices(lookup_keys)],
            )
            return pa.table({"text_key": block["text_key"], "score": scores})

        probes = group_by_shard(texts, n_blocks).applyInArrow(
            build_probes, PROBES_SCHEMA
        )
        probes_and_slices = probes.unionByName(
            self.slices.select("shard", "bits"), allowMissingColumns=True
        )
        probe_results = group_by_shard(
            probes_and_slices, n_slices, F.isnull("bits")
        ).applyInArrow(_probe_slice, LEVELS_SCHEMA)
        cogrouped = group_by_shard(texts, n_blocks).cogroup(
            group_by_shard(probe_results, n_blocks)
        )
        return checkpoint_and_release(
            cogrouped.applyInArrow(score_block, SCORES_SCHEMA)
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for length, keys in enumerate(Ngrams(batch["text"], order, lower=True).keys, 1):
            codes, unique_keys = pd.factorize(keys)
            counts = np.bincount(codes)
            # Most counts are 1, and grouping them together improves compression.
            singletons_first = np.argsort(counts > 1, kind="stable")
            unique_keys = unique_keys[singletons_first]
            counts = counts[singletons_first]
            rows = pack_by_shard(unique_keys % shards, ngram=unique_keys, count=counts)
            yield rows.append_column("is_word", pa.repeat(length == 1, rows.num_rows))


def _build_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(totals: np.ndarray, packed: pa.Table) -> np.ndarray:
        keys, counts = np.hstack([totals, unpack_fields(packed, "ngram", "count")])
        codes, unique_keys = pd.factorize(keys)
        return np.stack([unique_keys, np.bincount(codes, counts).astype(np.int64)])

    ngrams = unigrams = np.empty((2, 0), np.int64)
    for rows in iter_shard_chunks(batches):
        ngrams, unigrams = merge_counts(ngrams, rows), merge_counts(
            unigrams, rows.filter(rows["is_word"])
        )
    levels = _quantize_counts(ngrams[1])
    keys, counts = unigrams.compress(unigrams[0] != START, axis=1)
    unigram_entries = pa.StructArray.from_arrays([keys, counts], ["ngram", "count"])
    yield pa.record_batch(
        {
            "shard": rows["shard"][:1].combine_chunks(),
            "bits": [build_slice([ngrams[0][levels > n] for n in range(levels.max())])],
            "words": pa.ListArray.from_arrays(
                [0, len(unigram_entries)], unigram_entries
            ),
            "rounded": [_dequantize_counts(_quantize_counts(counts)).sum()],
        }
    )


def _probe_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Load the slice from the first row and probe it with the other rows' keys, batch by batch."""
    bloom_filter = None
    for batch in batches:
        bloom_filter = bloom_filter or BloomFilter.of_slice(
            batch["bits"][0].as_py() or build_slice([])
        )
        keys, block_ids = unpack_fields(batch, "ngram", "block")
        yield pack_by_shard(
            block_ids, ngram=keys, level=_lookup_levels(bloom_filter, keys)
        )


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def _dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each quantization level's count range."""
    return np.append(0, 1.5 * 2.0 ** np.arange(64) - 0.5)[levels]


def _lookup_levels(stored: BloomFilter, keys: np.ndarray) -> np.ndarray:
    """Count each key's consecutive variants in the filter, stopping at the first miss."""
    levels = np.zeros(len(keys), np.int8)
    active_indices = np.arange(len(keys))
    for variant in range(64):
        active_indices = active_indices[stored.contains(keys[active_indices], variant)]
        if not active_indices.size:
            break
        levels[active_indices] += 1
    return levels


def _score_texts(
    texts: pa.Array,
    look_up: Callable[[np.ndarray], np.ndarray],
    order: int,
    outcomes: float,
    smoothing: Smoothing,
) -> np.ndarray:
    ngrams = Ngrams(texts, order, lower=True)
    levels, *higher_order_levels = (
        look_up(keys)[codes] for codes, keys in map(pd.factorize, ngrams.keys)
    )
    probability = (_dequantize_counts(levels) + 1) / outcomes
    for raw_levels in higher_order_levels:
        context_levels = np.roll(levels, 1)
        # An n-gram cannot outnumber its prefix or suffix, so capping removes many false positives.
        levels = np.minimum(raw_levels, np.minimum(context_levels, levels))
        context_counts = _dequantize_counts(context_levels)
        weight_per_count = smoothing.max_trust / (
            context_counts + smoothing.half_trust_count
        )
        probability += weight_per_count * (
            _dequantize_counts(levels) - context_counts * probability
        )
    return np.add.reduceat(np.log10(probability) * ngrams.is_token, ngrams.offsets[:-1])
