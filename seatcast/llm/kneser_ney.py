"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), stored as a table.

A word's probability is its lower-order probability, multiplied by the context's back-off weight if
the context was seen, and by a gain if the full n-gram was seen. These factors are additive in log
space, so the table needs only one weight per n-gram: its log gain plus its log back-off weight as
a context. A text is scored by joining its n-grams to the table and summing in any order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm.model_store import load_model, save_model
from seatcast.llm.ngram_join import (
    MAX_HOT_NGRAMS,
    key_texts,
    sum_ngram_weights,
    join_results,
)
from seatcast.llm.ngrams import Ngrams
from seatcast.llm.shards import checkpoint_and_release, settled_meanwhile
from seatcast.llm.words import split_batches, text_or_empty
from seatcast.operators.frames import require_columns, union_all

ORDER = 3
TERM_COLUMNS = ("ngram", "weight", "occurrences")
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model with one ``weights`` row per n-gram. ``log_unknown`` is added per token."""

    weights: DataFrame
    order: int
    log_unknown: float

    @classmethod
    def fit(cls, documents: DataFrame, order: int = ORDER) -> KneserNeyModel:
        """Fit the model on the case-sensitive words and end token of each ``text``.

        Null text is treated as empty. All unknown words share one vocabulary entry. With no
        training text that is the only entry, so all perplexities are 1.
        """
        if order < 1:
            raise ValueError("The order must be at least 1")
        require_columns(documents, ["text"], "documents")
        with settled_meanwhile(documents.sparkSession) as checkpoint:
            terms, unknown_prob = _estimate_weights(
                _adjusted_counts(documents, order, checkpoint), checkpoint
            )
            weights = terms.groupBy("ngram").agg(
                F.sum("weight").alias("weight"), F.max("occurrences").alias("count")
            )
            return cls(checkpoint_and_release(weights), order, math.log10(unknown_prob))

    def save(self, folder: str) -> None:
        params = dict(vars(self))
        save_model(folder, KneserNeyModel, [params.pop("weights")], **params)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNeyModel:
        (weights,), params = load_model(spark, folder, KneserNeyModel)
        return cls(weights, **params)

    def score(self, documents: DataFrame, max_hot: int = MAX_HOT_NGRAMS) -> DataFrame:
        """Add or replace the ``n_tokens`` (including the end token) and ``perplexity`` columns."""
        texts = key_texts(documents)
        sums = sum_ngram_weights(
            texts, self.weights, order=self.order, lower=False, max_hot=max_hot
        )
        cross_entropy = -self.log_unknown - F.col("weight") / F.col("n_tokens")
        perplexity = F.pow(10.0, cross_entropy).alias("perplexity")
        return join_results(documents, sums.select("text_key", "n_tokens", perplexity))


def _estimate_weights(
    count_tables: list[DataFrame], checkpoint: Callable
) -> tuple[DataFrame, float]:
    """Return the log gains and back-off weights by ``ngram``, and the unknown-word probability."""
    unigrams, *higher_orders = count_tables
    discount = _discount(unigrams)
    total, total_discount, vocab_size = unigrams.agg(
        F.sum("count"), F.sum(discount), F.count("*")
    ).first()
    unknown_prob = total_discount / total / (vocab_size + 1) if vocab_size else 1.0
    probs = _interpolate(unigrams, discount, F.lit(total), F.lit(unknown_prob))
    terms = [probs.select(*TERM_COLUMNS)]
    for counts in higher_orders:
        discount = _discount(counts)
        contexts = counts.groupBy("context").agg(
            F.sum("count").alias("total"),
            (F.sum(discount) / F.sum("count")).alias("backoff"),
            F.sum("occurrences").alias("uses"),
        )
        # With neither join side pre-partitioned, Spark can split a common word's skewed partition.
        contexts = checkpoint(contexts)
        lower_order = probs.select("ngram", "probability").toDF("suffix", "shorter")
        joined = counts.join(contexts, "context").join(lower_order, "suffix")
        backoff_prob = F.col("backoff") * F.col("shorter")
        probs = checkpoint(_interpolate(joined, discount, F.col("total"), backoff_prob))
        backoffs = contexts.select("context", F.log10("backoff"), "uses")
        terms += [probs.select(*TERM_COLUMNS), backoffs.toDF(*TERM_COLUMNS)]
    return union_all(terms), unknown_prob


def _adjusted_counts(
    documents: DataFrame, order: int, checkpoint: Callable
) -> list[DataFrame]:
    """Return a count table per order, unigrams first. Lower orders use continuation counts."""
    keys = [
        f"{part}_{n}" for n in range(1, order + 1) for part in ("context", "ngram")
    ][1:]
    ngrams = documents.select(text_or_empty().alias("text")).mapInArrow(
        partial(_extract_token_ngrams, order=order, names=keys),
        ", ".join(f"{key} long" for key in keys),
    )
    ngrams = ngrams.withColumn("occurrences", F.lit(1))
    count_tables = []
    for n in range(order, 0, -1):
        aggregations = F.count("*").alias("count"), F.sum("occurrences").alias(
            "occurrences"
        )
        ngrams = checkpoint(ngrams.groupBy(*keys[: 2 * n - 1]).agg(*aggregations))
        renames = {
            f"ngram_{n}": "ngram",
            f"context_{n}": "context",
            f"ngram_{n - 1}": "suffix",
        }
        count_tables.insert(0, ngrams.withColumnsRenamed(renames))
    return count_tables


def _extract_token_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each token's key, plus the context and key of every longer n-gram ending at it."""
    for batch in split_batches(batches):
        ngrams = Ngrams(batch["text"], order, lower=False)
        columns = [ngrams.keys[0]]
        for length in range(2, order + 1):
            columns += [ngrams.contexts(length), ngrams.keys[length - 1]]
        yield pa.record_batch([column[ngrams.is_token] for column in columns], names)


def _discount(counts: DataFrame) -> Column:
    """Return each row's discount, estimated from the number of n-grams with counts 1 to 4."""
    count_freqs = counts.agg(
        *(F.count_if(F.col("count") == count) for count in (1, 2, 3, 4))
    ).first()
    discounts = FALLBACK_DISCOUNTS
    if all(count_freqs):
        scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
        estimates = [
            k - (k + 1) * scale * count_freqs[k] / count_freqs[k - 1] for k in (1, 2, 3)
        ]
        discounts = estimates if min(estimates) > 0 else discounts
    return F.lit(list(discounts))[F.least("count", F.lit(3)).cast("int") - 1]


def _interpolate(
    counts: DataFrame, discount: Column, total: Column, backoff_prob: Column
) -> DataFrame:
    probability = (F.col("count") - discount) / total + backoff_prob
    log_gain = F.log10(probability / backoff_prob).alias("weight")
    return counts.select(
        "ngram", "occurrences", probability.alias("probability"), log_gain
    )
