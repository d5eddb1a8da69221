"""Classify documents by their perplexity under a language model trained on trusted text."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatcast.llm.kneser_ney import ORDER, KneserNeyModel
from seatcast.llm.shards import checkpoint_and_release
from seatcast.llm.words import text_or_empty
from seatcast.operators.frames import require_columns
from seatcast.operators.joins import broadcast_if_small
from seatcast.operators.ranking import so_far

MAX_TRUSTED_DOCUMENTS = 3_000
MAX_TRAINING_SHARE = 0.7
DEFAULT_KEEP_QUANTILE = 0.9
# Quantiles are computed over log-perplexity bins, each 0.23% wide.
BINS_PER_DECADE = 1_000


def classify_by_perplexity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    keep_quantile: float | None = None,
    max_trusted_documents: int = MAX_TRUSTED_DOCUMENTS,
    order: int = ORDER,
) -> DataFrame:
    """Flag documents at or below a per-language perplexity quantile as ``kept``.

    The model is trained on the distinct texts of documents with a ``quality`` label of 1. These are
    sampled by id hash, up to ``max_trusted_documents`` or 70% of them, whichever is fewer.
    Quantiles are computed over all documents. If ``keep_quantile`` is None, each language uses the
    quantile that best fits its held-out labels, breaking ties by proximity to 0.9.

    Returns one row per input row: ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, the
    language's ``keep_quantile`` and ``threshold``, and the ``kept`` and ``trained_on`` flags. Null
    text is treated as empty, a null language is its own group, and tied documents are kept or
    rejected together. An id with multiple labels uses the lowest. Other columns are ignored.
    """
    require_columns(documents, ["doc_id", "text", "lang"], "documents")
    require_columns(labels, ["doc_id", "quality"], "labels")
    texts = documents.select("doc_id", "lang", text_or_empty().alias("text"))
    labels_by_doc = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    doc_labels = checkpoint_and_release(
        labels_by_doc.agg((F.min("quality") == 1).alias("good"))
    )

    trusted_ids = doc_labels.filter("good").select("doc_id")
    n_trusted = trusted_ids.count()
    n_training = min(max_trusted_documents, math.ceil(MAX_TRAINING_SHARE * n_trusted))
    sampled_ids = trusted_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_training)
    training_ids = broadcast_if_small(
        checkpoint_and_release(sampled_ids.withColumn("trained_on", F.lit(True)))
    )
    model = KneserNeyModel.fit(
        texts.join(training_ids, "doc_id").select("text").distinct(), order
    )

    scores = model.score(texts).drop("text").join(training_ids, "doc_id", "left")
    bin_number = F.ceil(F.log10("perplexity") * BINS_PER_DECADE)
    scores = checkpoint_and_release(
        scores.fillna({"trained_on": False}).withColumn("bin", bin_number)
    )
    # Upweight held-out positives to compensate for those used in training.
    positive_weight = n_trusted / max(n_trusted - n_training, 1)
    cutoffs = checkpoint_and_release(
        _compute_cutoffs(
            scores.join(doc_labels, "doc_id", "left"), keep_quantile, positive_weight
        )
    )
    return scores.join(
        broadcast_if_small(cutoffs), F.col("lang").eqNullSafe(cutoffs.language)
    ).select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "cut.keep_quantile",
        F.pow(10.0, F.col("cut.bin") / BINS_PER_DECADE).alias("threshold"),
        (F.col("bin") <= F.col("cut.bin")).alias("kept"),
        "trained_on",
    )


def _compute_cutoffs(
    scores: DataFrame, keep_quantile: float | None, positive_weight: float
) -> DataFrame:
    """Return the highest bin to keep and its cumulative document fraction, per ``language``."""
    label_weight = (
        F.when(F.col("trained_on"), 0)
        .when(F.col("good"), positive_weight)
        .when(~F.col("good"), -1)
    )
    bins = scores.groupBy("lang", "bin").agg(
        F.count("*").alias("documents"),
        F.sum(F.coalesce(label_weight, F.lit(0))).alias("votes"),
    )
    running_window = so_far(["lang"], ["bin"])
    quantile = F.sum("documents").over(running_window) / F.sum("documents").over(
        Window.partitionBy("lang")
    )
    if keep_quantile is None:
        rank_key = F.struct(
            F.sum("votes").over(running_window),
            -F.abs(quantile - DEFAULT_KEEP_QUANTILE),
            quantile,
        )
    else:
        rank_key = F.struct(quantile >= keep_quantile, -quantile)
    cutoff = F.struct("bin", quantile.alias("keep_quantile"))
    candidates = bins.select(
        F.col("lang").alias("language"), cutoff.alias("cut"), rank_key.alias("merit")
    )
    return candidates.groupBy("language").agg(F.max_by("cut", "merit").alias("cut"))
