"""Queries that run each operator on a full input table, replacing long outputs with digests."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm.bloom_model import BloomLanguageModel
from seatcast.llm.bpe import BytePairCodec
from seatcast.llm.jaccard_join import jaccard_classes
from seatcast.llm.mixing import cyclic_weights, plan_mix
from seatcast.llm.neighbours import VectorIndex
from seatcast.llm.page_labels import is_quality_page
from seatcast.llm.perplexity_filter import classify_by_perplexity
from seatcast.llm.quality_rules import apply_quality_rules
from seatcast.llm.substring_dedup import remove_repeated_passages
from seatcast.llm.url_templates import TemplateTree
from seatcast.llm.urls import ALLOW, BLOCK
from seatcast.llm.words import normalize_whitespace
from seatcast.operators.frames import with_pushdown_barrier

VOCABULARY_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
QUERY_ID_STEP = 50
N_NEIGHBOURS = 5
FOLDS, HELD_OUT_FOLD = 7, 2


def token_round_trip(
    spark: SparkSession, folder: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = _read_table(spark, folder, "documents").select("doc_id", "text")
    return tokenize_with_digests(documents, vocabulary_path).drop("token_ids")


def tokenize_with_digests(
    documents: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, a token count and SHA-256 digests for verification.

    ``vocabulary_path`` defaults to the word-level vocabulary file in ``$TOKENIZER_DIR``.
    """
    path = vocabulary_path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    codec = BytePairCodec.from_file(path)
    # Encoding costs far more than reading, so repartitioning to use every core is worth a shuffle.
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() < parallelism:
        documents = documents.repartition(parallelism)
    encoded = with_pushdown_barrier(
        documents, "token_ids", codec.round_trip(F.col("text"))
    )
    ids = F.col("token_ids.ids")
    decoded = F.col("token_ids.decoded")
    return encoded.drop("text").withColumns(
        {
            "token_ids": ids,
            "n_tokens": F.size(ids).cast("long"),
            "ids_sha256": F.sha2(F.array_join(ids.cast("array<string>"), " "), 256),
            "decoded_sha256": F.sha2(decoded, 256),
        }
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling 1, 2, 3."""
    plan = plan_mix(
        _read_table(spark, folder, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is a multiple of 50."""
    embeddings = _read_table(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return VectorIndex.build(embeddings).search(queries, N_NEIGHBOURS)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on six of seven folds and return each document's log probability and baseline score."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    documents = _read_table(spark, folder, "documents").select(
        "doc_id", "text", fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    )
    model = BloomLanguageModel.fit(documents.filter(~F.col("held_out")))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(documents, baseline=True).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def perplexity_filter_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether it is kept."""
    documents = _read_table(spark, folder, "documents")
    labels = _read_table(spark, folder, "labels")
    return classify_by_perplexity(documents, labels)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_classes(_read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using fixed rules, falling back to its template's purity."""
    pages = _read_table(spark, folder, "pages")
    return TemplateTree.fit(pages, is_quality_page(F.col("url"), F.col("html"))).judge(
        pages, URL_RULES
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, line removal counts and ``kept`` flag."""
    documents = _read_table(spark, folder, "documents").select("doc_id", "text")
    return apply_quality_rules(documents).drop("text", "clean_text")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and remaining text digest."""
    deduplicated = remove_repeated_passages(
        _read_table(spark, folder, "documents").select("doc_id", "text")
    )
    digest = F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
