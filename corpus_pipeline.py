"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output and the input directory. All stages
except the last preserve the input columns and keep ``n_chars`` in sync with the text. The stages
use a small Arrow batch size unless the session already configures one.

    python corpus_pipeline.py --input data --output out/corpus [--resume]
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm.jaccard_join import drop_near_duplicates
from seatcast.llm.mixing import cyclic_weights, mix
from seatcast.llm.quality_rules import apply_quality_rules
from seatcast.llm.queries import SOURCE_WEIGHTS, tokenize_with_digests
from seatcast.llm.shards import prefer_small_batches
from seatcast.llm.substring_dedup import remove_repeated_passages
from seatcast.llm.words import text_or_empty, word_count
from seatcast.operators.frames import fingerprint, union_all
from seatcast.session import get_session
from seatcast.sources.storage import (
    find_manifest,
    new_scratch_dir,
    write_manifest,
    write_table,
)


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and documents that fail the quality rules, including null texts."""
    prefer_small_batches(spark)
    valid_docs = apply_quality_rules(_nest_original_rows(docs)).filter("kept")
    return _restore_original_rows(valid_docs.withColumn("text", F.col("clean_text")))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, dropping documents that lose every word."""
    prefer_small_batches(spark)
    deduplicated = remove_repeated_passages(_nest_original_rows(docs))
    return _restore_original_rows(
        deduplicated.filter("n_removed = 0 or n_removed < n_words")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Repeated rows keep their id."""
    return mix(docs, cyclic_weights(SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, plus digests of the ids and of the decoded text."""
    prefer_small_batches(spark)
    return tokenize_with_digests(docs)


STAGES = [
    ("quality_rules", clean),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to Parquet and reading it back.

    With ``resume``, the run continues from the first stage that is incomplete in ``output_dir``.
    Stages built from different input documents are recomputed, even if the input path is the same.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    # A later run cannot resume from a scratch directory, so it needs no input fingerprint.
    manifest = {"documents": fingerprint(docs)} if output_dir else {}
    output_dir = output_dir or new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        resume = resume and find_manifest(spark, stage_dir) == manifest
        if resume:
            docs = spark.read.parquet(stage_dir)
        else:
            docs = write_table(stage(spark, docs, sf_dir), stage_dir)
            write_manifest(spark, stage_dir, manifest)
    return docs


def summarize_stage_sizes(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Summarize the size of each ``source`` in the input and after each stage of a completed run.

    Reports ``n_rows``, including duplicates, and ``size``, whose ``unit`` is words or tokens.
    """
    paths = {"input": f"{sf_dir}/documents.parquet"}
    paths |= {name: f"{output_dir}/{name}" for name, _ in STAGES}

    def summarize_stage(step: int, name: str) -> DataFrame:
        docs = spark.read.parquet(paths[name])
        unit = "words" if "text" in docs.columns else "tokens"
        size = word_count(text_or_empty()) if unit == "words" else F.col("n_tokens")
        totals = docs.groupBy("source").agg(
            F.count("*").alias("n_rows"), F.sum(size).alias("size")
        )
        return totals.select(
            F.lit(step).alias("step"),
            F.lit(name).alias("stage"),
            "*",
            F.lit(unit).alias("unit"),
        )

    return union_all(summarize_stage(step, name) for step, name in enumerate(paths))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the ``yields`` summary alongside the stage outputs."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized mix."
    )
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="gets a folder per stage, and yields"
    )
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages that are finished"
    )
    args = parser.parse_args(argv)
    spark = get_session()
    run(spark, args.input, args.output, resume=args.resume)
    write_table(
        summarize_stage_sizes(spark, args.input, args.output), f"{args.output}/yields"
    )


def _nest_original_rows(docs: DataFrame) -> DataFrame:
    """Copy each row into a struct so that columns added by an operator cannot overwrite it."""
    row = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", row.alias("row"))


def _restore_original_rows(nested_docs: DataFrame) -> DataFrame:
    """Unnest the original rows with their updated text, recomputing ``n_chars`` if present."""
    docs = nested_docs.select(
        F.inline(F.array(F.col("row").withField("text", F.col("text"))))
    )
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
