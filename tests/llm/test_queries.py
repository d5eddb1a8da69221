"""Tests for the corpus queries against reference SQL on the sample tables."""

from __future__ import annotations

import zlib

import duckdb
import pytest

from seatcast.llm import queries, queries_sql
from tests.support import assert_same_rows

REFERENCE_SQL = {
    queries.repeated_passage_removal: queries_sql.REPEATED_PASSAGE_REMOVAL,
    queries.quality_rule_verdicts: queries_sql.QUALITY_MEASURES,
    queries.language_model_scores: queries_sql.UNIGRAM_SCORES,
    queries.nearest_neighbours: queries_sql.EXACT_NEIGHBOURS,
    queries.url_verdicts: queries_sql.URL_RULE_MATCHES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for table in ("documents", "embeddings", "pages"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'")
        expected = connection.sql(REFERENCE_SQL[query]).to_arrow_table()
    assert_same_rows(
        query(spark, sample).toArrow().select(expected.column_names), expected
    )


def test_quality_rules_agree_with_labels(spark, sample):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    verdicts_pdf = (
        queries.quality_rule_verdicts(spark, sample)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    pass_rate_by_label = (
        verdicts_pdf.query("n_words >= 20").groupby("quality")["kept"].mean()
    )
    assert pass_rate_by_label[1] >= 0.98
    assert pass_rate_by_label[0] <= 0.02
