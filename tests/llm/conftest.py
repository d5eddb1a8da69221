"""Shared DataFrame fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.llm import shards, words
from seatcast.session import temporary_settings
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_edge_case_documents

# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    n_words kept size copies draw digest leads repeats measures sums text_key score shard weight
    count row class_id token_ids n_tokens perplexity bin good Spans dotted.name""".split()


@pytest.fixture
def texts(frame) -> Callable[[Iterable[str | None]], DataFrame]:
    """Return a factory that builds a documents DataFrame with sequential IDs starting at 0."""
    return lambda input_texts: frame(
        "doc_id bigint, text string", enumerate(input_texts)
    )


@pytest.fixture
def odd(frame) -> DataFrame:
    """Return the edge-case documents with extra columns whose names collide with operator columns."""
    return frame(DOCUMENTS_SCHEMA, make_edge_case_documents()).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )


@pytest.fixture
def in_small_steps(spark, monkeypatch, as_on_a_cluster) -> Iterator[None]:
    """Lower the batch size limits so a few rows span many batches, as a large corpus would."""
    monkeypatch.setattr(words, "TEXT_BYTES_PER_STEP", 500)
    monkeypatch.setattr(shards, "BYTES_PER_INSTALMENT", 2_000)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        yield


@pytest.fixture
def no_documents(frame) -> DataFrame:
    return frame(DOCUMENTS_SCHEMA, [])
