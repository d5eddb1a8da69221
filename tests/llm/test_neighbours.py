"""Tests for approximate nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatcast.llm import neighbours
from seatcast.llm.hnsw import HnswGraph
from seatcast.llm.neighbours import VectorIndex
from tests.support import is_close, collect_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def random_unit_vectors(count: int, dimension: int) -> np.ndarray:
    """Generate random unit vectors, with a third of them clustered around the first."""
    vectors = np.random.default_rng(0).standard_normal((count, dimension))
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_hnsw_has_high_recall_with_small_beam():
    vectors = random_unit_vectors(4_200, 32).astype(np.float32)
    queries, vectors = vectors[:200], vectors[200:]
    original_graph = HnswGraph.build(vectors, degree=12, beam=60)
    graph = HnswGraph.from_flat(vectors, original_graph.flat(), degree=12)
    assert [layer.shape for layer in graph.layers] == [
        (4_000, 24),
        (333, 12),
        (27, 12),
        (2, 12),
    ]
    for layer in graph.layers:
        assert layer.max() < len(layer)
        assert all(
            len({node, *links} - {-1}) == 1 + sum(links >= 0)
            for node, links in enumerate(layer)
        )
    expected_ids = np.argsort(-queries @ vectors.T)[:, :5]
    assert (
        np.mean(list(map(np.isin, expected_ids, graph.search(queries, beam=60))))
        >= 0.95
    )


def test_sharded_search_has_exact_scores_and_high_recall(frame, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 50)
    vectors = random_unit_vectors(6_000, 24)
    embeddings_df = frame(
        EMBEDDINGS_SCHEMA, enumerate(vectors * np.arange(1, 6_001)[:, None])
    )
    index = VectorIndex.build(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    assert index.shards.agg(F.sum(F.size("ids"))).first()[0] == 6_000

    similarities = vectors[::50] @ vectors.T
    expected_ids = np.argsort(-similarities)[:, 1:6]
    results = np.array(
        collect_sorted_tuples(index.search(queries_df, 5, beam=20))
    ).reshape(120, 5, 4)
    actual_ids = results[..., 2].astype(int)
    np.testing.assert_allclose(
        results[..., 3], np.take_along_axis(similarities, actual_ids, 1), atol=1e-14
    )
    recall = np.mean(list(map(np.isin, expected_ids, actual_ids)))
    assert recall >= 0.95
    assert index.recall(queries_df, 5, beam=20) == pytest.approx(recall)


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(frame):
    embeddings_df = frame(
        EMBEDDINGS_SCHEMA,
        [(n, [1.0, 2.0] if n % 2 else [-1.0, n]) for n in range(4_000)],
    )
    result_df = VectorIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id = 3"), 3
    )
    assert collect_sorted_tuples(result_df, "rank", "vec_id") == [
        (1, 1),
        (2, 5),
        (3, 7),
    ]


def test_handles_edge_case_embeddings_and_empty_index(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1e200, 0.0]),
        (2, [0.0, 1e-200]),
        (2, [0.0, 1e-200]),
        (3, [-3.0, 4.0]),
    ]
    unmatched_rows = [
        (None, [1.0, 1.0]),
        (4, [1.0, 1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    embeddings_df = frame(EMBEDDINGS_SCHEMA, valid_rows + unmatched_rows).withColumn(
        "shard", F.lit("mine")
    )
    assert is_close(
        collect_sorted_tuples(
            VectorIndex.build(embeddings_df).search(
                embeddings_df.filter("vec_id != 3"), 5
            )
        ),
        [(1, 1, 2, 0.0), (1, 2, 3, -0.6), (2, 1, 3, 0.8), (2, 2, 1, 0.0)],
    )
    assert (
        not VectorIndex.build(frame(EMBEDDINGS_SCHEMA, []))
        .search(embeddings_df, 5)
        .collect()
    )
