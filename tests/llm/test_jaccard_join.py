"""Test near-duplicate clusters and link counts against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from seatcast.llm.components import connected_components
from seatcast.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from seatcast.llm.minhash import MinHasher, min_required_matches
from tests.llm.corpora import make_edge_case_documents, random_words, words_of
from tests.support import collect_sorted_tuples


def brute_force_jaccard_clusters(
    rows: list[tuple], threshold: float = 0.8
) -> list[tuple]:
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in (words_of(row[1]) for row in rows)
    ]
    clusters = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if (
            shingles[a]
            and len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
            >= threshold
        ):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return sorted(zip((row[0] for row in rows), cluster_ids, link_counts), key=repr)


def mutate_words(words: list[str], n_edits: int, rng: random.Random) -> str:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return " ".join(word + "~" * (i in edit_positions) for i, word in enumerate(words))


@pytest.mark.parametrize("options", [{}, {"texts_per_block": 16}, {"threshold": 0.6}])
def test_skewed_clusters_near_threshold_match_brute_force(
    texts, options, as_on_a_cluster
):
    rng = random.Random(0)
    seeds = [0] * 120 + [rng.randint(1, 60) for _ in range(200)]
    input_texts = [
        mutate_words(random_words(seed, 100), rng.randint(0, 3), rng) for seed in seeds
    ]
    rng.shuffle(input_texts)
    actual = sorted(
        collect_sorted_tuples(jaccard_classes(texts(input_texts), **options)), key=repr
    )
    assert actual == brute_force_jaccard_clusters(
        list(enumerate(input_texts)), options.get("threshold", 0.8)
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(texts):
    words = random_words(0, 200)
    input_texts = [
        " ".join(words[: n_shingles + 4]) for n_shingles in (125, 100, 80, 63)
    ]
    assert collect_sorted_tuples(jaccard_classes(texts(input_texts))) == [
        (0, 0, 1),
        (1, 0, 2),
        (2, 0, 1),
        (3, 3, 0),
    ]


def test_handles_edge_case_rows_and_conflicting_column_names(odd, no_documents):
    assert sorted(
        collect_sorted_tuples(jaccard_classes(odd)), key=repr
    ) == brute_force_jaccard_clusters(make_edge_case_documents())
    deduped_df = drop_near_duplicates(odd)
    assert deduped_df.columns == odd.columns
    expected_ids = [None, -(2**63), 1, 1, *range(3, 11), 2**63 - 1]
    assert collect_sorted_tuples(deduped_df, "doc_id", "digest") == [
        (doc_id, "mine") for doc_id in expected_ids
    ]
    assert not jaccard_classes(no_documents).collect()


def test_min_required_matches_uses_uniform_prior():
    grid = np.linspace(0, 1, 200_001)

    def posterior_above_threshold(n_matches: int) -> float:
        density = grid**n_matches * (1 - grid) ** (32 - n_matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = min_required_matches(32, threshold=0.8, tolerance=1e-3)
    assert (
        posterior_above_threshold(min_matches - 1)
        < 1e-3
        <= posterior_above_threshold(min_matches)
    )


@pytest.mark.parametrize(("shared", "survivors"), [(80, 2_000), (35, 0)])
def test_pruning_keeps_similar_pairs_once_and_drops_dissimilar_pairs(shared, survivors):
    hasher = MinHasher(5, threshold=0.8, tolerance=1e-6)
    originals = [random_words(seed, 104) for seed in range(2_000)]
    input_texts = [
        " ".join(words[:size]) for size in (104, shared + 4) for words in originals
    ]
    signatures = hasher.matrix(hasher.sign(pa.array(input_texts)))
    pairs = np.arange(4_000).reshape(2, -1)
    retained_by_band = [
        hasher.prune(signatures, pairs, np.full(4_000, band))
        for band in range(hasher.bands)
    ]
    assert sorted(np.hstack(retained_by_band)[0]) == list(range(survivors))


def test_long_shuffled_path_forms_one_connected_component(frame):
    path = random.Random(0).sample(range(1, 201), 200)
    edges_df = frame(
        "a bigint, b bigint", [*zip(path, path[1:]), (500, 400), (400, 500), (7, 7)]
    )
    assert collect_sorted_tuples(connected_components(edges_df)) == [
        *((n, 1) for n in range(2, 201)),
        (500, 400),
    ]
