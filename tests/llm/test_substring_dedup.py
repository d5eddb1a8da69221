"""Tests for substring deduplication against a reference that compares words without hashing."""

from __future__ import annotations

import random

import pytest

from seatcast.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import make_edge_case_documents, words_of
from tests.support import collect_sorted_tuples


def brute_force_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    def get_ngrams(text: str | None) -> list[tuple]:
        words = words_of(text)
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    first_doc_by_ngram, results = {}, []
    for doc_id, text in sorted(
        (row[:2] for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        first_doc_by_ngram = (
            dict.fromkeys(get_ngrams(text), doc_id) | first_doc_by_ngram
        )
    for doc_id, text, *_ in rows:
        ngrams = [] if doc_id is None else get_ngrams(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(ngrams)
            if first_doc_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(words_of(text)) if i not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(remaining_words) + len(removed_positions),
                len(removed_positions),
                remaining_words,
            )
        )
    return sorted(results, key=repr)


def outcome(deduped_df) -> list[tuple]:
    rows = collect_sorted_tuples(deduped_df, "doc_id", "n_words", "n_removed", "text")
    return sorted(((*row[:3], words_of(row[3])) for row in rows), key=repr)


def test_merges_overlapping_spans_and_preserves_remaining_whitespace(texts):
    input_texts = [
        "a b c d e",
        "x\ny a b  c d\tz c d e\n",
        " a b c d e ",
        "c d e q\n\nr a b",
    ]
    assert collect_sorted_tuples(
        remove_repeated_passages(texts(input_texts), 3), "doc_id", "text", "spans"
    ) == [
        (0, "a b c d e", []),
        (1, "x\ny z", [(2, 6), (7, 10)]),
        (2, "", [(0, 5)]),
        (3, "q\n\nr a b", [(0, 3)]),
    ]


@pytest.mark.parametrize("width", [1, 4, 13])
def test_matches_brute_force_on_two_word_vocabulary(frame, width, in_small_steps):
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(rng.choices(["ja", "nö"], k=rng.randint(0, 60))))
        for doc_id in rng.sample(range(-500, 500), 300)
    ]
    documents_df = frame("doc_id bigint, text string", rows).repartition(5)
    assert outcome(
        remove_repeated_passages(documents_df, width)
    ) == brute_force_substring_dedup(rows, width)


def test_handles_edge_case_documents_and_column_name_collisions(odd, no_documents):
    deduped_df = remove_repeated_passages(odd)
    assert outcome(deduped_df) == brute_force_substring_dedup(
        make_edge_case_documents(), 13
    )
    assert collect_sorted_tuples(deduped_df.select("repeats", "shard").distinct()) == [
        ("mine", "mine")
    ]
    assert not remove_repeated_passages(no_documents).collect()
