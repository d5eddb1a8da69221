"""Tests for vectorized word tokenization and hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seatcast.llm.arrays import split_by_weight
from seatcast.llm.shards import pack_by_shard, unpack_fields
from seatcast.llm.words import Words, rabin_karp
from tests.llm.corpora import words_of

TEXTS_STRATEGY = st.lists(
    st.text("aaaab\x00é \n\t\x0b\x1c\u00a0", max_size=40), max_size=6
)


@given(TEXTS_STRATEGY, st.integers(1, 3))
@settings(deadline=None, database=None)
def test_ngram_hashes_match_iff_words_match(texts, width):
    words = Words(pa.array(["skipped", *texts])[1:])
    tokenized_texts = list(map(words_of, texts))
    ngrams = [
        tuple(tokens[i : i + width])
        for tokens in tokenized_texts
        for i in range(len(tokens) - width + 1)
    ]
    hashes = rabin_karp(words.hashes(), words.window_starts(width), width)
    assert list(words.counts) == list(map(len, tokenized_texts))
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_long_words_differing_at_any_position_have_distinct_hashes():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(Words(pa.array(variants)).hashes())) == 100


def test_split_by_weight_covers_input_and_only_singletons_exceed_limit():
    assert list(split_by_weight(np.array([2, 2, 9, 0, 1, 4]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_pack_by_shard_preserves_order_within_shards():
    packed_table = pa.table(
        pack_by_shard(np.array([300, 0, 300]), value=np.array([1, 2, 3]))
    )
    assert packed_table.to_pylist() == [
        {"shard": 0, "value": [2]},
        {"shard": 300, "value": [1, 3]},
    ]
    assert list(*unpack_fields(packed_table, "value")) == [2, 1, 3]
