"""Test byte-pair encoding and decoding against the tokenizers library and a naive BPE reference."""

from __future__ import annotations

import json
import os
import random
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatcast.llm.bpe import BytePairCodec
from seatcast.llm.bpe_trie import TrieEncoder
from tests.llm.corpora import make_edge_case_documents
from tests.support import get_physical_plan, collect_sorted_tuples

# Synthetic fragments that cover edge cases in normalization, pre-tokenization and special tokens.
FRAGMENTS = [
    *"    \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u0301'!.,1aAsßàÿ÷İΣ语🗳",
    *(
        "  ",
        "'ll",
        "the",
        "ing",
        "e\u0301",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def read_tokenizer_definition(filename: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(texts, name, in_small_steps):
    rng = random.Random(0)
    input_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(2_000)
    ]
    input_texts += [row[1] for row in make_edge_case_documents()]
    codec = BytePairCodec(read_tokenizer_definition(name))
    reference = Tokenizer.from_str(read_tokenizer_definition(name))
    encoded_df = (
        texts(input_texts)
        .coalesce(2)
        .select("doc_id", codec.encode(F.col("text")).alias("ids"))
    )

    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids
        for text in input_texts
    ]
    expected_texts = reference.decode_batch(expected_ids, skip_special_tokens=False)
    expected = list(
        zip(range(len(input_texts)), expected_ids, expected_texts, strict=True)
    )
    assert (
        collect_sorted_tuples(encoded_df.select("*", codec.decode(F.col("ids"))))
        == expected
    )
    round_trip_df = (
        texts(input_texts)
        .coalesce(2)
        .withColumn("both", codec.round_trip(F.col("text")))
    )
    assert collect_sorted_tuples(round_trip_df, "doc_id", "both.*") == expected
    assert name.startswith("word") or expected_texts == [
        text or "" for text in input_texts
    ]
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_decode_skips_null_and_unknown_ids(frame, no_documents):
    codec = BytePairCodec(read_tokenizer_definition("byte_bpe_50k.json"))
    ids_df = frame(
        "ids array<int>", [(None,), ([],), ([64, None, -1, 99_999, 65],), ([127],)]
    )
    assert collect_sorted_tuples(ids_df.select(codec.decode(F.col("ids")))) == [
        ("",),
        ("",),
        ("ab",),
        ("\ufffd",),
    ]
    assert not no_documents.select(codec.encode(F.col("text"))).collect()
    assert (
        collect_sorted_tuples(ids_df.select(codec.round_trip(F.lit(None))))
        == [(([], ""),)] * 4
    )


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoder_matches_naive_bpe(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 12:
        pair = rng.choice(tokens[:6]), rng.choice(tokens)
        if "".join(pair) not in tokens:
            tokens.append("".join(pair))
            merges.append(pair)

    def encode_naive(word: str) -> list[int]:
        parts = list(word)
        while candidates := [
            (merges.index(pair), position)
            for position, pair in enumerate(zip(parts, parts[1:]))
            if pair in merges
        ]:
            position = min(candidates)[1]
            parts[position : position + 2] = [parts[position] + parts[position + 1]]
        return list(map(tokens.index, parts))

    words = [
        "".join(letters)
        for length in range(1, 9)
        for letters in product("ab", repeat=length)
    ]
    encoder = TrieEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    assert dict(encoder.encode(words)) == {word: encode_naive(word) for word in words}


def test_shared_prefix_is_encoded_once(monkeypatch):
    encoder = TrieEncoder({"a": 0, "b": 1, "c": 2}, [])
    calls = []
    original_extend = encoder._extend
    monkeypatch.setattr(
        encoder, "_extend", lambda *args: calls.append(args) or original_extend(*args)
    )
    assert len(dict(encoder.encode(["aaaaab", "aaaaac", "aaaaabc"]))) == 3
    assert len(calls) == len("aaaaab") + 3


def test_rejects_unsupported_tokenizer_definitions():
    with pytest.raises(ValueError, match="ranks before its parts"):
        TrieEncoder({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])
    config = json.loads(read_tokenizer_definition("byte_bpe_50k.json"))
    config["pre_tokenizer"]["use_regex"] = False
    with pytest.raises(ValueError, match="splits text"):
        BytePairCodec(json.dumps(config))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(json.dumps(config))
