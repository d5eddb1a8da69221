"""Hashed word n-grams, used by the language models for counting and lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatcast.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_parent_indices,
    mix64,
)
from seatcast.llm.words import Words

# Sentinel values that mark the start and end of a text among its word hashes.
START, END = 1, -1


class Ngrams:
    """Hashed n-grams for a batch of texts.

    Each text has a position for its start marker, each word and its end marker. All but the start
    marker are tokens to predict. ``keys[n - 1]`` holds the key of the n-gram ending at each
    position, whose context is the (n - 1)-gram at the previous position. Texts are left-padded
    with start markers as needed.
    """

    def __init__(self, texts: pa.Array, order: int, lower: bool):
        words = Words(pc.ascii_lower(texts) if lower else texts)
        self.n_tokens = words.counts + 1
        self.offsets = lengths_to_offsets(words.counts + 2)
        self.owners = offsets_to_parent_indices(self.offsets)
        self.is_token = np.ones(self.offsets[-1], bool)
        self.is_token[self.offsets[:-1]] = False

        tokens = np.where(self.is_token, END, START)
        tokens[np.arange(len(words)) + 2 * words.owners + 1] = words.hashes().view(
            np.int64
        )
        self.keys = [tokens]
        for length in range(2, order + 1):
            hashes = mix64(
                self.contexts(length) * GOLDEN_GAMMA.view(np.int64) + tokens
            ).view(np.int64)
            self.keys.append(np.where(self.is_token, hashes, length * START))

    def contexts(self, length: int) -> np.ndarray:
        """Return the context key (all but the last word) of each position's ``length``-gram."""
        return np.roll(self.keys[length - 2], 1)
