"""A blocked Bloom filter for 64-bit keys, built in independent slices.

Keys are partitioned modulo the number of slices. Each key sets all its bits in one machine word,
so a probe costs a single memory access. A key can be stored under several variants (hash seeds).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from seatcast.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64

# Together these give a false positive rate of about 1%.
BITS_PER_KEY = 12
BITS_SET_PER_KEY = 5


def build_slice(keys_by_variant: Sequence[np.ndarray]) -> bytes:
    """Build one slice, sized by its key count to keep the false positive rate constant."""
    words = np.zeros(1 + sum(map(len, keys_by_variant)) * BITS_PER_KEY // 64, "<u8")
    for variant, keys in enumerate(keys_by_variant):
        np.bitwise_or.at(
            words, *_word_indices_and_masks(keys, variant, np.uint64(len(words)))
        )
    return words.tobytes()


def collect_slices(slices: DataFrame, count: int) -> tuple[bytes, np.ndarray]:
    """Collect (``shard``, ``bits``) rows as a filter's bits and offsets. Check their size first."""
    buffers = [build_slice([])] * count
    for batch in slices.select("shard", "bits").toArrow().to_batches():
        for shard, bits in zip(batch["shard"].to_pylist(), batch["bits"], strict=True):
            buffers[shard] = bits.as_buffer()
    return b"".join(buffers), lengths_to_offsets(
        [len(buffer) // 8 for buffer in buffers]
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as concatenated slices, with the word offset of each slice."""

    bits: bytes
    offsets: np.ndarray

    @classmethod
    def of_slice(cls, bits: bytes) -> BloomFilter:
        """Create a filter from a single slice, valid only for the keys assigned to that slice."""
        return cls(bits, np.array([0, len(bits) // 8]))

    def contains(self, keys: np.ndarray, variant: int = 0) -> np.ndarray:
        slice_ids = keys % (len(self.offsets) - 1)
        indices, masks = _word_indices_and_masks(
            keys, variant, np.diff(self.offsets).view(np.uint64)[slice_ids]
        )
        return (
            np.frombuffer(self.bits, "<u8")[self.offsets[slice_ids] + indices] & masks
            == masks
        )


def _word_indices_and_masks(
    keys: np.ndarray, variant: int, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its slice and its bit mask for that word."""
    hashes = mix64(
        keys.view(np.uint64) + np.uint64(variant * int(GOLDEN_GAMMA) % 2**64)
    )
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(BITS_SET_PER_KEY):
        masks |= np.uint64(1) << ((hashes >> (6 * bit)) & 63)
    return ((hashes >> 32) * words >> 32).view(np.int64), masks
