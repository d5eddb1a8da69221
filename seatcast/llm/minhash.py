"""MinHash signatures over word shingles, with Bayesian pruning of candidate pairs.

The probability that two texts match on a MinHash value equals their Jaccard similarity. Counting
matches round by round gives a Beta posterior for the similarity, and a pair is pruned as soon as
it is very unlikely to reach the threshold (BayesLSH; Satuluri and Parthasarathy, VLDB 2012).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from seatcast.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from seatcast.llm.words import Words, rabin_karp, to_utf8_buffers

VALUES_PER_BAND = 4
BYTES_PER_BAND = 8
VALUES_PER_ROUND = 32


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``width``-word shingle hashes and per-text offsets. A shorter text is one shingle."""
    words = Words(texts)
    widths = np.clip(words.counts, 1, width)
    counts = words.counts - widths + 1
    starts = concat_ranges(words.offsets[:-1], counts)
    return rabin_karp(
        words.hashes(), starts, np.repeat(widths, counts)
    ), lengths_to_offsets(counts)


def min_required_matches(n_compared: int, threshold: float, tolerance: float) -> int:
    """Return the fewest matches for which P(similarity >= threshold) is at least ``tolerance``.

    Under a uniform prior, that probability is a binomial CDF over ``n_compared + 1`` trials.
    """
    if threshold == 1:
        return n_compared
    trials, posterior = n_compared + 1, 0.0
    for matches in range(n_compared):
        log_prob = matches * math.log(threshold) + (trials - matches) * math.log1p(
            -threshold
        )
        posterior += math.exp(math.log(math.comb(trials, matches)) + log_prob)
        if posterior >= tolerance:
            return matches
    return n_compared


class MinHasher:
    """16-bit MinHash, with enough LSH bands for similar pairs to collide with high probability."""

    def __init__(self, width: int, threshold: float, tolerance: float):
        if width < 1 or not 0 < threshold <= 1 or not 0 < tolerance < 1:
            raise ValueError(
                "Needs a positive width, and threshold and tolerance between 0 and 1"
            )
        self.width, self.threshold = width, threshold
        band_miss_prob = max(1 - threshold**VALUES_PER_BAND, tolerance)
        rounds = math.ceil(
            VALUES_PER_BAND * math.log(tolerance, band_miss_prob) / VALUES_PER_ROUND
        )
        self.values = rounds * VALUES_PER_ROUND
        self.bands = self.values // VALUES_PER_BAND
        self.needed = [
            min_required_matches(round_number * VALUES_PER_ROUND, threshold, tolerance)
            for round_number in range(1, rounds + 1)
        ]

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return a binary signature for each text, or null if it has no words."""
        hashes, offsets = hash_shingles(texts, self.width)
        has_words = np.diff(offsets) > 0
        values = hashes.astype(np.uint32)
        starts = offsets[:-1][has_words]
        min_hashes = np.empty((len(starts), self.values), np.uint64)
        for i, multiplier in enumerate(
            mix64(np.arange(1, self.values + 1)).astype(np.uint32)
        ):
            min_hashes[:, i] = np.minimum.reduceat(values * (multiplier | 1), starts)
        signatures = iter(mix64(min_hashes).astype("<u2"))
        return pa.array(
            [next(signatures).tobytes() if ok else None for ok in has_words], "binary"
        )

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        """Decode binary signatures into a matrix with one row per signature."""
        return to_utf8_buffers(signatures)[0].view("<u2").reshape(-1, self.values)

    def prune(
        self, signatures: np.ndarray, pairs: np.ndarray, bands: np.ndarray
    ) -> np.ndarray:
        """Return the pairs that may reach the threshold and did not collide in an earlier band.

        ``pairs`` is a 2 x N array of row indices into ``signatures``. ``bands`` gives the band in
        which each signature is being compared.
        """
        band_keys = signatures.view("<u8").T
        first_collisions = []
        for band, keys in enumerate(band_keys):
            in_band = bands[pairs[0]] == band
            collides = keys[pairs[0]] == keys[pairs[1]]
            first_collisions.append(pairs[:, in_band & collides])
            pairs = pairs[:, ~in_band & ~collides]
        pairs = np.concatenate(first_collisions, axis=1)

        matches = np.zeros(pairs.shape[1], np.int64)
        rounds = np.hsplit(signatures, len(self.needed))
        for values, min_matches in zip(rounds, self.needed, strict=True):
            matches += np.count_nonzero(values[pairs[0]] == values[pairs[1]], axis=1)
            pairs = pairs[:, matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs
