"""Words, as columns and as arrays. A word is a run of anything but ASCII white space."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.arrays import (
    GOLDEN_GAMMA,
    offsets_to_parent_indices,
    split_by_weight,
    concat_ranges,
    mix64,
)

WORD = r"[^\x20\x09-\x0D]+"
TEXT_BYTES_PER_STEP = 2 << 20
# Any large odd number serves as the base of a polynomial hash modulo 2**64.
DEFAULT_BASE = 0xD6E8FEB86659FD93


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """The words of a text, joined by one space."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def total_text_bytes(documents: DataFrame) -> int:
    """The size of all texts together, from which operators plan their shards."""
    return documents.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Runs of whole, non-null texts that are small enough for one step."""
    return split_by_weight(pc.binary_length(texts).to_numpy(), TEXT_BYTES_PER_STEP)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their ``text`` column, so that working arrays stay small."""
    for batch in batches:
        for rows in chunk_texts(batch["text"]):
            yield batch[rows]


def text_udf(function: Callable[..., pa.Array], returns: str) -> Callable[..., Column]:
    """Make a column function of one on Arrow arrays, the first of which holds non-null texts."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in chunk_texts(batch.field(0)):
                yield function(*batch[rows].flatten())

    return lambda *columns: F.arrow_udf(apply, returns)(F.struct(*columns))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts laid end to end, and the offsets that separate them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """The inverse of ``utf8_bytes``."""
    bounds = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.StringArray.from_buffers(len(offsets) - 1, bounds, pa.py_buffer(data))


class Words:
    """The words of several texts, numbered through.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and lies in text ``owners[i]``. Text ``t`` has the
    words from ``offsets[t]`` and the bytes from ``byte_offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = to_utf8_buffers(texts)
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        edges = inside[1:] != inside[:-1]
        edges[self.byte_offsets] = True
        self.starts = np.flatnonzero(edges & inside[1:])
        self.ends = np.flatnonzero(edges & inside[:-1])
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)
        self.owners = offsets_to_parent_indices(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every whole word, which is read eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_bytes_at = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_block(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            surplus_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            block = eight_bytes_at[starts] << surplus_bits
            return mix64(block + remaining.view(np.uint64) * GOLDEN_GAMMA)

        lengths = self.ends - self.starts
        hashes = hash_block(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        further_blocks = (lengths[long_words] - 1) // 8
        word = np.repeat(long_words, further_blocks)
        skipped = 8 * concat_ranges(1, further_blocks)
        np.add.at(
            hashes,
            word,
            hash_block(self.starts[word] + skipped, lengths[word] - skipped),
        )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """The words at which ``width`` consecutive words of one text begin."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def count_marked(self, marks: np.ndarray) -> np.ndarray:
        """How many words of each text are marked."""
        return np.diff(np.searchsorted(np.flatnonzero(marks), self.offsets))


def rabin_karp(
    hashes: np.ndarray,
    starts: np.ndarray,
    width: np.ndarray | int,
    base: int = DEFAULT_BASE,
) -> np.ndarray:
    """The polynomial hashes of windows of words, in constant time each, as signed integers."""

    def powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), factor, np.uint64))

    prefixes = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(base), out=prefixes[1:])
    shifted = prefixes[starts + width] - prefixes[starts]
    return mix64(shifted * powers(pow(base, -1, 2**64))[starts]).view(np.int64)
