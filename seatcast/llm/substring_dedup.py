"""Substring deduplication: remove passages that already appear in an earlier document.

Each fixed-width window of words gets two Rabin-Karp hashes: one selects a shard and the other
identifies the window within it. Shard size stays constant as the corpus grows, so the collision
probability per window stays near 1e-13. Each shard finds the earliest document for each window
and emits the occurrences in later documents. Overlapping windows are then merged into maximal
spans.

Tasks deduplicate within each batch before the shuffle, so a passage that appears in every document
is sent to its shard only once per batch. Each shard in turn stores only one entry per window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.llm.arrays import to_list_array, covered, lengths_to_offsets, mix64
from seatcast.llm.shards import (
    group_by_shard,
    iter_shard_chunks,
    pack_by_shard,
    checkpoint_and_release,
    shard_count,
    unpack_fields,
    unique_column_name,
)
from seatcast.llm.words import (
    Words,
    from_utf8_buffers,
    rabin_karp,
    split_batches,
    total_text_bytes,
    text_udf,
    text_or_empty,
)
from seatcast.operators.frames import require_columns, with_pushdown_barrier

WINDOW_WORDS = 13
SHARD_BASE = 0xA0761D6478BD642F
OCCURRENCES_SCHEMA = (
    "shard int, window array<long>, doc_id array<long>, repeated boolean"
)
REMOVAL_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: int, end: int>>"


def remove_repeated_passages(
    documents: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from ``text`` every ``width``-word window that also occurs under a lower ``doc_id``.

    Adds ``n_words`` (before removal), ``n_removed`` and the removed ``spans``, as zero-based,
    end-exclusive word positions. Windows are matched against the original input, not the
    deduplicated text. Each span is removed with its trailing whitespace, or with its leading
    whitespace if it ends the text.

    All rows are returned with their other columns. Existing columns that share a name with an
    output column are overwritten. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    require_columns(documents, ["doc_id", "text"], "documents")
    temp_name = unique_column_name(documents, "repeats")
    repeats = checkpoint_and_release(_find_repeated_windows(documents, width)).toDF(
        "doc_id", temp_name
    )
    remove_repeats_udf = text_udf(
        partial(_remove_repeats, width=width), REMOVAL_RESULT_SCHEMA
    )
    joined = documents.join(repeats, "doc_id", "left")
    results = with_pushdown_barrier(
        joined, temp_name, remove_repeats_udf(text_or_empty(), F.col(temp_name))
    )
    fields = results.schema[temp_name].dataType.names
    return results.withColumns({name: F.col(temp_name)[name] for name in fields}).drop(
        temp_name
    )


def _find_repeated_windows(documents: DataFrame, width: int) -> DataFrame:
    """Return the hashes of windows found in an earlier document, one row per affected document."""
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).dropna()
    shards = shard_count(documents.sparkSession, total_text_bytes(texts))

    def find_shard_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_occurrences = np.empty((2, 0), np.int64)
        for chunk in iter_shard_chunks(batches):
            yield _pack_repeats(
                *unpack_fields(chunk.filter(chunk["repeated"]), "window", "doc_id"),
                shards,
            )
            candidates = unpack_fields(
                chunk.filter(pc.invert(chunk["repeated"])), "window", "doc_id"
            )
            combined = np.hstack([first_occurrences, candidates])
            first_indices, repeat_indices = _split_occurrences(*combined)
            yield _pack_repeats(*combined.take(repeat_indices, axis=1), shards)
            first_occurrences = combined.take(first_indices, axis=1)

    occurrences = texts.mapInArrow(
        partial(_extract_occurrences, width=width, shards=shards), OCCURRENCES_SCHEMA
    )
    repeats = group_by_shard(occurrences, shards).applyInArrow(
        find_shard_repeats, OCCURRENCES_SCHEMA
    )
    return group_by_shard(repeats, shards).applyInArrow(
        _group_windows_by_document, "doc_id long, windows array<long>"
    )


def _extract_occurrences(
    batches: Iterator[pa.RecordBatch], width: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        word_hashes = words.hashes()
        starts = words.window_starts(width)
        window_hashes = rabin_karp(word_hashes, starts, width)
        doc_ids = batch["doc_id"].to_numpy()[words.owners[starts]]
        first_indices, repeat_indices = _split_occurrences(window_hashes, doc_ids)
        shard_ids = (
            rabin_karp(word_hashes, starts[first_indices], width, SHARD_BASE) % shards
        )
        yield _pack_occurrences(
            shard_ids,
            window_hashes[first_indices],
            doc_ids[first_indices],
            repeated=False,
        )
        yield _pack_repeats(
            window_hashes[repeat_indices], doc_ids[repeat_indices], shards
        )


def _split_occurrences(
    window_hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of first occurrences and of repeats.

    The first array has one occurrence per window, from its earliest document. The second has every
    occurrence in a later document.
    """
    codes, unique_hashes = pd.factorize(window_hashes)
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_first = doc_ids == min_doc_ids[codes]
    first_indices = np.empty(len(unique_hashes), np.int64)
    first_indices[codes[is_first]] = np.flatnonzero(is_first)
    return first_indices, np.flatnonzero(~is_first)


def _pack_repeats(
    window_hashes: np.ndarray, doc_ids: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Pack distinct known repeats, sharded by document to avoid skew from common passages."""
    doc_hashes = mix64(doc_ids).view(np.int64)
    is_first = ~pd.Index(window_hashes ^ doc_hashes).duplicated()
    return _pack_occurrences(
        doc_hashes[is_first] % shards,
        window_hashes[is_first],
        doc_ids[is_first],
        repeated=True,
    )


def _pack_occurrences(
    shard_ids: np.ndarray,
    window_hashes: np.ndarray,
    doc_ids: np.ndarray,
    repeated: bool,
) -> pa.RecordBatch:
    batch = pack_by_shard(shard_ids, window=window_hashes, doc_id=doc_ids)
    return batch.append_column("repeated", pa.repeat(repeated, batch.num_rows))


def _group_windows_by_document(rows: pa.Table) -> pa.Table:
    window_hashes, doc_ids = unpack_fields(rows, "window", "doc_id")
    unique_doc_ids, counts = np.unique(doc_ids, return_counts=True)
    hashes_by_doc = window_hashes[np.argsort(doc_ids, kind="stable")]
    return pa.table(
        {
            "doc_id": unique_doc_ids,
            "windows": to_list_array(lengths_to_offsets(counts), hashes_by_doc),
        }
    )


def _remove_repeats(
    texts: pa.Array, repeats: pa.ListArray, width: int
) -> pa.StructArray:
    words = Words(texts)
    repeat_starts = _find_repeat_starts(words, repeats, width)
    is_removed = covered(repeat_starts, repeat_starts + width, len(words))

    # A span continues while the next word is also removed and belongs to the same text.
    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = is_removed[:-1] & is_removed[1:]
    continues_span[words.offsets] = False
    starts = np.flatnonzero(is_removed & ~continues_span[:-1])
    ends = np.flatnonzero(is_removed & ~continues_span[1:]) + 1

    text_offsets = words.offsets[words.owners[starts]]
    positions = [(bounds - text_offsets).astype(np.int32) for bounds in (starts, ends)]
    spans = pa.StructArray.from_arrays(positions, ["start", "end"])
    results = {
        "text": _remove_spans(words, starts, ends),
        "n_words": words.counts,
        "n_removed": words.count_marked(is_removed),
        "spans": to_list_array(np.searchsorted(starts, words.offsets), spans),
    }
    return pa.record_batch(results).to_struct_array()


def _find_repeat_starts(words: Words, repeats: pa.ListArray, width: int) -> np.ndarray:
    """Return the starting word index of each repeated window."""
    starts = words.window_starts(width)
    has_repeats = repeats.is_valid().to_numpy(zero_copy_only=False)
    starts = starts[has_repeats[words.owners[starts]]]
    # Salt each hash with its text index so a window only matches the repeats of its own text.
    repeat_keys = (
        repeats.flatten().to_numpy() + repeats.value_parent_indices().to_numpy()
    )
    window_keys = rabin_karp(words.hashes(), starts, width) + words.owners[starts]
    return starts[
        pc.is_in(window_keys, pa.array(repeat_keys)).to_numpy(zero_copy_only=False)
    ]


def _remove_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """Remove the given word spans from the texts. Spans must not overlap or be adjacent."""
    text_indices = words.owners[starts]
    at_text_start = starts == words.offsets[text_indices]
    at_text_end = ends == words.offsets[text_indices + 1]
    whitespace_starts = np.where(
        at_text_start, words.byte_offsets[text_indices], words.ends[starts - 1]
    )
    next_word_starts = words.starts.take(ends, mode="clip")
    byte_starts = np.where(at_text_end, whitespace_starts, words.starts[starts])
    byte_ends = np.where(
        at_text_end, words.byte_offsets[text_indices + 1], next_word_starts
    )
    lengths = np.diff(words.byte_offsets)
    np.subtract.at(lengths, text_indices, byte_ends - byte_starts)
    remaining_bytes = words.data[~covered(byte_starts, byte_ends, len(words.data))]
    return from_utf8_buffers(remaining_bytes, lengths_to_offsets(lengths))
