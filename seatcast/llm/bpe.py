"""Encode text to token ids and decode it with a pretrained byte-level BPE vocabulary.

No shuffle is required. Each task splits its texts into segments at word boundaries, normalises and
pre-tokenizes each distinct segment once, encodes the distinct words with a trie, and gathers the
ids for each text. The ``tokenizers`` library is used only for the vocabulary's Unicode rules.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatcast.llm.arrays import (
    to_list_array,
    chunk_by_bytes,
    lengths_to_offsets,
    split_by_weight,
)
from seatcast.llm.bpe_trie import TrieEncoder
from seatcast.llm.words import from_utf8_buffers, chunk_texts, to_utf8_buffers
from seatcast.operators.frames import TooLargeError

MAX_DEFINITION_CHARS = 64 << 20
TEXT_BYTES_PER_TRIE = 15_000_000
IDS_PER_DECODE_BATCH = 1 << 19
# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points from 256 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), start=256)
)
WORD_ENDINGS = b".,;:!?\n"
# A space followed by lowercase Latin letters, in UTF-8. Standard rules never alter or split these.
PLAIN_PIECE_PATTERN = re.compile(rb" (?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])++")
# Covers every kind of split point and fast-path segment, to validate against a vocabulary's rules.
PROBE_TEXT = "It's 12  o'clock, a.b;c: Yes!\n\nwhy?no\n abcdefghijklmnopqrstuvwxyz ßàéñöøüÿ. 语 x "


class BytePairCodec:
    """Column functions for a vocabulary in the JSON format of the ``tokenizers`` library.

    Output matches that library's without added special tokens, truncation or padding. The
    vocabulary is serialized to every task, so its size is limited.
    """

    def __init__(self, definition: str):
        if len(definition) > MAX_DEFINITION_CHARS:
            raise TooLargeError(
                f"The vocabulary has more than {MAX_DEFINITION_CHARS:,} characters"
            )
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        _require_supported(config)
        model = config["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        trie_encoder = TrieEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._encoder = _Encoder(tokenizer, special_ids, trie_encoder)
        self._decoder = _Decoder(
            model["vocab"] | special_ids, config["decoder"] is not None
        )

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairCodec:
        """Load a vocabulary from a local file. Executors do not need access to it."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, text: Column) -> Column:
        """Encode text to token ids, recognising special tokens. Null gives an empty array."""
        return self._encoded(text, lambda ids: ids, "array<int>")

    def round_trip(self, text: Column) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` text, using one Python worker."""
        decoder = self._decoder

        def with_decoded_text(ids: pa.ListArray) -> pa.StructArray:
            return pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

        return self._encoded(text, with_decoded_text, "ids array<int>, decoded string")

    def decode(self, ids: Column) -> Column:
        """Decode token ids, skipping null and unknown ones. A null array gives an empty string.

        If the vocabulary defines no decoder, the raw tokens are joined with spaces.
        """
        decoder = self._decoder

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for rows in split_by_weight(
                    batch.value_lengths().to_numpy(), IDS_PER_DECODE_BATCH
                ):
                    yield decoder.decode(batch[rows])

        return F.arrow_udf(decode, "string")(
            F.coalesce(ids, F.array().cast("array<int>"))
        )

    def _encoded(
        self, text: Column, postprocess: Callable[..., pa.Array], return_type: str
    ) -> Column:
        encoder = self._encoder

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            chunks = (batch[rows] for batch in batches for rows in chunk_texts(batch))
            for texts in chunk_by_bytes(chunks, TEXT_BYTES_PER_TRIE):
                yield from map(postprocess, encoder.encode(texts))

        return F.arrow_udf(encode, return_type)(
            F.coalesce(text.cast("string"), F.lit(""))
        )


class _Encoder:
    def __init__(
        self,
        tokenizer: Tokenizer,
        special_ids: dict[str, int],
        trie_encoder: TrieEncoder,
    ):
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.special_ids = special_ids
        self.merger = trie_encoder
        longest_first = sorted(special_ids, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.plain_symbols = {
            byte: chr(code) for code, byte in NON_PRINTABLE_BYTES.items()
        }
        self.plain_symbols[ord(" ")] = "".join(self._split(" a"))[:-1]
        segments = _pre_tokenize(pa.array([PROBE_TEXT]))[0].to_pylist()
        if [word for segment in segments for word in self._words(segment)] != list(
            self._split(PROBE_TEXT)
        ):
            raise ValueError(
                "The vocabulary splits text in a way that is not supported"
            )

    def encode(self, texts: list[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield token ids for each text array, deduplicating words across all arrays."""
        segments, offsets = zip(*map(_pre_tokenize, texts), strict=True)
        dict_array = pa.chunked_array(segments).dictionary_encode().combine_chunks()
        ids = self._encode_pieces(dict_array.dictionary)
        start = 0
        for chunk_offsets in offsets:
            yield _gather_token_ids(
                ids, dict_array.indices.slice(start, chunk_offsets[-1]), chunk_offsets
            )
            start += chunk_offsets[-1]

    def _encode_pieces(self, segments: pa.Array) -> pa.ListArray:
        word_to_index: dict[str, int] = {}
        word_indices = array("i")
        segment_offsets = array("i", [0])
        for segment in segments.to_numpy(zero_copy_only=False):
            for word in self._words(segment):
                word_indices.append(word_to_index.setdefault(word, len(word_to_index)))
            segment_offsets.append(len(word_indices))
        return _gather_token_ids(
            self._encode_words(word_to_index),
            np.array(word_indices),
            np.array(segment_offsets),
        )

    def _words(self, segment: bytes) -> Iterable[str]:
        """Split into byte-level words. These have no spaces, so a leading space marks a special token."""
        if not PLAIN_PIECE_PATTERN.fullmatch(segment):
            return self._split(segment.decode(errors="replace"))
        if segment.isascii():
            return (self.plain_symbols[segment[0]] + segment[1:].decode(),)
        return (segment.decode("latin-1").translate(self.plain_symbols),)

    def _split(self, text: str) -> Iterator[str]:
        for part in self.special.split(text):
            if part in self.special_ids:
                yield f" {part}"
            elif part:
                normalized = (
                    self.normalizer.normalize_str(part) if self.normalizer else part
                )
                for word, _ in self.splitter.pre_tokenize_str(normalized):
                    yield word

    def _encode_words(self, word_to_index: dict[str, int]) -> pa.ListArray:
        special_tokens = {
            word: [self.special_ids[word[1:]]]
            for word in word_to_index
            if word[0] == " "
        }
        word_indices = array("i")
        ids = array("i")
        offsets = array("i", [0])
        for encodings in (
            special_tokens.items(),
            self.merger.encode(word_to_index.keys() - special_tokens),
        ):
            for word, tokens in encodings:
                word_indices.append(word_to_index[word])
                ids.extend(tokens)
                offsets.append(len(ids))
        return to_list_array(np.array(offsets), np.array(ids)).take(
            np.argsort(word_indices)
        )


class _Decoder:
    def __init__(self, ids: dict[str, int], byte_level: bool):
        alphabet = {chr(code) for code in (*PRINTABLE_BYTES, *NON_PRINTABLE_BYTES)}
        token_bytes: list[bytes | None] = [None] * (max(ids.values()) + 2)
        for token, token_id in ids.items():
            if byte_level and alphabet.issuperset(token):
                token_bytes[token_id] = token.translate(NON_PRINTABLE_BYTES).encode(
                    "latin-1"
                )
            else:
                token_bytes[token_id] = token.encode()
        self.spellings = pa.array(token_bytes, pa.binary())
        self.separator = b"" if byte_level else b" "

    def decode(self, ids: pa.ListArray) -> pa.Array:
        unknown_id = len(self.spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self.spellings.take(
            np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
        )
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        null_indices = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        valid_tokens = to_list_array(
            offsets - np.searchsorted(null_indices, offsets), tokens.drop_null()
        )
        texts = pc.binary_join(valid_tokens, self.separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _pre_tokenize(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return independently encodable UTF-8 segments and the offset of each text's first segment.

    Splits between a lowercase letter and punctuation, and before a space unless it may continue a
    whitespace run. Non-ASCII whitespace is two bytes starting with C2 or three starting with E1-E3.
    """
    data, offsets = to_utf8_buffers(texts)
    is_boundary = np.append(data == 0x20, True)
    is_boundary[1:-1] &= data[:-1] > 0x20
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    follows_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    for delimiter in WORD_ENDINGS:
        is_boundary[1:-1] |= follows_letter & (data[1:] == delimiter)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_utf8_buffers(data, boundaries).view(pa.binary()), np.searchsorted(
        boundaries, offsets
    )


def _gather_token_ids(
    ids: pa.ListArray, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Take the id lists at ``indices`` and concatenate them within each ``offsets`` range."""
    gathered = ids.take(indices)
    return to_list_array(gathered.offsets.to_numpy()[offsets], gathered.values)


def _require_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if model.get("type") != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("Only byte-level BPE vocabularies are supported")
    unsupported = list(
        filter(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
    )
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the {decoder['type']} decoder")
    for token in config["added_tokens"]:
        is_context_sensitive = (
            token["single_word"] or token["lstrip"] or token["rstrip"]
        )
        content = token["content"]
        may_be_missed = (
            content.isalpha() or len(_pre_tokenize(pa.array([f"a{content}"]))[0]) > 1
        )
        if (
            is_context_sensitive
            or may_be_missed
            or token["normalized"]
            and config["normalizer"]
        ):
            unsupported.append(f"the special token {content!r}")
    if unsupported:
        raise ValueError(
            f"The vocabulary uses what is not supported: {', '.join(unsupported)}"
        )
