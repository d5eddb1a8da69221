"""Filter documents line by line and reject those that lose too much text. Requires no shuffle."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.arrays import covered, lengths_to_offsets
from seatcast.llm.shards import unique_column_name
from seatcast.llm.words import (
    WORD,
    Words,
    rabin_karp,
    text_udf,
    text_or_empty,
    word_count,
)
from seatcast.operators.frames import require_columns, with_pushdown_barrier

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MAX_NOTICE_CHARS = 200
SENTENCE_END_PATTERN = r"""[。！？]|[.!?…:؟।]["'”’»)\]]*+(?:\s|\z)"""
MENU_SEPARATOR_PATTERN = r"\s[|>»›·•]\s"
# Common phrases in web page legal footers, consent banners and placeholders.
BOILERPLATE_NOTICES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "skip to content",
    "subscribe to our newsletter",
    "lorem ipsum",
)
WORD_STATISTICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_repeat_words long"
)

# A predicate that is true when a non-blank line should be removed.
LineRule = Callable[[Column], Column]


def lacks_punctuation(line: Column) -> Column:
    """Flag lines with no sentence-ending punctuation in their second half.

    Checking the whole second half allows prose to end with a link or a footnote marker.
    """
    return ~F.substr(line, (F.length(line) / 2).cast("int") + 1).rlike(
        SENTENCE_END_PATTERN
    )


def is_navigation(line: Column) -> Column:
    """Flag menus and breadcrumbs: lines where at least 20% of the words are separators."""
    separator_count = F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN))
    return line.rlike(MENU_SEPARATOR_PATTERN) & (
        5 * separator_count >= word_count(line)
    )


def is_boilerplate(line: Column) -> Column:
    """Flag short lines containing a boilerplate phrase. Longer lines are treated as prose."""
    return (F.length(line) <= MAX_NOTICE_CHARS) & F.lower(line).rlike(
        "|".join(BOILERPLATE_NOTICES)
    )


def is_symbol_noise(line: Column) -> Column:
    """Flag lines where more than 10% of the characters are symbols."""
    return 10 * F.regexp_count(line, F.lit(f"[{SYMBOLS}]")) > F.length(line)


def is_shouting(line: Column) -> Column:
    """Flag all-uppercase lines of three or more words."""
    is_uppercase = ~line.rlike(r"[\p{Ll}\p{Lo}]") & line.rlike(r"\p{Lu}{2}")
    return is_uppercase & (word_count(line) >= 3)


@dataclass(frozen=True)
class QualityRules:
    """Line removal rules and document rejection thresholds."""

    line_rules: Sequence[LineRule] = (
        lacks_punctuation,
        is_navigation,
        is_boilerplate,
        is_symbol_noise,
        is_shouting,
    )
    max_lost_percent: int = 30
    min_words: int = 20
    max_repeat_percent: int = 30

    def clean_lines(self, text: Column) -> Column:
        """Return the lines that are blank or match no removal rule."""

        def should_keep(line: Column) -> Column:
            matches_rule = reduce(
                operator.or_, (rule(line) for rule in self.line_rules), F.lit(False)
            )
            return ~(line.rlike(WORD) & matches_rule)

        return F.filter(F.split(text, "\n"), should_keep)


DEFAULT_RULES = QualityRules()


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``clean_text``, quality metrics and a ``kept`` flag to each document.

    These metrics are computed on the original text:

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in words.
    - ``n_symbols``: number of symbol characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by an 8-gram that repeats within the text.

    ``base_failed`` flags documents with too few words or too many repeated words. Other documents
    are kept unless ``lost_chars``, the characters dropped with the ``n_removed_lines`` removed
    lines, exceeds ``rules.max_lost_percent`` of the text. Blank lines are preserved.

    Each row is evaluated independently and returned with its other columns. Existing columns that
    share a name with an output column are overwritten. Null text is treated as empty.
    """
    require_columns(documents, ["text"], "documents")
    text = text_or_empty()
    temp_name = unique_column_name(documents, "measures")
    lines = F.split(text, "\n")
    metrics_expr = F.struct(
        text_udf(_word_statistics, WORD_STATISTICS_SCHEMA)(text).alias("words"),
        F.filter(lines, lambda line: line.rlike(WORD)).alias("worded_lines"),
        rules.clean_lines(text).alias("clean_lines"),
        F.size(lines).alias("n_lines"),
    )
    metrics = F.col(temp_name)
    word_stats = metrics.words
    nonblank_lines = metrics.worded_lines
    clean_text = F.array_join(metrics.clean_lines, "\n")
    lost_chars = (F.length(text) - F.length(clean_text)).cast("long")
    is_repetitive = (
        100 * word_stats.n_repeat_words > rules.max_repeat_percent * word_stats.n_words
    )
    base_failed = (word_stats.n_words < rules.min_words) | is_repetitive
    exceeds_loss_limit = 100 * lost_chars > rules.max_lost_percent * F.length(
        text
    ).cast("long")
    output_columns = {
        "n_words": word_stats.n_words,
        "word_chars": word_stats.word_chars,
        "n_symbols": word_stats.n_symbols,
        "n_dup_lines": (
            F.size(nonblank_lines) - F.size(F.array_distinct(nonblank_lines))
        ).cast("long"),
        "n_repeat_words": word_stats.n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & ~exceeds_loss_limit,
        "n_removed_lines": (metrics.n_lines - F.size(metrics.clean_lines)).cast("long"),
        "lost_chars": lost_chars,
        "clean_text": clean_text,
    }
    return (
        with_pushdown_barrier(documents, temp_name, metrics_expr)
        .withColumns(output_columns)
        .drop(temp_name)
    )


def _word_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    word_bytes = np.diff(lengths_to_offsets(words.ends - words.starts)[words.offsets])
    whitespace_counts = np.diff(words.byte_offsets) - word_bytes
    symbol_positions = np.flatnonzero(
        reduce(operator.or_, (words.data == b for b in SYMBOLS.encode()))
    )

    starts = words.window_starts(REPEAT_WINDOW)
    # Salt each hash with its text index so identical windows in different texts do not match.
    window_hashes = (
        rabin_karp(words.hashes(), starts, REPEAT_WINDOW) + words.owners[starts]
    )
    repeat_starts = starts[pd.Series(window_hashes).duplicated(keep=False).to_numpy()]
    statistics = {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - whitespace_counts,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.byte_offsets)),
        "n_repeat_words": words.count_marked(
            covered(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words))
        ),
    }
    return pa.record_batch(statistics).to_struct_array()
