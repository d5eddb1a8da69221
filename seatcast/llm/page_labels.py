"""Weak quality labels for unlabelled crawled pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatcast.llm.quality_rules import DEFAULT_RULES
from seatcast.llm.urls import extract_host

# Hostname keywords that indicate gambling, pharmacy, adult and advertising sites.
SPAM_WORDS = (
    "casino",
    "poker",
    "bet",
    "bets",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "ads",
)
NON_CONTENT_PATTERN = (
    r"(?is)<(head|script|style|nav|footer)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)"
)
LINE_BREAK_PATTERN = r"(?i)</?(?:p|div|br|li|tr|h[1-6])\b[^<>]*+>"


def is_quality_page(url: Column, html: Column) -> Column:
    """Return false for spam hosts or mostly non-prose pages, and null for other pages with no text."""
    is_spam_host = extract_host(url).rlike(
        rf"(?:^|[.-])(?:{'|'.join(SPAM_WORDS)})(?:[.-]|\z)"
    )

    def prose_ratio(text: Column) -> Column:
        prose = F.array_join(DEFAULT_RULES.clean_lines(text), "\n")
        return F.try_divide(F.length(prose), F.length(text))

    return ~is_spam_host & (
        F.transform(F.array(extract_visible_text(html)), prose_ratio)[0] >= 0.5
    )


def extract_visible_text(html: Column) -> Column:
    """Extract the approximate visible text of a page body, with one line per block element."""
    lines = F.regexp_replace(
        F.regexp_replace(html, NON_CONTENT_PATTERN, ""), LINE_BREAK_PATTERN, "\n"
    )
    return F.regexp_replace(F.regexp_replace(lines, "<[^<>]*+>", ""), "&amp;", "&")
