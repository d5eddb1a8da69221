"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = ("ka", "lo", "mi", "su", "ter", "van", "ör", "é", "pli", "dra")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: int, n_words: int) -> list[str]:
    """Sample words from a vocabulary large enough that different seeds share no passages."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 6))) for _ in range(n_words)
    ]


def random_prose(seed: int, n_words: int) -> str:
    """Generate text with one ten-word sentence per line."""
    words = random_words(seed, n_words)
    return "\n".join(" ".join(words[i : i + 10]) + "." for i in range(0, n_words, 10))


def make_edge_case_documents() -> list[tuple]:
    """Build rows covering nulls in every column, empty and very long texts, and duplicate rows, IDs and texts."""
    rows = [
        (1, random_prose(1, 60), "en", "web"),
        (1, random_prose(1, 60), "en", "web"),
        (1, random_prose(2, 40), "en", "web"),
        (2, random_prose(1, 60), None, None),
        (None, random_prose(1, 60), "de", "books"),
        (None, random_prose(3, 30), "de", None),
        (-(2**63), random_prose(4, 30), "", ""),
        (2**63 - 1, f"{random_prose(5, 30)}\n{random_prose(4, 30)}", "en", "web"),
        (3, None, "en", "web"),
        (4, "", "en", "empty"),
        (5, " \t\r\n\x0b\x0c", "en", "empty"),
        (6, "one", "en", "web"),
        (7, "\u00a0no\u00a0break \x00 \x1c 🗳 İ\u2028x", "fr", "books"),
        (8, random_prose(6, 20_000), "en", "books"),
        (9, "x" * 100_000, "en", "web"),
        (10, "echo " * 5_000, "en", "web"),
    ]
    return [(*row, row[1] and len(row[1]) or None) for row in rows]
