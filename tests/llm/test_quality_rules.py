"""Tests for line-level and document-level quality filters. The low-quality lines are synthetic."""

from __future__ import annotations

from collections import Counter

from seatcast.llm.quality_rules import QualityRules, apply_quality_rules
from tests.llm.corpora import make_edge_case_documents, random_prose, words_of
from tests.support import get_physical_plan, collect_sorted_tuples

BAD_LINES = [
    "a heading without a full stop",
    "Home | News | About us | Contact.",
    "Start » Shop » Garden tools.",
    "© 2031 Nobody. All Rights Reserved.",
    "win$$$ big### now&&&.",
    "BUY THIS NOW!!",
]
GOOD_LINES = [
    "",
    "He said: “That is all.”",
    "The whole of this sentence comes before a link. example.org",
    "In set notation, x | y may be read as x divides y, or as x given y.",
    "句子在这里结束。",
    "OK.",
    "A privacy policy may be discussed at length. " * 6,
]


def test_line_rules_remove_only_bad_lines(texts):
    result_df = apply_quality_rules(texts([*BAD_LINES, *GOOD_LINES]))
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            result_df, "doc_id", "clean_text", "n_removed_lines"
        )
    ] == [
        *[("", 1)] * len(BAD_LINES),
        *((line, 0) for line in GOOD_LINES),
    ]


def test_rejects_documents_that_exceed_removal_limit_or_fail_base_rules(texts):
    body = random_prose(0, 30)
    bad_text = "\n".join(BAD_LINES)
    input_texts = [
        body,
        f"{BAD_LINES[1]}\n{body}",
        f"{body}\n{bad_text}",
        random_prose(0, 19),
        f"{body}\n{body}",
    ]
    result_df = apply_quality_rules(texts(input_texts))
    assert collect_sorted_tuples(result_df, "doc_id", "base_failed", "kept") == [
        (0, False, True),
        (1, False, True),
        (2, False, False),
        (3, True, False),
        (4, True, False),
    ]
    assert collect_sorted_tuples(result_df.filter("kept"), "clean_text") == [
        (body,),
        (body,),
    ]
    plan = get_physical_plan(result_df.filter("kept"))
    assert (plan.count(") ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_supports_custom_rules(texts):
    rules = QualityRules(
        [lambda line: line.startswith("x")], max_lost_percent=50, min_words=1
    )
    result_df = apply_quality_rules(texts(["x\nAB", "xx\nAB"]), rules)
    assert collect_sorted_tuples(result_df, "lost_chars", "clean_text", "kept") == [
        (2, "AB", True),
        (3, "AB", False),
    ]


def test_metrics_match_reference_on_edge_case_documents(odd, no_documents):
    def compute_metrics(text: str) -> tuple:
        words = words_of(text)
        lines = list(filter(words_of, text.split("\n")))
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        counts = Counter(ngrams)
        repeated_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
        n_symbols = sum(map(text.count, "#*$%&|<>"))
        return (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )

    result_df = apply_quality_rules(odd)
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert collect_sorted_tuples(result_df, *metric_cols) == sorted(
        compute_metrics(row[1] or "") for row in make_edge_case_documents()
    )
    assert collect_sorted_tuples(
        result_df.filter("text is null"), "kept", "measures"
    ) == [(False, "mine")]
    assert not apply_quality_rules(no_documents).collect()
