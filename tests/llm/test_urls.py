"""Tests for URL rules and learned URL templates. All sites and pages are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seatcast.llm.page_labels import is_quality_page
from seatcast.llm.queries import URL_RULES
from seatcast.llm.url_templates import TemplateTree, TreeSettings
from tests.llm.corpora import random_words
from tests.support import collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, good boolean"


@pytest.fixture
def pages(frame):
    return lambda rows: frame(
        PAGES_SCHEMA, [(page_id, *row) for page_id, row in enumerate(rows)]
    )


def test_parses_urls_and_applies_longest_matching_rule(pages):
    expected = {
        "http://A.Example.NET/en/X?q=/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net?/en/": ("example.net", "", None, "allow"),
        "ftp://net/a://b\nc": ("net", "/a://b\nc", "net/", "block"),
        "//x://Über.org/fr/#": ("Über.org", "/fr/", "org/fr/", "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://deep.org" + "/x1" * 9_000: ("deep.org", "/x1" * 9_000, None, "allow"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = pages((url, None) for url in expected).withColumn("host", F.lit("mine"))
    tree = TemplateTree.fit(pages_df, F.col("good"), TreeSettings(max_depth=2))
    actual = collect_sorted_tuples(tree.judge(pages_df.union(pages_df), URL_RULES))
    assert [row[1:5] for row in actual[::2]] == list(expected.values())
    assert actual[::2] == actual[1::2]


def test_merges_similar_branches_and_blocks_low_purity_templates(
    pages, as_on_a_cluster
):
    slugs = random_words(0, 40)
    crawl_rows = [
        *((f"http://a.org/news/{n}.html", n % 10 > 0) for n in range(60)),
        *((f"http://a.org/sport/{n}.html", n % 8 > 0) for n in range(40)),
        *((f"http://a.org/tag/{slug}", False) for slug in slugs),
        *((f"http://b.org/tag/{slug}", True) for slug in slugs),
        *((f"http://spam.org/{n}", False) for n in range(20)),
        ("http://b.org/", False),
    ]
    tree = TemplateTree.fit(pages(crawl_rows), F.col("good"))
    expected = {
        "http://a.org/news/777.html": ("/#news/*.html", "allow"),
        "http://a.org/sport/777.html": ("/#news/*.html", "allow"),
        "http://a.org/tag/unheard-of": ("/tag/*", "block"),
        "http://b.org/tag/unheard-of": ("/tag/*", "allow"),
        "http://b.org/": ("", "allow"),
        "http://spam.org/new/and/deep": ("/*/*/deep", "block"),
        "http://new.org/page": ("/*", "allow"),
    }
    verdicts_df = tree.judge(pages((url, None) for url in expected))
    actual = collect_sorted_tuples(
        verdicts_df, "page_id", "template", "verdict", "purity"
    )
    assert [row[1:3] for row in actual] == list(expected.values())
    host_purity = (89 + 2 * 129 / 201) / (140 + 2)
    assert actual[2][3] == pytest.approx(2 * host_purity / (40 + 2))


def test_empty_input_returns_no_verdicts(pages):
    assert not TemplateTree.fit(pages([]), F.col("good")).judge(pages([])).collect()


def test_weak_labels_use_hostname_and_visible_text(frame):
    article_html = (
        "<script>a | b | c</script><nav>x y z</nav><p>A whole <b>sentence</b>.</p>"
    )
    cases = [
        ("http://alphabets.org/", article_html, True),
        ("http://free-bets.org/", article_html, False),
        ("http://a.org/", "<p>BUY&amp;&amp; THIS&amp;&amp; NOW</p><p>Do.</p>", False),
        ("http://a.org/", "<script>never closed", None),
        (None, None, None),
    ]
    pages_df = frame("url string, html string, good boolean", cases)
    assert pages_df.filter(
        ~is_quality_page(F.col("url"), F.col("html")).eqNullSafe(F.col("good"))
    ).isEmpty()
