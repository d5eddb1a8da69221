"""URL parsing and matching against manually defined allow/block rules."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatcast.operators.frames import TooLargeError

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
MAX_RULES = 1_000


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return _part(url, 2)


def find_matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null if none match.

    A rule such as ``example.net/en/`` matches that host and its subdomains when the path starts
    with the rule's path prefix. Ties in rule length are broken by the longer host.
    """
    if len(rules) > MAX_RULES:
        raise TooLargeError(f"There are more than {MAX_RULES:,} rules")
    if not all(
        "/" in rule and verdict in (ALLOW, BLOCK) for rule, verdict in rules.items()
    ):
        raise ValueError("A rule is a host with a path, and either allows or blocks")
    match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    ):
        domain, _, path_prefix = rule.partition("/")
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            f"/{path_prefix}"
        )
        result = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        match = match.when(is_match, result)
    return match


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), HOST_AND_PATH_PATTERN, group
    )
