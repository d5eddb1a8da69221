"""Learn which parts of each site are worth crawling, using a tree of URL path templates.

The tree is built one level at a time, for all hosts at once. Numbers and long hex ids are replaced
with wildcards up front, and infrequent segments also become wildcards. Branches whose labels do
not differ significantly from their largest sibling's are merged into it, including their subtrees.
Every step aggregates counts before the shuffle, so a large host never ends up in one partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm.model_store import load_model, save_model
from seatcast.llm.shards import checkpoint_and_release
from seatcast.llm.urls import (
    ALLOW,
    BLOCK,
    extract_host,
    find_matching_rule,
    extract_path,
)
from seatcast.operators.frames import require_columns
from seatcast.operators.joins import broadcast_if_small

WILDCARD, ANY_DEEPER = "*", "**"
# Prefix for a branch that siblings were merged into. URL paths never contain this character.
MERGED_SEGMENT = "#"
VARIABLE_PATTERN = r"[0-9a-fA-F]{8,}+(?:-[0-9a-fA-F]{4,}+){0,4}|[0-9]++"
COUNT_COLUMNS = ("pages", "labelled", "good")
NODE_KEYS = ["host", "template"]


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for ``TemplateTree``.

    A segment needs ``min_pages`` pages to form a branch, and a z-score above ``min_z`` to avoid
    being merged. Segments beyond ``max_depth`` collapse into a single wildcard. A template's purity
    is its fraction of good labels, smoothed toward the host's purity with ``prior_labels``
    pseudo-counts. Host purity is in turn smoothed toward the overall purity.
    """

    min_pages: int = 5
    min_z: float = 3.0
    max_depth: int = 6
    prior_labels: float = 2.0
    min_purity: float = 0.5


DEFAULT_SETTINGS = TreeSettings()


@dataclass(frozen=True)
class TemplateTree:
    """A fitted URL template tree with per-template, per-host and overall purity scores.

    Each table in ``levels`` maps a template and a path segment to the child template.
    """

    levels: Sequence[DataFrame]
    templates: DataFrame
    hosts: DataFrame
    overall_purity: float
    settings: TreeSettings

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        is_good: Column,
        settings: TreeSettings = DEFAULT_SETTINGS,
    ) -> TemplateTree:
        """Fit the tree on every ``url``. ``is_good`` may be null; with no labels, purity is 1."""
        require_columns(pages, ["url"], "pages")
        parsed_urls = pages.select(
            *_start(settings), F.explode(F.array(is_good)).alias("label")
        )
        path_counts = parsed_urls.groupBy(*NODE_KEYS, "segments").agg(
            F.count("*").alias("pages"),
            F.count("label").alias("labelled"),
            F.count_if("label").alias("good"),
        )
        paths = checkpoint_and_release(path_counts)
        levels = []
        for depth in range(paths.agg(F.max(F.size("segments"))).first()[0] or 0):
            levels.append(
                broadcast_if_small(
                    checkpoint_and_release(_build_branches(paths, depth, settings))
                )
            )
            paths = checkpoint_and_release(_descend(paths, depth, levels[-1]))

        def smooth_purity(prior: Column | float) -> Column:
            prior_weight = settings.prior_labels
            return F.try_divide(
                F.col("good") + prior_weight * prior, F.col("labelled") + prior_weight
            )

        n_good, n_labelled = paths.agg(F.sum("good"), F.sum("labelled")).first()
        overall_purity = n_good / n_labelled if n_labelled else 1.0
        hosts = _sum_counts(paths, ["host"]).select(
            "host", smooth_purity(overall_purity).alias("host_purity")
        )
        hosts = broadcast_if_small(checkpoint_and_release(hosts))
        templates = _sum_counts(paths, NODE_KEYS).join(hosts, "host")
        templates = templates.select(
            *NODE_KEYS, smooth_purity(F.col("host_purity")).alias("template_purity")
        )
        return cls(
            levels,
            broadcast_if_small(checkpoint_and_release(templates)),
            hosts,
            overall_purity,
            settings,
        )

    def save(self, folder: str) -> None:
        tables = [*self.levels, self.templates, self.hosts]
        settings = asdict(self.settings)
        save_model(
            folder, TemplateTree, tables, purity=self.overall_purity, settings=settings
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TemplateTree:
        tables, metadata = load_model(spark, folder, TemplateTree)
        *levels, templates, hosts = map(broadcast_if_small, tables)
        return cls(
            levels,
            templates,
            hosts,
            metadata["purity"],
            TreeSettings(**metadata["settings"]),
        )

    def judge(
        self, pages: DataFrame, rules: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Allow or block each ``url`` using the longest matching rule, falling back to purity.

        Returns one row per input row, with ``page_id``, ``host``, ``path``, ``rule``, ``verdict``,
        ``template`` and ``purity``. Unseen templates use their host's purity, and unseen hosts use
        the overall purity. Null and malformed URLs share an empty host. Other columns are ignored.
        """
        require_columns(pages, ["page_id", "url"], "pages")
        df = pages.select(
            "page_id", extract_path(F.col("url")).alias("path"), *_start(self.settings)
        )
        for depth, level in enumerate(self.levels):
            df = _descend(df, depth, level)
        remaining_segments = F.slice(
            "segments", len(self.levels) + 1, self.settings.max_depth + 1
        )
        df = df.withColumn("template", F.concat_ws("/", "template", remaining_segments))
        df = df.join(self.templates, NODE_KEYS, "left").join(self.hosts, "host", "left")

        purity = F.coalesce(
            "template_purity", "host_purity", F.lit(self.overall_purity)
        )
        model_verdict = F.when(purity < self.settings.min_purity, BLOCK).otherwise(
            ALLOW
        )
        match = find_matching_rule(F.col("host"), F.col("path"), rules or {})
        return df.select(
            "page_id",
            "host",
            "path",
            match.rule.alias("rule"),
            F.coalesce(match.verdict, model_verdict).alias("verdict"),
            "template",
            purity.alias("purity"),
        )


def _start(settings: TreeSettings) -> list[Column]:
    """Return the initial traversal columns: host, empty root template and normalized segments."""
    normalized_path = F.regexp_replace(
        extract_path(F.col("url")), VARIABLE_PATTERN, WILDCARD
    )
    truncated_path = F.regexp_replace(
        normalized_path,
        f"(?s)^((?:/++[^/]++){{{settings.max_depth}}})/++.+",
        f"$1/{ANY_DEEPER}",
    )
    segments = F.array_remove(F.split(truncated_path, "/"), "").alias("segments")
    return [
        extract_host(F.col("url")).alias("host"),
        F.lit("").alias("template"),
        segments,
    ]


def _sum_counts(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))


def _build_branches(paths: DataFrame, depth: int, settings: TreeSettings) -> DataFrame:
    """Map each node's frequent ``segment`` values, and the wildcard, to a ``child`` node."""
    deeper_paths = paths.filter(F.size("segments") > depth)
    segment_counts = _sum_counts(
        deeper_paths, [*NODE_KEYS, F.col("segments")[depth].alias("segment")]
    )
    segment_or_wildcard = F.when(
        F.col("pages") >= settings.min_pages, F.col("segment")
    ).otherwise(WILDCARD)
    branches = checkpoint_and_release(
        _sum_counts(segment_counts, [*NODE_KEYS, segment_or_wildcard.alias("segment")])
    )

    largest_branch = F.max(F.struct("labelled", "pages", "segment", "good")).alias(
        "main"
    )
    nodes = checkpoint_and_release(
        branches.groupBy(*NODE_KEYS).agg(largest_branch, F.count("*").alias("siblings"))
    )
    main_branch = F.col("main")
    n_labelled = F.col("labelled")
    n_good = F.col("good")
    pooled_rate = (n_good + main_branch.good) / (n_labelled + main_branch.labelled)
    variance = (
        pooled_rate * (1 - pooled_rate) * (1 / n_labelled + 1 / main_branch.labelled)
    )
    rate_diff = n_good / n_labelled - main_branch.good / main_branch.labelled
    is_significant = F.when(
        n_labelled > 0, rate_diff * rate_diff > settings.min_z**2 * variance
    ).otherwise(False)
    child = F.when(is_significant | (F.col("siblings") == 1), F.col("segment"))
    child = child.otherwise(F.concat(F.lit(MERGED_SEGMENT), main_branch.segment))
    joined = branches.join(broadcast_if_small(nodes), NODE_KEYS)
    return joined.select(*NODE_KEYS, "segment", child.alias("child"))


def _descend(df: DataFrame, depth: int, level: DataFrame) -> DataFrame:
    """Advance each path one level along its segment's branch, falling back to the wildcard."""
    fallback = (
        level.filter(F.col("segment") == WILDCARD)
        .drop("segment")
        .toDF(*NODE_KEYS, "other")
    )
    with_segment = df.withColumn("segment", F.get("segments", depth))
    joined = with_segment.join(level, [*NODE_KEYS, "segment"], "left").join(
        fallback, NODE_KEYS, "left"
    )
    child = F.when(
        F.col("segment").isNotNull(), F.coalesce("child", "other", F.lit(WILDCARD))
    )
    return joined.withColumn("template", F.concat_ws("/", "template", child)).select(
        *df.columns
    )
