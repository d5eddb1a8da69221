"""Test source mixing: target allocation, deviation from targets and unbiased document sampling."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from seatcast.llm import mixing
from seatcast.llm.mixing import cyclic_weights, fixed_weights, mix, plan_mix
from tests.llm.corpora import make_edge_case_documents
from tests.support import get_physical_plan, collect_sorted_tuples


@pytest.fixture
def sources(frame):
    """Return a factory that builds a documents DataFrame from a list of word counts per source."""

    def build_documents(sizes_by_source: dict[str | None, list[int]]):
        rows = [
            (source, "w " * size)
            for source, sizes in sizes_by_source.items()
            for size in sizes
        ]
        rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
        return frame("doc_id bigint, source string, text string", rows_with_ids)

    return build_documents


def test_excess_is_redistributed_until_no_source_exceeds_cap(sources):
    # The weights are 1, 2, 3 and 1. Capping "é" at 30 raises "a" from 286 to above its cap of 360.
    documents_df = sources({"B": [470], "a": [120], "é": [10], None: [400]})
    plan_df = plan_mix(documents_df, cyclic_weights([1, 2, 3]))
    assert collect_sorted_tuples(plan_df, "source", "target", "copies") == [
        (None, 305, 1),
        ("B", 305, 1),
        ("a", 360, 3),
        ("é", 30, 3),
    ]


def test_unweighted_sources_are_excluded_even_if_budget_is_unmet(sources):
    plan_df = plan_mix(
        sources({"a": [10], "b": [90], None: [5]}), fixed_weights({"a": 1, None: 9})
    )
    assert collect_sorted_tuples(plan_df, "source", "target", "copies") == [
        (None, 15, 3),
        ("a", 30, 3),
        ("b", 0, 0),
    ]


def test_deep_tree_meets_targets_regardless_of_partitioning(sources, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rng = random.Random(0)
    doc_counts = {"hot": 1_500, "warm": 500, "cold": 3}
    documents_df = sources(
        {name: rng.choices(range(40), k=n) for name, n in doc_counts.items()}
    )
    plan_df, repartitioned_plan_df = (
        plan_mix(df, cyclic_weights([1, 2, 3]), share=0.9)
        for df in (documents_df, documents_df.repartition(7))
    )
    assert collect_sorted_tuples(plan_df) == collect_sorted_tuples(
        repartitioned_plan_df
    )
    assert not re.findall("Python|Arrow|Pandas", get_physical_plan(plan_df))
    for _, group in plan_df.toPandas().query("size > 0").groupby("source"):
        assert (
            group["copies"] - group["target"] / group["source_size"]
        ).abs().max() < 1
        assert (
            abs(group["copies"] @ group["size"] - group["target"].iloc[0])
            <= group["size"].max() / 2
        )


def test_sampling_rate_is_independent_of_document_length(sources):
    documents_df = sources({"only": [1, 5, 50] * 3_000})
    first_plan_df, second_plan_df = (
        plan_mix(documents_df, cyclic_weights([1]), share=0.3, seed=n) for n in (1, 2)
    )
    sampling_rates = dict(
        collect_sorted_tuples(first_plan_df.groupBy("size").avg("copies"))
    )
    assert sampling_rates == pytest.approx({1: 0.3, 5: 0.3, 50: 0.3}, abs=0.03)
    assert collect_sorted_tuples(
        first_plan_df, "doc_id", "copies"
    ) != collect_sorted_tuples(second_plan_df, "doc_id", "copies")


def test_mix_replicates_edge_case_rows_as_planned_and_preserves_columns(
    odd, no_documents
):
    plan_df, mixed_df = (
        transform(odd, cyclic_weights([1, 2, 3])) for transform in (plan_mix, mix)
    )
    assert plan_df.count() == len(make_edge_case_documents())
    assert plan_df.where("size = 0 and copies > 0").isEmpty()
    planned_counts_df = (
        plan_df.where("copies > 0").groupBy("doc_id").agg(F.sum("copies"))
    )
    assert collect_sorted_tuples(
        mixed_df.groupBy("doc_id").count()
    ) == collect_sorted_tuples(planned_counts_df)
    assert mixed_df.distinct().exceptAll(odd).isEmpty()
    assert not mix(no_documents, cyclic_weights([1])).collect()
