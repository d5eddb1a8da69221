"""Check that each query with reference SQL returns the same rows as that SQL does in DuckDB."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from seatcast import queries
from tests.support import assert_same_rows, connect_duckdb


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{queries.get_queries_by_name()[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


@pytest.mark.parametrize(
    "name", [name for name in queries.get_queries_by_name() if get_reference_sql(name)]
)
def test_query_matches_reference_sql(spark, folder, name):
    expected = connect_duckdb(folder).sql(get_reference_sql(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(
        queries.get_queries_by_name()[name](spark, folder).toArrow(), expected
    )
