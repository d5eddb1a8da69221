"""Predefined reports and jobs over a directory of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
output also take an ``output_dir``, which defaults to a new directory under the session's
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with DuckDB reference
implementations of the queries that SQL can express, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from seatcast.queries import (
    components,
    evaluation,
    features,
    outcomes,
    polls,
    scoring,
    snapshots,
    streams,
    survey,
    training,
    workflows,
)

# Listed in workflow order.
QUERY_MODULES = (
    survey,
    snapshots,
    components,
    outcomes,
    polls,
    features,
    training,
    scoring,
    evaluation,
    workflows,
    streams,
)


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by function name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
