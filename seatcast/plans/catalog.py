"""Selection of the survey variables to request."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.operators.frames import collect_bounded
from seatcast.operators.joins import broadcast_if_small

# Companion variables containing this letter are annotations, which hold text rather than numbers.
ANNOTATION_PATTERN = "A"
MAX_REQUESTED_VARIABLES = 1_000_000


def build_variable_list(
    catalog_df: DataFrame,
    requested_tables_df: DataFrame,
    skip_pattern: str = ANNOTATION_PATTERN,
) -> DataFrame:
    """List the requested tables' catalog entries and companion variables, without deduplicating.

    Companions matching ``skip_pattern`` are excluded. The default therefore drops all companions
    of a table with an A in its ID; pass ``"A$"`` to drop only the annotations.
    """
    entries_df = catalog_df.join(
        broadcast_if_small(requested_tables_df), "table_id", "left_semi"
    )
    companions = F.filter(
        F.split(F.coalesce("attributes", F.lit("")), ","),
        lambda attribute: (attribute != "") & ~attribute.rlike(skip_pattern),
    )
    indexed_names = F.posexplode(F.concat(F.array("name"), companions)).alias(
        "place", "variable"
    )
    origin = F.when(F.col("place") == 0, "catalog").otherwise("companion")
    variables_df = entries_df.select("year", "table_id", indexed_names)
    return variables_df.select("year", "table_id", "variable", origin.alias("origin"))


def get_requested_variables(
    catalog_df: DataFrame, requested_tables_df: DataFrame
) -> dict[int, list[str]]:
    """Return each year's sorted, distinct variable names, which are the columns of its snapshot."""
    variables_df = (
        build_variable_list(catalog_df, requested_tables_df)
        .select("year", "variable")
        .distinct()
    )
    collected = collect_bounded(
        variables_df, MAX_REQUESTED_VARIABLES, "requested variables"
    )
    variables_by_year = defaultdict(list)
    for row in collected.sort_by("variable").to_pylist():
        variables_by_year[row["year"]].append(row["variable"])
    return dict(variables_by_year)
