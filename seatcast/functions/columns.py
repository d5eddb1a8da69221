"""Multi-column expressions, each built in a single call regardless of the table's width."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so it is safe in SQL, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def double_array(names: Sequence[str]) -> Column:
    """The named columns, in order, as one ``array<double>``."""
    casts = ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in names)
    return F.expr(f"CAST(array({casts}) AS ARRAY<DOUBLE>)")


def non_missing_values(values: Column) -> Column:
    """Remove null and NaN elements from an array."""
    return F.array_compact(F.array_remove(values, math.nan))


def constant_array(values: Sequence, element_type: str = "string") -> Column:
    """Build a literal array, which Spark constant-folds during query planning."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
