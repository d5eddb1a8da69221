"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it and comparisons do not rank it highest."""
    return F.when(~F.isnan(value), value)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def format_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Format a ratio of non-negative integers to ``places`` decimals, rounding half to even.

    Rounding uses integer arithmetic, because a tie such as 0.615 is not exactly representable as
    a double. Returns null if the denominator is zero.
    """
    scale_factor = 10**places
    scaled = numerator.cast("decimal(30,0)") * scale_factor
    divisor = F.when(denominator != 0, denominator.cast("decimal(30,0)"))
    quotient = F.call_function("div", scaled, divisor)
    midpoint_diff = 2 * (scaled % divisor) - divisor
    rounded = quotient + flag(
        (midpoint_diff > 0) | ((midpoint_diff == 0) & (quotient % 2 == 1))
    )
    return (rounded / scale_factor).cast(f"decimal(18,{places})").cast("string")
