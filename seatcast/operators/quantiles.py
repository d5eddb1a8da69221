"""Exact order statistics without a global sort, and binning by the cuts they give."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.operators.frames import collect_bounded, create_local_dataframe
from seatcast.operators.ranking import with_running_totals
from seatcast.operators.sketches import sketch_quantiles

SKETCH_ACCURACY = 10_000
SKETCH_STEPS = 1_000
MAX_SERIES = 20_000
MAX_FETCHED_TALLIES = 200_000
TALLY_ORDER = ("series", "opened", "value")
BRACKET_SCHEMA = (
    "series int, positions array<bigint>, lows array<double>, highs array<double>"
)


class OrderStatistics(NamedTuple):
    """The size of a series and its values at the requested positions."""

    count: int
    values: list


class QuantileBounds(NamedTuple):
    """For each of a series' positions, a narrow range that is known to hold the value there."""

    series: int
    positions: list[int]
    lows: list[float]
    highs: list[float]


def compute_order_statistics(
    cells: DataFrame, positions: Callable[[int], Sequence[int]]
) -> dict[int, OrderStatistics]:
    """The exact values at given positions of each series, in two scans.

    ``cells`` has an integer ``series`` and a numeric ``value``; nulls and NaN are skipped.
    ``positions`` maps a series' size to ascending positions counted from 1. The first scan
    sketches each series and brackets every position within about a thousandth of the values. The
    second counts what lies below each bracket and shuffles only what lies inside it. The sketch
    varies with the partitioning, but the result does not.
    """
    cells = cells.where(F.col("value").isNotNull() & ~F.isnan("value"))
    fractions = [step / SKETCH_STEPS for step in range(1, SKETCH_STEPS)]
    sketches = sketch_quantiles(cells, "series", fractions, SKETCH_ACCURACY)
    counts, brackets = {}, []
    for sketch in collect_bounded(sketches, MAX_SERIES, "series to rank").to_pylist():
        counts[sketch["series"]] = sketch["count"]
        brackets.append(
            _compute_bounds(**sketch, positions=list(positions(sketch["count"])))
        )

    by_series = F.broadcast(
        create_local_dataframe(cells.sparkSession, brackets, BRACKET_SCHEMA)
    )
    width = max((len(own.positions) for own in brackets), default=0)
    tallies = _count_values_in_bounds(cells, by_series, width)
    # A bracket spans at most three steps of the sketch, and has a gap beside it.
    most = sum(
        len(own.lows) * (3 * counts[own.series] / SKETCH_STEPS + 4) for own in brackets
    )
    are_few = most <= MAX_FETCHED_TALLIES
    ranked = (
        _collect_cumulative_counts(tallies)
        if are_few
        else _collect_counts_at_positions(tallies, by_series, width)
    )

    picked = {}
    for series, wanted, _, _ in brackets:
        own = ranked.filter(pc.field("series") == series)
        values = own["value"].take(own["count_running"].to_numpy().searchsorted(wanted))
        if values.null_count:
            raise RuntimeError(
                "The values changed between two scans; checkpoint them first"
            )
        picked[series] = OrderStatistics(counts[series], values.to_pylist())
    return picked


def quantile_cuts(cells: DataFrame, max_bins: int) -> dict[int, OrderStatistics]:
    """Each series' distinct cuts between at most ``max_bins`` equally filled bins."""
    picked = compute_order_statistics(
        cells, lambda n: [i * n // max_bins + 1 for i in range(1, max_bins)]
    )
    return {
        series: OrderStatistics(n, sorted(set(values)))
        for series, (n, values) in picked.items()
    }


def with_bin(
    rows: DataFrame, value: Column, cuts: str, max_cuts: int, name: str
) -> DataFrame:
    """Add the number of entries of the sorted array column ``cuts`` at or below ``value``.

    This is a binary search, unrolled so that it stays inside generated code.
    """
    rows = rows.withColumn(name, F.lit(0))
    for stride in (1 << bit for bit in reversed(range(max_cuts.bit_length()))):
        reaches = F.get(cuts, F.col(name) + (stride - 1)) <= value
        rows = rows.withColumn(name, F.col(name) + F.when(reaches, stride).otherwise(0))
    return rows


def _compute_bounds(
    series: int, count: int, quantiles: list[float], positions: list[int]
) -> QuantileBounds:
    padded = np.array([-np.inf, *quantiles, np.inf])
    shares = np.array(positions) / count
    slack = 2 / SKETCH_ACCURACY + 1 / count
    lows = padded.take(
        np.floor((shares - slack) * SKETCH_STEPS).astype(int), mode="clip"
    )
    highs = padded.take(
        np.ceil((shares + slack) * SKETCH_STEPS).astype(int), mode="clip"
    )
    return QuantileBounds(series, positions, lows.tolist(), highs.tolist())


def _count_values_in_bounds(
    cells: DataFrame, brackets: DataFrame, width: int
) -> DataFrame:
    """A count for each value inside a bracket, and a null-valued one for each gap between them.

    ``opened`` counts the brackets that start at or below a value, so it orders values and gaps.
    """
    level = F.col("value").cast("double")
    located = with_bin(cells.join(brackets, "series"), level, "lows", width, "opened")
    inside = F.when(level <= F.get("highs", F.col("opened") - 1), F.col("value"))
    return located.groupBy("series", "opened", inside.alias("value")).count()


def _collect_cumulative_counts(tallies: DataFrame) -> pa.Table:
    """All tallies in order with their running counts, when they are known to be few."""
    ordered = tallies.toArrow().sort_by([(name, "ascending") for name in TALLY_ORDER])
    running = ordered.to_pandas().groupby("series")["count"].cumsum()
    return ordered.append_column("count_running", pa.array(running))


def _collect_counts_at_positions(
    tallies: DataFrame, brackets: DataFrame, width: int
) -> pa.Table:
    """Only the tally that holds each position, in order and with its running count."""
    order = [F.asc_nulls_last(name) for name in TALLY_ORDER[1:]]
    ranked = with_running_totals(tallies, ["series"], order, ["count"]).join(
        brackets, "series"
    )
    last = F.col("count_running")
    latest_position = F.get("positions", F.col("passed") - 1)
    holders = with_bin(ranked, last, "positions", width, "passed").where(
        latest_position > last - F.col("count")
    )
    return holders.select("series", "value", last).toArrow().sort_by("count_running")
