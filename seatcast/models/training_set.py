"""Labelled training data, quantile-binned and partitioned for the histogram passes."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.models.slices import SLICE_SCHEMA, Slice
from seatcast.operators.matrices import arrow_to_matrix
from seatcast.operators.quantiles import OrderStatistics, quantile_cuts
from seatcast.session import run_concurrently

SLICE_BYTES = 4 << 20
# Per-row state: a sampling hash, a label and two margins.
STATE_BYTES = 25
# A row's role in a subset: training, validation or held-out.
LEARNS, VALIDATES, HOLDS_OUT = range(3)


@dataclass(frozen=True, eq=False)
class Subset:
    """The training rows for one fit, and the bin edges computed from those rows only."""

    condition: Column
    n_rows: int
    cuts: list[np.ndarray]


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """``examples`` has ``row_id``, a 0/1 ``label`` and a ``features`` array with no missing values.

    Each subset holds out the examples it does not train on. ``validation`` has the same columns
    and is used only for early stopping, never to fit bins or trees.
    """

    examples: DataFrame
    features: tuple[str, ...]
    max_bins: int
    subsets: list[Subset]
    validation: DataFrame
    n_examples: int
    n_validation: int

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        max_bins: int,
        conditions: Sequence[Column] = (),
        validation: DataFrame | None = None,
    ) -> TrainingSet:
        """Compute exact bin edges for all subsets at once. Defaults to one subset of all rows."""
        if not features:
            raise ValueError("A forest needs at least one feature")
        conditions = list(conditions) or [F.lit(True)]
        validation = examples.limit(0) if validation is None else validation
        spark = examples.sparkSession
        width = len(features)
        find_cuts = partial(
            quantile_cuts,
            _explode_feature_values(examples, conditions, width),
            max_bins,
        )
        all_stats, *counts = run_concurrently(
            spark, find_cuts, examples.count, validation.count
        )
        subsets = []
        for index, condition in enumerate(conditions):
            stats = [
                all_stats.get(index * width + position, OrderStatistics(0, []))
                for position in range(width)
            ]
            subsets.append(
                Subset(condition, stats[0].count, [np.array(s.values) for s in stats])
            )
        return cls(examples, tuple(features), max_bins, subsets, validation, *counts)

    @cached_property
    def n_slices(self) -> int:
        """The number of slices needed for each to fit in one task."""
        n_rows = self.n_examples + self.n_validation
        row_bytes = len(self.features) + STATE_BYTES
        return max(1, math.ceil(n_rows * row_bytes / SLICE_BYTES))

    def sliced(self, base_margin: float) -> DataFrame:
        """Bin and pack all rows for each subset, using the subset's index as ``model``.

        Each row is shuffled once, regardless of the number of subsets.
        """
        label = F.when(F.col("label").isin(0, 1), F.col("label").cast("int"))

        def with_roles(df: DataFrame, roles: list[Column]) -> DataFrame:
            return df.select(
                F.array(*roles).cast("array<tinyint>").alias("roles"),
                F.xxhash64("row_id").alias("draw"),
                label.otherwise(F.raise_error("Training labels must be 0 or 1")).alias(
                    "label"
                ),
                "features",
            )

        roles = [
            F.when(subset.condition, LEARNS).otherwise(HOLDS_OUT)
            for subset in self.subsets
        ]
        validation_df = with_roles(self.validation, [F.lit(VALIDATES)] * len(roles))
        # Include the input partition ID so that duplicate rows do not all hash to one slice.
        slice_id = F.pmod(F.hash("draw", F.spark_partition_id()), F.lit(self.n_slices))
        df = (
            with_roles(self.examples, roles)
            .union(validation_df)
            .withColumn("part", slice_id)
        )
        shuffled_df = df.repartitionById(self.n_slices, "part")
        cuts = [subset.cuts for subset in self.subsets]
        return shuffled_df.mapInArrow(
            partial(_pack_slices, cuts=cuts, margin=base_margin), SLICE_SCHEMA
        )


def _explode_feature_values(
    examples: DataFrame, conditions: Sequence[Column], width: int
) -> DataFrame:
    """Explode the features into long format, with one ``series`` ID per subset and feature."""
    subset_ids = F.array(
        *(F.when(condition, index) for index, condition in enumerate(conditions))
    )
    df = examples.withColumn("subset", F.explode(subset_ids)).filter(
        F.col("subset").isNotNull()
    )
    value = F.col("value")
    validated = F.when(value.isNotNull() & ~F.isnan(value), value).otherwise(
        F.raise_error("Training features must not be null or NaN; fill them first")
    )
    return df.select(
        "subset", F.posexplode("features").alias("position", "value")
    ).select(
        (F.col("subset") * width + F.col("position")).alias("series"),
        validated.alias("value"),
    )


def _pack_slices(batches, cuts: Sequence[Sequence[np.ndarray]], margin: float):
    by_subset = defaultdict(list)
    for batch in batches:
        slice_id = batch["part"][0].as_py()
        all_roles = np.array(batch["roles"].flatten()).reshape(-1, len(cuts))
        hashes, labels = (np.array(batch[name]) for name in ("draw", "label"))
        for model, roles in enumerate(all_roles.T):
            by_subset[model].append(
                (roles, hashes, labels, _bin_features(batch["features"], cuts[model]))
            )
    for model, chunks in by_subset.items():
        roles, hashes, labels, bins = map(np.hstack, zip(*chunks, strict=True))
        order = roles.argsort(kind="stable")
        margins = np.full(len(roles), margin)
        best_margins = margins[roles == HOLDS_OUT]
        arrays = (
            hashes[roles == LEARNS],
            np.uint8(labels[order]),
            bins[:, order],
            margins,
            best_margins,
        )
        yield Slice(
            model, slice_id, int(np.sum(roles == VALIDATES)), *arrays
        ).to_batch()


def _bin_features(vectors: pa.Array, cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Return bin indices, one row per feature: the number of bin edges at or below each value."""
    matrix = arrow_to_matrix(vectors, len(cuts))
    bin_indices = [
        edges.searchsorted(values, "right") for edges, values in zip(cuts, matrix.T)
    ]
    return np.array(bin_indices, np.uint8)
