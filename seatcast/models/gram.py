"""Gram matrix (X'X) of a very wide matrix, stored as a table so no process loads it in full.

Its size is independent of the row count of X, and Gram matrices of disjoint row sets are additive.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seatcast.models.basis import SvdBasis
from seatcast.models.svd import (
    TIGHT_TOLERANCE,
    fit_basis_from_gram,
    column_moments,
    pooled_moments,
)
from seatcast.operators.matrices import matrix_to_arrow
from seatcast.operators.reduction import reduce_matrix
from seatcast.sources import storage

STRIP_BYTES = 16 << 20


def save_gram(matrix_df: DataFrame, features: Sequence[str], folder: str) -> None:
    """Write X'X in row strips, one pass per strip, then a manifest with the column moments."""
    spark = matrix_df.sparkSession
    width = len(features)
    vectors_df = matrix_df.select("features").persist()
    strip_names = []
    try:
        moments = column_moments(vectors_df, width)
        rows_per_strip = max(1, STRIP_BYTES // (8 * width))
        for start in range(0, width if moments is not None else 0, rows_per_strip):
            row_indices = np.arange(start, min(start + rows_per_strip, width))
            strip = reduce_matrix(
                vectors_df,
                width,
                partial(_gram_strip, lines=row_indices),
                sum,
                STRIP_BYTES,
            )
            indexed_strip = pa.table(
                {"line": matrix_to_arrow(np.column_stack([row_indices, strip]))}
            )
            strip_names.append(f"lines_{start}")
            storage.write_table(
                spark.createDataFrame(indexed_strip), f"{folder}/{strip_names[-1]}"
            )
    finally:
        vectors_df.unpersist()
    metadata = {
        "strips": strip_names,
        "moments": moments.tolist() if strip_names else None,
    }
    storage.write_manifest(spark, folder, {"features": list(features), **metadata})


def fit_basis_from_stored_grams(
    spark: SparkSession, folders: Sequence[str], rank: int
) -> SvdBasis:
    """Fit a truncated SVD basis from the sum of stored Gram matrices with the same features."""
    manifests = {folder: storage.read_manifest(spark, folder) for folder in folders}
    features = manifests[folders[0]]["features"]
    strip_paths = [
        f"{folder}/{name}"
        for folder, manifest in manifests.items()
        for name in manifest["strips"]
    ]
    if not strip_paths:
        return SvdBasis.empty(features)
    moments = pooled_moments(
        [manifest["moments"] for manifest in manifests.values() if manifest["strips"]]
    )
    gram_df = spark.read.parquet(*strip_paths)

    def multiply_by_gram(block: np.ndarray) -> np.ndarray:
        def multiply_batch(indexed_rows: np.ndarray) -> np.ndarray:
            return indexed_rows[:, 1:].T @ block[indexed_rows[:, 0].astype(int)]

        return reduce_matrix(
            gram_df, len(features) + 1, multiply_batch, sum, block.nbytes
        )

    return fit_basis_from_gram(
        multiply_by_gram, moments, features, rank, TIGHT_TOLERANCE
    )


def _gram_strip(rows: np.ndarray, lines: np.ndarray) -> np.ndarray:
    return rows[:, lines].T @ rows
