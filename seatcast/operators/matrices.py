"""Executor-side linear algebra on Arrow batches of equal-length arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def arrow_to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a batch of equal-length arrays to a matrix. Null entries become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def map_vectors(
    vectors: Column, width: int, func: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """An ``array<double>`` column computed a batch at a time by a matrix-to-matrix function."""

    def transform_batch(batch):
        return matrix_to_arrow(func(arrow_to_matrix(batch, width)))

    return F.arrow_udf(transform_batch, "array<double>")(vectors)
