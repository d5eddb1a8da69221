"""Distributed truncated SVD of a tall matrix, given as a DataFrame with a ``features`` array.

Up to about a thousand features, one pass builds the matrix's triangular factor (tall-skinny QR;
Demmel, Grigori, Hoemmen and Langou, 2012). The factor grows quadratically with the width, so wider
matrices use a block Krylov iteration (Musco and Musco, 2015), whose state grows only linearly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from seatcast.models.basis import MAX_RANK, SvdBasis
from seatcast.operators.frames import collect_bounded, create_local_dataframe
from seatcast.operators.matrices import arrow_to_matrix
from seatcast.operators.reduction import reduce_matrix
from seatcast.sources import storage

MAX_FACTORED_WIDTH = 1024
TIGHT_TOLERANCE = 1e-9
ROUNDING_NOISE = 1e-13
OVERSAMPLING = 16
BLOCKS_BEFORE_RESTART = 12
MAX_PASSES = 200


def fit_basis(
    df: DataFrame,
    features: Sequence[str],
    max_rank: int = MAX_RANK,
    share: float | None = None,
) -> SvdBasis:
    """Fit the leading components, choosing the solver by the number of features.

    If ``share`` is set, keep only components up to that cumulative explained variance ratio.
    """
    if len(features) > MAX_FACTORED_WIDTH:
        basis = fit_basis_iteratively(df, features, max_rank, TIGHT_TOLERANCE, share)
    else:
        basis = MatrixFactor.of(df, features).basis(max_rank)
    return basis if share is None else basis.explaining(share)


@dataclass(frozen=True, eq=False)
class MatrixFactor:
    """The triangular factor R in the QR decomposition of ``[1 | X]``, sufficient for an SVD of X.

    Because of the column of ones, R's first row encodes the row count and the column means, and the
    remaining rows factor the centred matrix. Factors of separate row sets merge exactly.
    """

    features: tuple[str, ...]
    triangle: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> MatrixFactor:
        """Factor a matrix in one pass."""
        n_cols = len(features) + 1
        r_factor = reduce_matrix(
            df.select("features"),
            len(features),
            _factor_rows,
            _factor_stack,
            8 * n_cols**2,
        )
        return cls(
            tuple(features), np.zeros((0, n_cols)) if r_factor is None else r_factor
        )

    @property
    def n_rows(self) -> int:
        return round(float(np.sum(self.triangle[:, 0] ** 2)))

    def merged(self, other: MatrixFactor) -> MatrixFactor:
        """Return the factor of the two matrices stacked vertically."""
        if other.features != self.features:
            raise ValueError("Only factors over the same features can be merged")
        return MatrixFactor(
            self.features, _factor_stack([self.triangle, other.triangle])
        )

    def basis(self, max_rank: int = MAX_RANK) -> SvdBasis:
        """Compute the matrix's leading components, which equal those of its factor."""
        if not (self.n_rows and self.features):
            return SvdBasis.empty(self.features)
        _, singular_values, vectors = np.linalg.svd(
            self.triangle[:, 1:], full_matrices=False
        )
        centred = self.triangle[1:, 1:] / np.sqrt(self.n_rows)
        return SvdBasis.from_decomposition(
            self.features,
            self.n_rows,
            vectors[:max_rank],
            singular_values[:max_rank],
            score_variances=np.sum((centred @ vectors[:max_rank].T) ** 2, axis=0),
            total_variance=np.sum(centred**2),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        df = create_local_dataframe(
            spark, enumerate(self.triangle), "row int, entries array<double>"
        )
        storage.write_table(df.coalesce(1), path)
        storage.write_manifest(spark, path, {"features": self.features})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MatrixFactor:
        features = tuple(storage.read_manifest(spark, path)["features"])
        n_cols = len(features) + 1
        table = collect_bounded(
            spark.read.parquet(path), n_cols, "rows in the stored factor"
        )
        return cls(
            features,
            arrow_to_matrix(table.sort_by("row")["entries"].combine_chunks(), n_cols),
        )


def fit_basis_iteratively(
    df: DataFrame,
    features: Sequence[str],
    rank: int,
    tolerance: float,
    share: float | None = None,
) -> SvdBasis:
    """Fit the leading components in a few passes, without building a features-by-features matrix.

    Iterates until each component's residual, as an eigenvector of X'X, is at most ``tolerance``
    times its squared singular value. If ``share`` is set, the basis ends at the first component
    past that explained variance ratio, so no passes are spent on slowly converging noise.
    """
    width = len(features)
    features_df = df.select("features").persist()

    def multiply_gram(block: np.ndarray) -> np.ndarray:
        return reduce_matrix(
            features_df, width, lambda rows: rows.T @ (rows @ block), sum, block.nbytes
        )

    try:
        moments = column_moments(features_df, width)
        if moments is None or not width:
            return SvdBasis.empty(features)
        return fit_basis_from_gram(
            multiply_gram, moments, features, rank, tolerance, share
        )
    finally:
        features_df.unpersist()


def fit_basis_from_gram(
    multiply_gram: Callable[[np.ndarray], np.ndarray],
    moments: np.ndarray,
    features: Sequence[str],
    rank: int,
    tolerance: float,
    share: float | None = None,
) -> SvdBasis:
    """Fit a basis from a function that multiplies X'X by a block and X's ``column_moments``."""
    n_rows = int(moments[0, 0])
    means = moments[1]
    variances = moments[2]
    for eigvals, components, errors in _iter_eigenpair_estimates(
        multiply_gram, len(features), rank
    ):
        score_variances = np.maximum(eigvals / n_rows - (components @ means) ** 2, 0)
        basis = SvdBasis.from_decomposition(
            features,
            n_rows,
            components,
            np.sqrt(eigvals),
            score_variances,
            variances.sum(),
        )
        n_components = rank if share is None else basis.explaining(share).rank + 1
        if np.all(errors[:n_components] <= tolerance * eigvals[:n_components]):
            return basis.head(n_components)
    raise ArithmeticError(
        f"The decomposition did not settle within {MAX_PASSES} passes"
    )


def column_moments(df: DataFrame, width: int) -> np.ndarray | None:
    """Return the per-column count, mean and variance as three rows, or None for empty input."""
    return reduce_matrix(df, width, _moments, pooled_moments, 24 * (width + 1))


def pooled_moments(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Merge the ``column_moments`` of several row sets."""
    counts, means, variances = np.stack(parts, axis=1)
    count = counts.sum(axis=0)
    mean = (counts * means).sum(axis=0) / count
    return np.stack(
        [count, mean, (counts * (variances + (means - mean) ** 2)).sum(axis=0) / count]
    )


def _iter_eigenpair_estimates(
    multiply: Callable[[np.ndarray], np.ndarray], dim: int, rank: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield successive estimates of the leading eigenvalues, eigenvectors and residual norms.

    Each iteration expands the subspace with the residuals of its leading Ritz vectors and calls
    ``multiply`` once.
    """
    block_size = min(dim, rank + OVERSAMPLING)
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((dim, block_size))).Q
    subspace = image = np.zeros((dim, 0))
    for _ in range(MAX_PASSES):
        subspace = np.hstack([subspace, block])
        image = np.hstack([image, multiply(block)])
        eigvals, rotation = np.linalg.eigh(subspace.T @ image)
        eigvals = np.maximum(eigvals[::-1], 0)
        rotation = rotation[:, ::-1]
        if subspace.shape[1] >= BLOCKS_BEFORE_RESTART * block_size:
            rotation = rotation[:, : subspace.shape[1] // 2]
        subspace = subspace @ rotation
        image = image @ rotation

        residuals = (
            image[:, :block_size] - subspace[:, :block_size] * eigvals[:block_size]
        )
        residual_norms = np.linalg.norm(residuals, axis=0)
        unconverged = (residual_norms > ROUNDING_NOISE * eigvals[0]) & (
            subspace.shape[1] < dim
        )
        yield eigvals[:rank], subspace[:, :rank].T, (residual_norms * unconverged)[
            :rank
        ]
        directions = residuals[:, unconverged] / residual_norms[unconverged]
        block = np.linalg.qr(np.hstack([subspace, directions])).Q[
            :, subspace.shape[1] :
        ]


def _moments(rows: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.full(rows.shape[1], len(rows)), rows.mean(axis=0), rows.var(axis=0)]
    )


def _factor_rows(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.column_stack([np.ones(len(rows)), rows]), mode="r")


def _factor_stack(triangles: list[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.vstack(triangles), mode="r")
