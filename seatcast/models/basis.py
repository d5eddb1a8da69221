"""Fitted truncated SVD basis: rank selection, projection, explained variance and persistence."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions.columns import constant_array
from seatcast.functions.numbers import nan_to_null
from seatcast.operators.frames import collect_bounded, create_local_dataframe
from seatcast.operators.matrices import arrow_to_matrix, map_vectors
from seatcast.sources import storage

VARIANCE_SHARE = 0.975
MAX_RANK = 64
MAX_LOADINGS = 5_000_000
NEGLIGIBLE_SINGULAR_VALUE = 1e-6
NEGLIGIBLE_SPREAD = 1e-12


@dataclass(frozen=True, eq=False)
class SvdBasis:
    """Right singular vectors of an uncentred, unscaled matrix, one per row of ``components``.

    ``ratios`` holds the explained variance ratios: each component's score variance divided by the
    total feature variance. Because the matrix is not centred, they are not necessarily in
    descending order. They are NaN if all features are constant.
    """

    features: tuple[str, ...]
    n_rows: int
    components: np.ndarray
    singular_values: np.ndarray
    ratios: np.ndarray

    @classmethod
    def empty(cls, features: Sequence[str]) -> SvdBasis:
        """Return a rank-0 basis for a matrix with no rows or no features."""
        return cls(
            tuple(features), 0, np.zeros((0, len(features))), np.zeros(0), np.zeros(0)
        )

    @classmethod
    def from_decomposition(
        cls,
        features: Sequence[str],
        n_rows: int,
        vectors: np.ndarray,
        singular_values: np.ndarray,
        score_variances: np.ndarray,
        total_variance: float,
    ) -> SvdBasis:
        """Build a basis from an SVD, dropping components with negligible singular values.

        Signs are normalized so that each component's largest-magnitude loading is positive.
        """
        sigma_max = singular_values[0]
        rank = max(
            1, int(np.sum(singular_values > NEGLIGIBLE_SINGULAR_VALUE * sigma_max))
        )
        dominant_loadings = vectors[
            np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)
        ]
        has_variance = np.sqrt(total_variance * n_rows) > NEGLIGIBLE_SPREAD * sigma_max
        ratios = score_variances / (total_variance if has_variance else np.nan)
        components = vectors * np.sign(dominant_loadings)[:, None]
        return cls(tuple(features), n_rows, components, singular_values, ratios).head(
            rank
        )

    @classmethod
    def from_loadings(cls, loadings_df: DataFrame) -> SvdBasis:
        """Build a basis from external ``component``, ``variable`` and ``loading`` rows."""
        df = loadings_df.select(
            "component", F.lower("variable").alias("variable"), "loading"
        )
        loadings_pdf = collect_bounded(df, MAX_LOADINGS, "loadings").to_pandas()
        table = loadings_pdf.pivot(
            index="component", columns="variable", values="loading"
        )
        if list(table.index) != list(range(1, len(table) + 1)) or table.isna().any(
            axis=None
        ):
            raise ValueError(
                "A basis needs components 1, 2, ... that all have the same variables"
            )
        nans = np.full(len(table), np.nan)
        return cls(
            tuple(table.columns), 0, np.ascontiguousarray(table, float), nans, nans
        )

    @property
    def rank(self) -> int:
        return len(self.components)

    @property
    def fingerprint(self) -> str:
        """Hash of the features and components, used to identify the basis a model was fitted on."""
        return hashlib.sha256(
            repr(self.features).encode() + self.components.tobytes()
        ).hexdigest()

    def head(self, rank: int) -> SvdBasis:
        """Truncate to the first ``rank`` components. Lowering the rank never requires a refit."""
        return replace(
            self,
            components=self.components[:rank],
            singular_values=self.singular_values[:rank],
            ratios=self.ratios[:rank],
        )

    def explaining(self, max_ratio: float = VARIANCE_SHARE) -> SvdBasis:
        """Truncate to a cumulative explained variance ratio of at most ``max_ratio``.

        The first component is always kept.
        """
        return self.head(max(1, int(np.sum(np.cumsum(self.ratios) <= max_ratio))))

    def scores(self, vectors: Column) -> Column:
        """Project each vector onto the components."""
        components = self.components
        # Unlike a blocked matmul, einsum's rounding does not depend on a row's position in a batch.
        return map_vectors(
            vectors,
            len(self.features),
            lambda batch: np.einsum("nd,kd->nk", batch, components),
        )

    def lengths(self, vectors: Column) -> Column:
        """Return each vector's L2 norm and the norm of its reconstruction residual, as a pair."""
        components = self.components

        def compute_norms(batch: np.ndarray) -> np.ndarray:
            norm = np.linalg.norm(batch, axis=1)
            residual = np.linalg.norm(batch - batch @ components.T @ components, axis=1)
            return np.column_stack([norm, np.minimum(residual, norm)])

        return map_vectors(vectors, len(self.features), compute_norms)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per component, numbered from 1, with its loadings as an array."""
        columns = (
            self.singular_values,
            self.ratios,
            np.cumsum(self.ratios),
            self.components,
        )
        df = create_local_dataframe(
            spark,
            zip(range(1, self.rank + 1), *columns, strict=True),
            "component int, singular_value double, ratio double, cumulative double, "
            "loadings array<double>",
        )
        return df.withColumns(
            {c: nan_to_null(F.col(c)) for c in ("ratio", "cumulative")}
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return the loadings in long format, with one row per component and feature."""
        long_df = self.to_frame(spark).select(
            "*", F.posexplode("loadings").alias("at", "loading")
        )
        feature = F.get(constant_array(self.features), F.col("at")).alias("feature")
        return long_df.select("component", feature, "singular_value", "loading")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the components, then a manifest with the feature names."""
        storage.write_table(self.to_frame(spark).coalesce(1), path)
        manifest = {"features": self.features, "n_rows": self.n_rows, "rank": self.rank}
        storage.write_manifest(spark, path, manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SvdBasis:
        """Load a saved basis, raising an error if the manifest or any component is missing."""
        manifest = storage.read_manifest(spark, path)
        features = tuple(manifest["features"])
        rank = manifest["rank"]
        table = collect_bounded(spark.read.parquet(path), rank, "stored components")
        if table.num_rows != rank:
            raise storage.IncompleteOutputError(
                f"{path} has lost some of its components"
            )
        table = table.sort_by("component")
        return cls(
            features,
            manifest["n_rows"],
            arrow_to_matrix(table["loadings"].combine_chunks(), len(features)),
            table["singular_value"].to_numpy(),
            table["ratio"].to_numpy(),
        )
