"""Dimensionality reduction of the feature matrix, and reports for interpreting the components."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.models import gram, svd
from seatcast.models.basis import MAX_RANK, VARIANCE_SHARE, SvdBasis
from seatcast.models.svd import MatrixFactor, fit_basis
from seatcast.operators.frames import create_local_dataframe
from seatcast.plans import records
from seatcast.plans.districts import TRAIN_YEAR, covered, filter_years
from seatcast.plans.screening import FeatureMatrix
from seatcast.sources import storage
from seatcast.sources.csv_files import write_csv

TOP_FEATURES = 10
LOADING_DECIMALS = 9
NEGLIGIBLE_LOADING = 1e-10
NEGLIGIBLE_WEIGHT = 1e-18


def fit(
    matrix: FeatureMatrix, year: int = TRAIN_YEAR, max_rank: int = MAX_RANK
) -> SvdBasis:
    """Fit the leading SVD components on one year's districts."""
    return fit_basis(matrix.of_year(year), matrix.features, max_rank)


def fit_truncated_basis(
    matrix: FeatureMatrix,
    year: int = TRAIN_YEAR,
    variance_share: float = VARIANCE_SHARE,
) -> SvdBasis:
    """Fit as many leading components as together explain at most ``variance_share`` (minimum one)."""
    return fit_basis(matrix.of_year(year), matrix.features, share=variance_share)


def project(df: DataFrame, basis: SvdBasis) -> DataFrame:
    """Replace ``features`` with an array of component ``scores``, preserving the other columns."""
    return df.withColumn("scores", basis.scores(F.col("features"))).drop("features")


def compute_component_scores(df: DataFrame, basis: SvdBasis) -> DataFrame:
    """Return scores in long format, with one row per district, year and component."""
    indexed_scores = F.posexplode_outer("scores").alias("position", "score")
    return (
        project(df, basis)
        .select("year", "geo_id", indexed_scores)
        .filter(F.col("position").isNotNull())
        .select("year", "geo_id", (F.col("position") + 1).alias("component"), "score")
    )


def summarize_explained_variance(spark: SparkSession, basis: SvdBasis) -> DataFrame:
    """Return each component's explained variance and whether rank selection retains it."""
    is_selected = F.col("component") <= basis.explaining().rank
    return basis.to_frame(spark).drop("loadings").withColumn("selected", is_selected)


def loadings(spark: SparkSession, basis: SvdBasis) -> DataFrame:
    """Return all loadings, with floating-point noise set to 0."""
    loading = F.when(F.abs("loading") < NEGLIGIBLE_LOADING, 0.0).otherwise(
        F.col("loading")
    )
    return basis.loadings(spark).withColumn("loading", loading)


def get_top_contributions(
    spark: SparkSession, basis: SvdBasis, top_n: int = TOP_FEATURES
) -> DataFrame:
    """Return each component's ``top_n`` features by absolute loading, with their signed loadings."""
    rank_window = Window.partitionBy("component").orderBy(
        F.round(F.abs("loading"), LOADING_DECIMALS).desc(), "feature"
    )
    ranked_df = basis.loadings(spark).withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked_df.filter(F.col("place") <= top_n).select(
        "component", "place", "feature", F.col("loading").alias("contribution")
    )


def write_contributions(contributions_df: DataFrame, output_dir: str) -> None:
    """Write the small result of ``get_top_contributions`` as a single sorted CSV file."""
    sorted_df = contributions_df.coalesce(1).sortWithinPartitions("component", "place")
    write_csv(
        sorted_df.drop("place").toDF("Component", "Feature", "Contribution"), output_dir
    )


def compute_table_weights(
    basis: SvdBasis, catalog_df: DataFrame, year: int = TRAIN_YEAR
) -> DataFrame:
    """Compute each survey table's weight in each component as the sum of its squared loadings."""
    table_id = F.upper(F.substring_index("feature", "_", 1)).alias("table_id")
    weight = F.sum(F.col("loading") * F.col("loading"))
    weights_df = (
        basis.loadings(catalog_df.sparkSession)
        .groupBy("component", table_id)
        .agg(
            F.count("*").cast("int").alias("n_features"),
            F.when(weight < NEGLIGIBLE_WEIGHT, 0.0).otherwise(weight).alias("weight"),
        )
    )
    concepts_df = (
        filter_years(catalog_df, year)
        .groupBy("table_id")
        .agg(F.min("concept").alias("concept"))
    )
    joined_df = weights_df.join(concepts_df, "table_id", "left")
    return joined_df.select("component", "table_id", "concept", "n_features", "weight")


def compute_reconstruction_errors(matrix: FeatureMatrix, basis: SvdBasis) -> DataFrame:
    """Compute each district's reconstruction error. Return no rows if the basis is empty."""
    df = matrix.rows.filter(F.lit(basis.rank > 0))
    norms_df = df.withColumn("lengths", basis.lengths(F.col("features")))
    norm = F.col("lengths")[0]
    residual = F.col("lengths")[1]
    return norms_df.select(
        "year",
        "geo_id",
        norm.alias("norm"),
        residual.alias("residual"),
        F.try_divide(residual, norm).alias("relative_error"),
    )


def compute_component_stability(
    matrix: FeatureMatrix, base_year: int, later_year: int, rank: int
) -> DataFrame:
    """Return each base component's best later-year match, and its score mean and stddev in both years."""
    base_basis, later_basis = (
        fit(matrix, year, rank) for year in (base_year, later_year)
    )
    similarities = np.abs(base_basis.components @ later_basis.components.T)
    matches_df = create_local_dataframe(
        matrix.rows.sparkSession,
        [
            (component, row.argmax() + 1, row.max())
            for component, row in enumerate(similarities, start=1)
            if len(row)
        ],
        "component int, best_match int, similarity double",
    )
    moments = {}
    for year in (base_year, later_year):
        score = F.when(F.col("year") == year, F.col("score"))
        moments |= {f"mean_{year}": F.avg(score), f"sd_{year}": F.stddev_pop(score)}
    return (
        compute_component_scores(matrix.rows, base_basis)
        .groupBy("component")
        .agg(*(moment.alias(name) for name, moment in moments.items()))
        .join(matches_df, "component", "left")
        .select(*matches_df.columns, *moments)
    )


def project_records(
    raw_df: DataFrame, basis: SvdBasis, quarantine_dir: str
) -> DataFrame:
    """Score each covered district's latest record. Quarantine those with null or negative features."""
    feature_keys = [feature.upper() for feature in basis.features]
    values_df = records.with_values(
        records.usable(records.with_keys_and_status(raw_df)), feature_keys
    )
    latest_df = storage.checkpoint(covered(records.newest(values_df)))
    n_invalid = F.size(F.filter("values", lambda value: value.isNull() | (value < 0)))
    checked_df = latest_df.withColumn("n_lacking", n_invalid)
    storage.write_table(checked_df.filter(F.col("n_lacking") > 0), quarantine_dir)
    valid_df = checked_df.filter(F.col("n_lacking") == 0)
    return compute_component_scores(
        valid_df.withColumnRenamed("values", "features"), basis
    )


class IncrementalDecomposition:
    """A persisted decomposition that is updated one year at a time.

    Each year is stored as a summary whose size is independent of its row count: its triangular
    factor, or a Gram matrix (X'X) table if that factor is too large for one process. Merging either
    kind of summary gives the basis for all rows, so no year's source data is read again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add(self, matrix: FeatureMatrix, year: int) -> bool:
        """Add one year of the matrix. Return False if that year is already stored."""
        folder = f"{self.folder}/year_{year}"
        features_by_folder = self._stored()
        if any(
            features != list(matrix.features)
            for features in features_by_folder.values()
        ):
            raise ValueError(f"The years stored in {self.folder} have other features")
        if storage.find_manifest(self.spark, folder) is not None:
            return False
        if len(matrix.features) > svd.MAX_FACTORED_WIDTH:
            gram.save_gram(matrix.of_year(year), matrix.features, folder)
        else:
            MatrixFactor.of(matrix.of_year(year), matrix.features).save(
                self.spark, folder
            )
        return True

    def basis(self, max_rank: int = MAX_RANK) -> SvdBasis:
        """Compute the SVD basis across all stored years."""
        if not (features_by_folder := self._stored()):
            raise storage.IncompleteOutputError(
                f"No year has been added to {self.folder}"
            )
        if max(map(len, features_by_folder.values())) > svd.MAX_FACTORED_WIDTH:
            return gram.fit_basis_from_stored_grams(
                self.spark, list(features_by_folder), max_rank
            )
        factors = (
            MatrixFactor.load(self.spark, folder) for folder in features_by_folder
        )
        return reduce(MatrixFactor.merged, factors).basis(max_rank)

    def _stored(self) -> dict[str, list[str]]:
        """Return the feature names of each fully written year, keyed by folder."""
        folders = storage.glob(self.spark, f"{self.folder}/year_*")
        manifests = {
            folder: storage.find_manifest(self.spark, folder) for folder in folders
        }
        return {
            folder: manifest["features"]
            for folder, manifest in manifests.items()
            if manifest
        }
