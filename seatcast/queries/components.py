"""Truncated SVD queries over the aligned survey features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.models.basis import SvdBasis
from seatcast.models.svd import fit_basis_iteratively
from seatcast.plans import components, screening
from seatcast.plans.districts import TEST_YEAR, TRAIN_YEAR
from seatcast.sources.storage import new_scratch_dir
from seatcast.sources.tables import Tables

REPORTED_RANK = 16
LOOSE_TOLERANCE = 2e-3


def reduce_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project both years onto the training year's basis, with rank chosen by explained variance."""
    matrix = _load_feature_matrix(spark, data_dir)
    basis = components.fit_truncated_basis(matrix)
    basis.save(spark, f"{output_dir or new_scratch_dir(spark, 'reduction')}/basis")
    return components.compute_component_scores(matrix.rows, basis)


def svd_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the singular values and loadings of the training year's first 16 components."""
    basis = components.fit(
        _load_feature_matrix(spark, data_dir), max_rank=REPORTED_RANK
    )
    return components.loadings(spark, basis)


def svd_scree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance at each rank, flagging ranks within the 97.5% threshold."""
    return components.summarize_explained_variance(
        spark, components.fit(_load_feature_matrix(spark, data_dir))
    )


def top_feature_contributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top ten contributing variables per retained component and write them as CSV."""
    contributions_df = components.get_top_contributions(
        spark, components.fit_truncated_basis(_load_feature_matrix(spark, data_dir))
    )
    csv_dir = (
        f"{output_dir or new_scratch_dir(spark, 'reduction')}/top_feature_contributions"
    )
    components.write_contributions(contributions_df, csv_dir)
    return contributions_df


def component_table_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retained component's weight on every survey table, to aid interpretation."""
    basis = components.fit_truncated_basis(_load_feature_matrix(spark, data_dir))
    return components.compute_table_weights(
        basis, Tables(spark, data_dir)["survey_variables"]
    )


def svd_reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's reconstruction error from the retained components, for both years."""
    matrix = _load_feature_matrix(spark, data_dir)
    return components.compute_reconstruction_errors(
        matrix, components.fit_truncated_basis(matrix)
    )


def svd_basis_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of the training year's components after redistricting."""
    return components.compute_component_stability(
        _load_feature_matrix(spark, data_dir), TRAIN_YEAR, TEST_YEAR, REPORTED_RANK
    )


def svd_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 16 components to within 0.1% with the iterative solver for very wide matrices."""
    matrix = _load_feature_matrix(spark, data_dir)
    basis = fit_basis_iteratively(
        matrix.of_year(TRAIN_YEAR), matrix.features, REPORTED_RANK, LOOSE_TOLERANCE
    )
    return basis.to_frame(spark).select("component", "singular_value", "loadings")


def svd_add_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the training year's SVD, then update it incrementally from only the test year's rows."""
    matrix = _load_feature_matrix(spark, data_dir)
    decomposition_dir = (
        f"{output_dir or new_scratch_dir(spark, 'reduction')}/decomposition"
    )
    decomposition = components.IncrementalDecomposition(spark, decomposition_dir)
    for year in (TRAIN_YEAR, TEST_YEAR):
        decomposition.add(matrix, year)
    basis = decomposition.basis(REPORTED_RANK)
    n_rows = F.lit(basis.n_rows).cast("bigint").alias("n_rows")
    return basis.to_frame(spark).select("component", n_rows, "singular_value", "ratio")


def project_new_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project new records onto the saved basis and quarantine incomplete ones."""
    base_dir = output_dir or new_scratch_dir(spark, "projection")
    components.fit_truncated_basis(_load_feature_matrix(spark, data_dir)).save(
        spark, f"{base_dir}/basis"
    )
    records_df = Tables(spark, data_dir)["survey_records"]
    basis = SvdBasis.load(spark, f"{base_dir}/basis")
    return components.project_records(records_df, basis, f"{base_dir}/quarantine")


def _load_feature_matrix(spark: SparkSession, data_dir: str) -> screening.FeatureMatrix:
    return screening.align_features(
        Tables(spark, data_dir).snapshots(TRAIN_YEAR, TEST_YEAR)
    )
