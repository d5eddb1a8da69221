"""Queries that screen, align, profile and export the wide survey snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatcast.operators.packing import unpack_table
from seatcast.plans import screening, snapshot_files
from seatcast.plans.districts import TEST_YEAR, TRAIN_YEAR
from seatcast.sources.csv_files import write_csv
from seatcast.sources.storage import new_scratch_dir
from seatcast.sources.tables import Tables, snapshot_name


def feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the usable variables in each snapshot: those with no missing or negative values."""
    return screening.screen_features(_load_snapshots(spark, data_dir))


def feature_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each variable's index in the feature vector, or the reason it was excluded."""
    return screening.build_alignment_report(_load_snapshots(spark, data_dir))


def aligned_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write district feature vectors for both years using the same screened variables."""
    output_path = f"{output_dir or new_scratch_dir(spark, 'aligned')}/feature_matrix"
    return (
        screening.align_features(_load_snapshots(spark, data_dir))
        .save(output_path)
        .rows
    )


def screen_blocking_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find districts whose invalid values exclude variables, to help prioritize refetches."""
    return screening.find_blocking_districts(_load_snapshots(spark, data_dir))


def feature_variance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's share of the unscaled variance and its mean drift between years."""
    matrix = screening.align_features(_load_snapshots(spark, data_dir))
    return screening.compute_variance_shares(matrix, TRAIN_YEAR, TEST_YEAR)


def state_variable_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each variable by state and year, excluding missing values and negative sentinels."""
    return screening.compute_state_means(_load_snapshots(spark, data_dir))


def variable_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles for every variable in each snapshot."""
    return screening.compute_variable_percentiles(_load_snapshots(spark, data_dir))


def missing_value_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill and flag missing values in the test-year snapshot instead of dropping variables."""
    snapshot = Tables(spark, data_dir).snapshot(TEST_YEAR)
    return screening.impute_with_missing_indicators(snapshot, keep=["geo_id", "name_e"])


def snapshot_csv_inferred_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the training-year snapshot as CSV and profile its inferred types and value ranges."""
    output_path = (
        f"{output_dir or new_scratch_dir(spark, 'export')}/snapshot_{TRAIN_YEAR}.csv"
    )
    write_csv(
        unpack_table(Tables(spark, data_dir)[snapshot_name(TRAIN_YEAR)]), output_path
    )
    return snapshot_files.profile_csv(spark, output_path)


def snapshot_export_windows_1252(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the test-year snapshot as Windows-1252 CSV and flag area names altered by encoding."""
    output_path = f"{output_dir or new_scratch_dir(spark, 'export')}/snapshot_{TEST_YEAR}_windows_1252"
    snapshot = Tables(spark, data_dir)[snapshot_name(TEST_YEAR)]
    return snapshot_files.export_windows_1252(snapshot, output_path)


def _load_snapshots(spark: SparkSession, data_dir: str) -> screening.Snapshots:
    return Tables(spark, data_dir).snapshots(TRAIN_YEAR, TEST_YEAR)
