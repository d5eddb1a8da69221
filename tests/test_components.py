"""Tests for the distributed SVD and its reports, checked against NumPy on the full matrix."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from seatcast.models import gram, svd
from seatcast.models.basis import SvdBasis
from seatcast.operators import reduction
from seatcast.operators.matrices import matrix_to_arrow
from seatcast.plans import screening
from seatcast.plans.components import IncrementalDecomposition
from seatcast.queries import components, snapshots
from seatcast.queries.survey_sql import WITH_RECORDS
from seatcast.sources.tables import Tables
from tests.brute_force import STATES, decompose, build_feature_matrices
from tests.support import (
    copy_tables,
    connect_duckdb,
    get_file_mtimes,
    read_arrow,
    read_pandas,
    collect_sorted_tuples,
)


@pytest.fixture
def years(folder) -> dict[int, pd.DataFrame]:
    return build_feature_matrices(folder)


@pytest.fixture
def fit(spark):
    """Return a helper that fits an SVD basis on a NumPy matrix split across partitions."""

    def fit_matrix(matrix, **options) -> SvdBasis:
        matrix = np.asarray(matrix, float)
        df = spark.createDataFrame(
            pa.table({"features": matrix_to_arrow(matrix)})
        ).repartition(3)
        return svd.fit_basis(df, [f"q{n}" for n in range(matrix.shape[1])], **options)

    return fit_matrix


def to_sorted_pandas(df, *sort_keys: str) -> pd.DataFrame:
    return df.toPandas().sort_values(list(sort_keys), ignore_index=True)


def assert_scores(scores_df, matrix: pd.DataFrame, basis_vectors: np.ndarray) -> None:
    actual = scores_df.toPandas().pivot(
        index=["year", "geo_id"], columns="component", values="score"
    )
    assert list(actual.index) == list(matrix.index)
    assert_allclose(actual, matrix @ basis_vectors.T, rtol=1e-8, atol=1e-6)


class TestDecomposition:
    def test_selects_largest_rank_within_explained_variance_threshold(self, fit):
        basis = fit(np.diag([8, 4, 2, 1]))
        assert_allclose(basis.singular_values, [8, 4, 2, 1])
        assert_allclose(basis.ratios.cumsum(), np.array([64, 80, 84, 85]) / 85)
        assert (basis.explaining().rank, basis.explaining(0.1).rank) == (2, 1)

    def test_matrix_is_not_centred(self, fit):
        basis = fit([[10, 1], [10, -1]])
        assert_allclose(basis.singular_values, np.sqrt([200, 2]))
        assert_allclose(basis.ratios, [0, 1], atol=1e-12)

    def test_identical_rows_yield_one_component_with_nan_variance_ratio(self, fit):
        basis = fit([[3, 4]] * 5)
        assert_allclose(basis.explaining().components, [[0.6, 0.8]])
        assert np.isnan(basis.ratios).all()

    def test_factors_merge_via_tree_reduction(self, fit, monkeypatch):
        monkeypatch.setattr(reduction, "MAX_FETCHED_BYTES", 0)
        monkeypatch.setattr(reduction, "MAX_FAN_IN", 2)
        matrix = np.random.default_rng(0).random((40_000, 5)) * [1, 10, 100, 1e3, 1e4]
        assert_allclose(
            fit(matrix).components, decompose(matrix).components, atol=1e-10
        )

    def test_wide_matrix_matches_numpy(self, fit):
        rng = np.random.default_rng(1)
        signal = (rng.random((436, 40)) * 0.85 ** np.arange(40)) @ rng.random(
            (40, 7378)
        )
        matrix = signal + 0.01 * rng.random(signal.shape)
        basis = fit(matrix, max_rank=24)
        expected = decompose(matrix)
        assert_allclose(basis.singular_values, expected.singular_values[:24], rtol=1e-7)
        assert_allclose(basis.ratios, expected.ratios[:24], rtol=1e-5)
        assert_allclose(fit(matrix, share=0.975).components, expected.kept, atol=1e-7)


class TestReports:
    def test_both_years_are_projected_onto_saved_basis(
        self, spark, folder, years, tmp_path
    ):
        basis_vectors = decompose(years[2020]).kept
        scores_df = components.reduce_dimensions(spark, folder, str(tmp_path))
        assert_scores(scores_df, pd.concat(years), basis_vectors)
        saved_basis = SvdBasis.load(spark, f"{tmp_path}/basis")
        assert saved_basis.features == tuple(years[2020].columns)
        assert_allclose(saved_basis.components, basis_vectors, atol=1e-10)

    def test_loadings(self, spark, folder, years):
        expected = decompose(years[2020])
        actual = to_sorted_pandas(
            components.svd_loadings(spark, folder), "component", "feature"
        )
        assert_allclose(actual["loading"], expected.components[:16].ravel(), atol=1e-10)
        assert_allclose(
            actual["singular_value"].unique(), expected.singular_values[:16]
        )

    def test_scree(self, spark, folder, years):
        expected = decompose(years[2020])
        actual = to_sorted_pandas(components.svd_scree(spark, folder), "component")
        assert_allclose(actual["ratio"], expected.ratios[:64])
        assert_allclose(actual["cumulative"], expected.ratios[:64].cumsum())
        assert list(actual.index[actual["selected"]]) == list(range(len(expected.kept)))

    def test_top_contributions(self, spark, folder, years, tmp_path):
        expected = []
        for component_id, component in enumerate(decompose(years[2020]).kept, start=1):
            loadings = pd.Series(component, years[2020].columns)
            top_features = (
                (-loadings.abs().round(9)).sort_values(kind="stable").index[:10]
            )
            expected += [
                (component_id, rank, name, loadings[name])
                for rank, name in enumerate(top_features, 1)
            ]
        actual_df = components.top_feature_contributions(spark, folder, str(tmp_path))
        assert collect_sorted_tuples(actual_df) == [
            pytest.approx(row, abs=1e-10) for row in expected
        ]
        csv_output = pd.read_csv(next(tmp_path.glob("top_feature_contributions/*.csv")))
        assert list(csv_output) == ["Component", "Feature", "Contribution"]
        assert list(csv_output["Feature"]) == [row[2] for row in expected]

    def test_table_weights(self, spark, folder, years):
        table_ids = [name.split("_")[0].upper() for name in years[2020].columns]
        expected = (
            pd.DataFrame(decompose(years[2020]).kept.T**2).groupby(table_ids).sum()
        )
        catalog = read_pandas(folder, "survey_variables").query("year == 2020")
        concepts = catalog.dropna(subset="concept").groupby("table_id")["concept"].min()
        weights_df = components.component_table_weights(spark, folder)
        actual = to_sorted_pandas(weights_df, "table_id", "component")
        assert_allclose(actual["weight"], expected.to_numpy().ravel(), atol=1e-12)
        assert list(actual["concept"]) == [
            concepts.get(table_id) for table_id in actual["table_id"]
        ]
        assert list(actual["n_features"]) == [
            table_ids.count(table_id) for table_id in actual["table_id"]
        ]

    def test_reconstruction_error(self, spark, folder, years):
        matrix = pd.concat(years).to_numpy()
        basis_vectors = decompose(years[2020]).kept
        actual = to_sorted_pandas(
            components.svd_reconstruction_error(spark, folder), "year", "geo_id"
        )
        residuals = np.linalg.norm(
            matrix - matrix @ basis_vectors.T @ basis_vectors, axis=1
        )
        assert_allclose(actual["norm"], np.linalg.norm(matrix, axis=1))
        assert_allclose(actual["residual"], residuals, atol=1e-6)
        assert actual["relative_error"].isna().equals(actual["norm"] == 0)

    def test_stability(self, spark, folder, years):
        basis_2020, basis_2022 = (
            decompose(matrix).components[:16] for matrix in years.values()
        )
        actual = to_sorted_pandas(
            components.svd_basis_stability(spark, folder), "component"
        )
        assert list(actual["best_match"]) == list(
            np.abs(basis_2020 @ basis_2022.T).argmax(axis=1) + 1
        )
        assert_allclose(
            actual["similarity"], np.abs(basis_2020 @ basis_2022.T).max(axis=1)
        )
        for year, matrix in years.items():
            assert_allclose(
                actual[f"mean_{year}"], (matrix @ basis_2020.T).mean(), atol=1e-6
            )
            assert_allclose(actual[f"sd_{year}"], (matrix @ basis_2020.T).std(ddof=0))

    def test_approximate_svd_is_accurate_and_deterministic(self, spark, folder, years):
        matrix = years[2020].to_numpy()
        exact_values = decompose(years[2020]).singular_values
        actual = collect_sorted_tuples(components.svd_approximate(spark, folder))
        vectors = np.array([row[2] for row in actual])
        assert_allclose([row[1] for row in actual], exact_values[:16], rtol=1e-3)
        assert_allclose(vectors @ vectors.T, np.eye(len(actual)), atol=1e-9)
        squared_error = np.sum((matrix - matrix @ vectors.T @ vectors) ** 2)
        assert squared_error <= 1.01 * np.sum(exact_values[16:] ** 2) + 1e-9 * np.sum(
            matrix**2
        )
        assert (
            collect_sorted_tuples(components.svd_approximate(spark, folder)) == actual
        )

    def test_incremental_update_matches_full_refit(self, spark, folder, years):
        combined = pd.concat(years)
        actual = to_sorted_pandas(components.svd_add_year(spark, folder), "component")
        assert set(actual["n_rows"]) == {len(combined)}
        assert_allclose(
            actual["singular_value"], decompose(combined).singular_values[:16]
        )
        assert_allclose(actual["ratio"], decompose(combined).ratios[:16])

    def test_new_records_are_scored_or_quarantined(
        self, spark, folder, years, tmp_path
    ):
        fields = connect_duckdb(folder).sql(
            f"""{WITH_RECORDS} SELECT year, geo_id, key, number FROM judged JOIN fields
            USING (record_id) WHERE status = 'kept' AND state IN {tuple(STATES)}"""
        )
        values_by_key = (
            fields.to_arrow_table()
            .to_pandas()
            .set_index(["year", "geo_id", "key"])["number"]
        )
        records = values_by_key.unstack()[years[2020].columns.str.upper()]
        is_complete = (records >= 0).all(axis=1)
        scores_df = components.project_new_records(spark, folder, str(tmp_path))
        assert_scores(scores_df, records[is_complete], decompose(years[2020]).kept)
        quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
        assert collect_sorted_tuples(quarantine_df, "year", "geo_id") == list(
            records.index[~is_complete]
        )


def test_reduce_dimensions_handles_very_wide_csv_snapshots(spark, tmp_path):
    rng = np.random.default_rng(3)
    feature_names = [f"Q{n:04d}E" for n in range(2000)]
    latent_factors = rng.random((6, len(feature_names)))
    matrices = {}
    for year in (2020, 2022):
        geo_ids = pd.Index([f"district {n:02d}" for n in range(30)], name="GEO_ID")
        matrices[year] = pd.DataFrame(
            rng.random((30, 6)) @ latent_factors * 1000, geo_ids, feature_names
        ).round()
        matrices[year].assign(state=6, CODED=-1).to_csv(
            tmp_path / f"snapshot_{year}.csv"
        )
    scores_df = components.reduce_dimensions(spark, str(tmp_path))
    assert_scores(scores_df, pd.concat(matrices), decompose(matrices[2020]).kept)


def test_adding_year_is_idempotent(spark, awkward, tmp_path):
    matrix = screening.align_features(Tables(spark, awkward).snapshots(2020, 2022))
    decomposition = IncrementalDecomposition(spark, str(tmp_path))
    assert decomposition.add(matrix, 2022)
    mtimes_before = get_file_mtimes(tmp_path)
    assert not decomposition.add(matrix, 2022)
    assert get_file_mtimes(tmp_path) == mtimes_before
    with pytest.raises(ValueError, match="other features"):
        decomposition.add(
            screening.FeatureMatrix(matrix.rows, matrix.features[::-1]), 2020
        )


def test_incremental_update_uses_gram_blocks_above_max_factored_width(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(gram, "STRIP_BYTES", 4 << 20)
    monkeypatch.delattr(svd.MatrixFactor, "of")
    rng = np.random.default_rng(4)
    n_features = svd.MAX_FACTORED_WIDTH + 1
    values = (rng.random((300, 20)) * 0.7 ** np.arange(20)) @ rng.random(
        (20, n_features)
    )
    table = pa.table(
        {"year": [2020] * 200 + [2022] * 100, "features": matrix_to_arrow(values)}
    )
    matrix = screening.FeatureMatrix(
        spark.createDataFrame(table), [f"q{n}" for n in range(n_features)]
    )
    decomposition = IncrementalDecomposition(spark, str(tmp_path))
    assert all(decomposition.add(matrix, year) for year in (2022, 2020, 2018))
    basis = decomposition.basis(8)
    expected = decompose(values)
    assert basis.n_rows == 300
    assert_allclose(basis.singular_values, expected.singular_values[:8], rtol=1e-7)
    assert_allclose(basis.ratios, expected.ratios[:8], rtol=1e-6)
    assert_allclose(basis.components, expected.components[:8], atol=1e-7)


def test_saved_matrix_preserves_feature_names(spark, awkward, tmp_path):
    matrix_df = snapshots.aligned_feature_matrix(spark, awkward, str(tmp_path))
    loaded = screening.FeatureMatrix.load(spark, f"{tmp_path}/feature_matrix")
    assert loaded.features == ["q10_001e", "q1_001e", "q1_002e", "q1_002m", "q2_001e"]
    assert collect_sorted_tuples(
        loaded.rows, *matrix_df.columns
    ) == collect_sorted_tuples(matrix_df)


@pytest.mark.parametrize(
    "query",
    [
        components.reduce_dimensions,
        components.svd_loadings,
        components.svd_scree,
        components.top_feature_contributions,
        components.component_table_weights,
        components.svd_reconstruction_error,
        components.svd_basis_stability,
        components.svd_approximate,
        components.svd_add_year,
        components.project_new_records,
    ],
)
def test_queries_return_no_rows_without_usable_features(
    spark, awkward, tmp_path, query
):
    null_feature_snapshot = read_arrow(awkward, "snapshot_2022").select(
        ["geo_id", "state", "q3_001e"]
    )
    folder = copy_tables(
        awkward, tmp_path / "bare", snapshot_2022=null_feature_snapshot
    )
    assert query(spark, folder).collect() == []
