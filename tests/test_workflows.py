"""End-to-end workflow tests covering outputs, predictions, reruns and restarts."""

from __future__ import annotations

import json
import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seatcast.models.classifier import Classifier
from seatcast.models.settings import ForestSettings
from seatcast.operators import splits
from seatcast.operators.frames import MissingColumnsError, union_all
from seatcast.plans import feature_sets, forecast, records
from seatcast.plans.staged import StagedRun
from seatcast.queries import features, outcomes_sql, polls, polls_sql, survey, workflows
from seatcast.sources import storage
from seatcast.sources.tables import Tables
from tests.brute_force import STATES, decompose, build_feature_matrices
from tests.support import (
    SMALL_GRID,
    assert_same_rows,
    copy_tables,
    connect_duckdb,
    get_file_mtimes,
    simulate_interrupted_write,
    pairwise_auc,
    read_arrow,
    read_pandas,
    collect_sorted_tuples,
)

SMALL_FOREST = ForestSettings(
    rounds=2, trees_per_round=3, max_depth=2, min_child_weight=1
)


def count_train_test_rows(input_dir: str) -> tuple[int, int]:
    years = read_pandas(input_dir, "model_inputs")["year"]
    return sum(years == 2020), sum(years == 2022)


def headers(output_dir: Path) -> set[str]:
    return {file.read_text().splitlines()[0] for file in output_dir.glob("*_set/*.csv")}


class TestIngestion:
    def test_skips_completed_years_and_rebuilds_interrupted_year(
        self, spark, awkward, tmp_path
    ):
        inputs = Tables(spark, awkward)
        records.ingest(inputs, str(tmp_path), [2023])
        mtimes_before = get_file_mtimes(tmp_path)
        simulate_interrupted_write(tmp_path / "snapshot_2024.parquet")
        resumed_df = survey.ingest_survey_snapshot(spark, awkward, str(tmp_path))
        assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
        assert collect_sorted_tuples(resumed_df) == collect_sorted_tuples(
            survey.ingest_survey_snapshot(spark, awkward)
        )

    def test_invalid_records_are_quarantined_with_reason(
        self, spark, awkward, tmp_path
    ):
        validated_df = survey.survey_record_validation(spark, awkward, str(tmp_path))
        records.ingest(Tables(spark, awkward), str(tmp_path))
        raw_df = Tables(spark, awkward)["survey_records"].distinct()
        invalid_df = validated_df.where("status IN ('malformed', 'no_key')").join(
            raw_df, "record_id"
        )
        compare_columns = ("record_id", "payload", "status")
        for quarantine_glob in ("quarantine", "quarantine_*"):
            quarantined_df = spark.read.parquet(f"{tmp_path}/{quarantine_glob}")
            assert collect_sorted_tuples(
                quarantined_df, *compare_columns
            ) == collect_sorted_tuples(invalid_df, *compare_columns)

    def test_rerun_overwrites_loaded_polls(self, spark, sample, awkward, tmp_path):
        for input_dir in (sample, awkward):
            polls.polls_validated_load(spark, input_dir, str(tmp_path))
        raw_df = Tables(spark, awkward)["house_polls"]
        loaded_df, rejected_df = (
            spark.read.parquet(f"{tmp_path}/{name}") for name in ("polls", "quarantine")
        )
        assert loaded_df.count() + rejected_df.count() == raw_df.count()
        assert {("end_date", "date"), ("district", "bigint")} <= set(loaded_df.dtypes)
        assert rejected_df.drop("status").exceptAll(raw_df).isEmpty()


class TestPreparation:
    def test_winners_are_joined_to_district_scores_and_polls(
        self, spark, folder, tmp_path
    ):
        matrices_by_year = build_feature_matrices(folder)
        scores = (
            pd.concat(matrices_by_year.values())
            @ decompose(matrices_by_year[2020]).kept.T
        )
        expected = connect_duckdb(folder).sql(
            f"""SELECT if(year = 2020, 'train', 'test') AS dataset, * EXCLUDE year
            FROM ({outcomes_sql.DISTRICT_POLL_TABLE})"""
        )
        actual = workflows.prepare_training_sets(spark, folder, str(tmp_path)).toArrow()
        assert_same_rows(actual.drop_columns("scores"), expected.to_arrow_table())
        expected_scores = scores.loc[actual["geo_id"].to_pylist()]
        np.testing.assert_allclose(
            actual["scores"].to_pylist(), expected_scores, atol=1e-6
        )

        (header,) = headers(tmp_path)
        assert {"writein", "party_DEM", "party_rep", "c0"} <= set(header.split(","))
        exported_df = feature_sets.read_sets(spark, str(tmp_path), ["c0", "rep"])
        assert exported_df.select("row_id").distinct().count() == actual.num_rows

    def test_falls_back_to_polls_without_survey_features(
        self, spark, awkward, tmp_path, caplog
    ):
        null_feature_snapshot = read_arrow(awkward, "snapshot_2022").select(
            ["geo_id", "state", "q3_001e"]
        )
        input_dir = copy_tables(
            awkward, tmp_path / "bare", snapshot_2022=null_feature_snapshot
        )
        test_df = workflows.prepare_training_sets(spark, input_dir).where(
            "dataset = 'test'"
        )
        assert collect_sorted_tuples(test_df.select("scores").distinct()) == [([],)]
        predictions_df = forecast.backtest(
            Tables(spark, input_dir), str(tmp_path), SMALL_FOREST
        )
        assert collect_sorted_tuples(predictions_df, "geo_id") == collect_sorted_tuples(
            test_df, "geo_id"
        )
        assert "learns from polls alone" in caplog.text

    def test_row_ids_are_independent_of_input_order(self, spark, awkward, tmp_path):
        reversed_outcomes = read_arrow(awkward, "house_outcomes")[::-1]
        input_dirs = awkward, copy_tables(
            awkward, tmp_path / "in", house_outcomes=reversed_outcomes
        )
        results = []
        for i, input_dir in enumerate(input_dirs):
            workflows.prepare_training_sets(spark, input_dir, f"{tmp_path}/{i}")
            results.append(
                collect_sorted_tuples(
                    feature_sets.read_sets(spark, f"{tmp_path}/{i}", [])
                )
            )
        assert results[0] == results[1] != []

    def test_splits_without_ids_are_independent_of_file_layout(
        self, spark, awkward, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(splits, "COPIES_PER_BLOCK", 2)
        base_df = Tables(spark, awkward)["model_inputs"].select(
            "year", "c0", "c1", "party_rep"
        )
        duplicated_df = feature_sets.filter_years(union_all([base_df] * 3), 2020, 2022)
        results = []
        layouts = (
            duplicated_df.coalesce(1),
            duplicated_df.repartition(3),
            duplicated_df.orderBy(F.desc("c0")),
        )
        for i, layout_df in enumerate(layouts):
            feature_sets.export_sets(layout_df, f"{tmp_path}/{i}")
            run = StagedRun(
                spark, f"{tmp_path}/{i}", f"{tmp_path}/run{i}", None, SMALL_FOREST
            )
            run.run(until="train")
            results.append(
                (
                    collect_sorted_tuples(run.splits()),
                    collect_sorted_tuples(run.training_metrics()),
                )
            )
        assert results[0] == results[1] == results[2]
        assert run.splits().select("row_id").distinct().count() == duplicated_df.count()

    def test_missing_column_raises_before_writing_output(
        self, spark, awkward, tmp_path
    ):
        polls_without_pct = read_arrow(awkward, "house_polls").drop_columns("pct")
        input_dir = copy_tables(awkward, tmp_path / "in", house_polls=polls_without_pct)
        with pytest.raises(
            MissingColumnsError, match="house_polls lacks required columns: pct"
        ):
            workflows.prepare_training_sets(spark, input_dir, str(tmp_path / "out"))
        assert not (tmp_path / "out").exists()

    def test_reads_externally_generated_datasets(self, spark, tmp_path):
        (tmp_path / "train_set.csv").write_text(
            "0,1,REP,party_REP\n1.5,2,0,True\n3,4,51,False\n"
        )
        (tmp_path / "test_set.csv").write_text("party_REP,REP,1,0\n1,40,6,5\n")
        df = feature_sets.read_sets(spark, str(tmp_path), ["c0", "rep"])
        expected = [(2020, 1.5, 0, 1), (2020, 3, 51, 0), (2022, 5, 40, 1)]
        assert collect_sorted_tuples(df, "year", "c0", "rep", "party_rep") == expected
        with pytest.raises(MissingColumnsError, match="c2"):
            feature_sets.read_sets(spark, str(tmp_path), ["c2"])

    def test_split_shapes_reject_duplicate_row_ids(self, spark, awkward):
        df = Tables(spark, awkward)["model_inputs"]
        with pytest.raises(Exception, match="not disjoint and complete"):
            feature_sets.compute_split_shapes(df.union(df)).collect()


class TestForecasts:
    def test_backtest_meets_auc_threshold_and_saves_reusable_model(
        self, spark, sample, tmp_path
    ):
        inputs = Tables(spark, sample)
        predictions_pdf = workflows.backtest_from_raw(
            spark, sample, str(tmp_path)
        ).toPandas()
        assert (
            pairwise_auc(predictions_pdf["party_rep"], predictions_pdf["probability"])
            >= 0.8
        )

        model = forecast.ElectionModel.load(spark, f"{tmp_path}/model")
        feature_name = model.basis.features[0]
        masked_geo_id = predictions_pdf["geo_id"][0]
        snapshot_df = inputs.snapshot(2022).withColumn(
            feature_name, F.when(F.col("geo_id") != masked_geo_id, F.col(feature_name))
        )
        rescored_df = forecast.predict_year(inputs, model, snapshot_df, 2022)
        expected = dict(
            zip(predictions_pdf["geo_id"], predictions_pdf["probability"])
        ) | {masked_geo_id: None}
        assert expected.items() <= set(
            collect_sorted_tuples(rescored_df, "geo_id", "probability")
        )

        model.basis.head(1).save(spark, f"{tmp_path}/model/basis")
        with pytest.raises(storage.IncompleteOutputError, match="another basis"):
            forecast.ElectionModel.load(spark, f"{tmp_path}/model")

    def test_future_outcomes_do_not_leak_into_model(self, spark, awkward, tmp_path):
        relabelled_outcomes = connect_duckdb(awkward).sql(
            "SELECT * REPLACE (if(year = 2022, 'REP', party) AS party) FROM house_outcomes"
        )
        relabelled_dir = copy_tables(
            awkward,
            tmp_path / "in",
            house_outcomes=relabelled_outcomes.to_arrow_table(),
        )
        baseline_df, relabelled_df = (
            forecast.backtest(Tables(spark, input_dir), f"{tmp_path}/{i}", SMALL_FOREST)
            for i, input_dir in enumerate([awkward, relabelled_dir])
        )
        assert collect_sorted_tuples(
            baseline_df, "geo_id", "party_rep"
        ) != collect_sorted_tuples(relabelled_df, "geo_id", "party_rep")
        assert collect_sorted_tuples(
            baseline_df, "geo_id", "probability"
        ) == collect_sorted_tuples(relabelled_df, "geo_id", "probability")

    def test_forecast_covers_all_districts_and_correlates_with_polls(
        self, spark, sample, tmp_path
    ):
        actual = workflows.forecast_next_cycle(spark, sample, str(tmp_path)).toArrow()
        expected = connect_duckdb(sample).sql(
            f"""SELECT geo_id, state, coalesce(rep, 0) AS rep, (rep IS NULL)::INT AS rep_indicator
            FROM '{tmp_path}/snapshot_2024.parquet/*.parquet'
            JOIN state_codes codes ON state = state_fips
            LEFT JOIN ({polls_sql.PARTY_SHARES}) shares ON cycle = 2024
                AND shares.state_po = codes.state_po AND district = try_cast(geo_id[12:] AS BIGINT)
            WHERE state IN {tuple(STATES)}"""
        )
        assert_same_rows(actual.select(range(4)), expected.to_arrow_table())
        polled_ranks = (
            actual.to_pandas().query("rep_indicator == 0").rank(numeric_only=True)
        )
        assert polled_ranks["probability"].corr(polled_ranks["rep"]) >= 0.6
        assert actual["probability"].null_count == 0


class TestTuning:
    def test_poll_features_improve_accuracy_over_survey_only(self, spark, sample):
        n_2020, n_2022 = count_train_test_rows(sample)
        report_pdf = workflows.compare_feature_sets(
            spark, sample, grid=SMALL_GRID
        ).toPandas()
        report_pdf = report_pdf.set_index(["feature_set", "split"])
        n_validation = math.ceil(n_2020 / 10)
        for feature_set, min_accuracy in (("survey_only", 0.72), ("with_polls", 0.8)):
            expected_sizes = {
                "train": n_2020 - n_validation,
                "validation": n_validation,
                "test": n_2022,
            }
            assert report_pdf.loc[feature_set, "n_rows"].to_dict() == expected_sizes
            assert report_pdf.loc[(feature_set, "test"), "accuracy"] >= min_accuracy
        assert (
            report_pdf["accuracy"]["with_polls", "test"]
            > report_pdf["accuracy"]["survey_only", "test"]
        )

    def test_staged_run_saves_model_and_report(self, spark, sample, tmp_path):
        n_2020, n_2022 = count_train_test_rows(sample)
        predictions_pdf = workflows.run_staged_training(
            spark, sample, str(tmp_path), SMALL_GRID
        ).toPandas()
        train_pdf, validation_pdf = (
            split_pdf for _, split_pdf in predictions_pdf.groupby("split")
        )
        assert (len(train_pdf), len(validation_pdf)) == (n_2020, math.ceil(n_2022 / 10))
        assert pairwise_auc(train_pdf["label"], train_pdf["probability"]) >= 0.85
        assert (
            pairwise_auc(validation_pdf["label"], validation_pdf["probability"]) >= 0.7
        )

        report_df = workflows.run_staged_training_and_evaluation(
            spark, sample, str(tmp_path), SMALL_GRID
        )
        metrics = dict(collect_sorted_tuples(report_df, "metric", "value"))
        assert report_df.first().n_test == n_2022 - len(validation_pdf)
        assert min(metrics["accuracy"], metrics["auc"]) >= 0.72
        saved_report = json.loads(
            next(tmp_path.glob("evaluate/report/*.json")).read_text()
        )
        assert saved_report["binary_classification_metrics"] == {
            name: {"value": value, "standard_deviation": ""}
            for name, value in metrics.items()
        }


class TestRestarts:
    @pytest.fixture
    def run(self, spark, awkward, tmp_path) -> StagedRun:
        feature_sets.export_sets(
            Tables(spark, awkward)["model_inputs"], f"{tmp_path}/sets"
        )
        return StagedRun(
            spark,
            f"{tmp_path}/sets",
            f"{tmp_path}/run",
            grid=None,
            settings=SMALL_FOREST,
        )

    def test_resume_after_failed_save_matches_uninterrupted_run(
        self, run, tmp_path, monkeypatch
    ):
        def fail_while_saving(classifier, spark, folder):
            simulate_interrupted_write(Path(folder))
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Classifier, "save", fail_while_saving)
            run.run()
        mtimes_before = get_file_mtimes(tmp_path / "run/preprocess")
        assert [stage.action for stage in run.run()] == ["reused", "ran", "ran"]
        assert get_file_mtimes(tmp_path / "run/preprocess") == mtimes_before

        mtimes_before = get_file_mtimes(tmp_path / "run")
        assert [stage.action for stage in run.run()] == ["reused"] * 3
        assert get_file_mtimes(tmp_path / "run") == mtimes_before

        uninterrupted_run = replace(run, output_dir=f"{tmp_path}/unbroken")
        uninterrupted_run.run()
        assert collect_sorted_tuples(run.report()) == collect_sorted_tuples(
            uninterrupted_run.report()
        )
        assert collect_sorted_tuples(run.training_metrics()) == collect_sorted_tuples(
            uninterrupted_run.training_metrics()
        )

    def test_stages_rerun_only_when_input_rows_change(self, spark, awkward, run):
        df = Tables(spark, awkward)["model_inputs"]
        run.run()
        feature_sets.export_sets(df.repartition(3), run.input_dir)
        assert [stage.action for stage in run.run()] == ["reused"] * 3
        (metrics_before,) = run.training_metrics().where("split = 'train'").collect()
        assert metrics_before.displayed_accuracy == f"{metrics_before.accuracy:.2%}"

        feature_sets.export_sets(
            df.withColumn("party_rep", 1 - df.party_rep), run.input_dir
        )
        assert [stage.action for stage in run.run()] == ["ran"] * 3
        (metrics_after,) = run.training_metrics().where("split = 'train'").collect()
        assert (metrics_after.tp, metrics_after.tn) == (
            metrics_before.tn,
            metrics_before.tp,
        )

    def test_reusing_stage_with_different_options_raises(self, run):
        run.run(until="preprocess")
        with pytest.raises(ValueError, match="other options"):
            replace(run, features=("c0",)).run()


def test_holdout_split_reserves_later_year_for_testing(spark, awkward):
    n_2020, n_2022 = count_train_test_rows(awkward)
    n_validation = math.ceil(n_2020 / 10)
    assert collect_sorted_tuples(
        features.holdout_split(spark, awkward).groupBy("year", "split").count()
    ) == [
        (2020, "train", n_2020 - n_validation),
        (2020, "validation", n_validation),
        (2022, "test", n_2022),
    ]
