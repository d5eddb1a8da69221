"""End-to-end CLI tests, from raw tables to predictions."""

from __future__ import annotations

import pytest

from seatcast import queries
from seatcast.cli import main
from seatcast.sources import storage
from seatcast.sources.tables import Tables
from tests.support import sample_dir, collect_sorted_tuples

SMALL_FOREST_ARGS = (
    "--trees-per-round",
    2,
    "--min-child-weight",
    0.5,
    "--max-depth",
    1,
)
SINGLE_CANDIDATE_ARGS = (*SMALL_FOREST_ARGS, "--gamma", 0, "--learning-rate", 0.5)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that writes output to a directory named after the command."""

    def run_command(command: str, input_dir, *options) -> int:
        args = [command, "--input", input_dir, "--output", tmp_path / command, *options]
        return main([str(arg) for arg in args])

    return run_command


def test_training_commands_read_prepared_feature_sets(spark, run, tmp_path, capsys):
    assert run("prepare", sample_dir("sf0.001")) == 0
    rank = storage.read_manifest(spark, f"{tmp_path}/prepare/basis")["rank"]
    assert run("compare", tmp_path / "prepare", *SINGLE_CANDIDATE_ARGS) == 0
    manifest = storage.read_manifest(spark, f"{tmp_path}/compare/survey_only/model")
    assert manifest["features"] == [f"c{index}" for index in range(rank)]

    assert (
        run("compare", tmp_path / "prepare", "--components", 4, *SINGLE_CANDIDATE_ARGS)
        == 0
    )
    manifest = storage.read_manifest(spark, f"{tmp_path}/compare/with_polls/model")
    assert manifest["features"] == ["c0", "c1", "c2", "c3", "rep", "rep_indicator"]
    assert manifest["parameters"] == {
        "max_depth": 1,
        "gamma": 0,
        "learning_rate": 0.5,
        "rounds": 5,
    }

    assert run("staged", tmp_path / "prepare", "--until", "preprocess") == 0
    assert not (tmp_path / "staged/train").exists()
    capsys.readouterr()
    assert (
        run("staged", tmp_path / "prepare", "--no-tuning", "--trees-per-round", 2) == 0
    )
    assert "accuracy" in capsys.readouterr().out


def test_saved_model_reproduces_forecast_from_ingested_year(
    spark, run, awkward, tmp_path
):
    assert run("forecast", awkward, "--rounds", 1, *SMALL_FOREST_ARGS) == 0
    assert run("ingest", awkward, "--years", 2024) == 0
    for name in ("house_polls", "state_codes"):
        Tables(spark, awkward)[name].write.parquet(f"{tmp_path}/ingest/{name}.parquet")
    assert (
        run("predict", tmp_path / "ingest", "--model", tmp_path / "forecast/model") == 0
    )
    forecast_df, predict_df = (
        spark.read.parquet(f"{tmp_path}/{command}/forecast")
        for command in ("forecast", "predict")
    )
    assert collect_sorted_tuples(forecast_df) == collect_sorted_tuples(predict_df) != []
    assert (
        run("explain", tmp_path / "ingest", "--model", tmp_path / "forecast/model") == 0
    )


def test_import_maps_custom_csv_headers(spark, run, tmp_path):
    (tmp_path / "wanted_tables.csv").write_text("Code\nQ1\n")
    assert run("import", tmp_path) == 1
    assert (
        run(
            "import",
            tmp_path,
            "--csv",
            'wanted_tables={"headers": {"Code": "table_id"}}',
        )
        == 0
    )
    assert collect_sorted_tuples(
        Tables(spark, f"{tmp_path}/import")["wanted_tables"]
    ) == [("Q1",)]


def test_stream_processes_files_added_since_last_run(spark, run, tmp_path, capsys):
    inputs = Tables(spark, str(tmp_path))
    for votes in (1234, 4321):
        row = (2022, "AS", 1, 1, "A", "REP", False, votes, 9999)
        batch_df = spark.createDataFrame([row], inputs.schema("house_outcomes"))
        batch_df.write.mode("append").parquet(inputs.location("house_outcomes"))
        assert run("stream", tmp_path, "contest-leaders") == 0
        assert str(votes) in capsys.readouterr().out


def test_query_result_is_written_under_query_name(spark, run, awkward, tmp_path):
    assert run("query", awkward, "log_loss", "--conf", "seatcast.note=a=b") == 0
    assert spark.conf.get("seatcast.note") == "a=b"
    output_df = spark.read.parquet(f"{tmp_path}/query/log_loss.parquet")
    assert collect_sorted_tuples(output_df) == collect_sorted_tuples(
        queries.evaluation.log_loss(spark, awkward)
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    for name, query in queries.get_queries_by_name().items():
        assert f"{name}\n    {query.__doc__}" in help_text


def test_user_errors_are_reported_on_one_line(run, tmp_path, capsys):
    assert run("backtest", tmp_path / "nowhere") == 1
    assert run("backtest", tmp_path, "--row-fraction", 2) == 1
    missing_input_error, invalid_option_error = capsys.readouterr().err.splitlines()
    assert "neither snapshot_2020.parquet nor snapshot_2020.csv" in missing_input_error
    assert "row_fraction must be above 0 and at most 1" in invalid_option_error
