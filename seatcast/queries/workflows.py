"""End-to-end workflows that read from a data directory and write to an output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatcast.models.search import Grid
from seatcast.operators.metrics import COUNTS, row_count
from seatcast.plans import forecast, preparation, training
from seatcast.plans.feature_sets import (
    STAGED_FEATURES,
    SURVEY_ONLY_FEATURES,
    export_sets,
)
from seatcast.plans.forecast import FORECAST_YEAR, ElectionModel
from seatcast.plans.staged import STAGED_GRID, StagedRun
from seatcast.sources.storage import new_scratch_dir, write_table
from seatcast.sources.tables import Tables


def prepare_training_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build labelled train and test sets from snapshots, outcomes and polls; write them as CSV."""
    run_dir = output_dir or new_scratch_dir(spark, "prepared")
    return preparation.write_training_sets(Tables(spark, data_dir), run_dir)


def backtest_from_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the raw tables, fit on the training year and predict the test year's winners."""
    return forecast.backtest(
        Tables(spark, data_dir), output_dir or new_scratch_dir(spark, "backtest")
    )


def forecast_next_cycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the next election cycle from its raw survey records and current polls."""
    run_dir = output_dir or new_scratch_dir(spark, "forecast")
    return forecast.forecast(Tables(spark, data_dir), run_dir).drop("n_bad_cells")


def predict_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the next cycle from its snapshot using the saved model, without retraining."""
    tables = Tables(spark, data_dir)
    model = ElectionModel.load(spark, data_dir)
    predictions_df = forecast.predict_year(
        tables, model, tables.snapshot(FORECAST_YEAR), FORECAST_YEAR
    )
    return write_table(
        predictions_df, f"{output_dir or new_scratch_dir(spark, 'forecast')}/forecast"
    )


def explain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contribution of each survey score and poll feature to each district forecast."""
    tables = Tables(spark, data_dir)
    model = ElectionModel.load(spark, data_dir)
    return forecast.explain_year(
        tables, model, tables.snapshot(FORECAST_YEAR), FORECAST_YEAR
    )


def compare_feature_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = Grid(),
) -> DataFrame:
    """Tune forests with and without poll features and evaluate both on all three splits."""
    run_dir = output_dir or new_scratch_dir(spark, "comparison")
    datasets_dir = _export_datasets(spark, data_dir, run_dir)
    feature_sets = training.get_comparison_feature_sets(len(SURVEY_ONLY_FEATURES))
    return training.compare_feature_sets(
        spark, datasets_dir, run_dir, grid, feature_sets
    )


def run_staged_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = STAGED_GRID,
) -> DataFrame:
    """Run stages through training and return the saved model's train and validation predictions."""
    pipeline = _create_staged_run(spark, data_dir, output_dir, grid)
    pipeline.run(until="train")
    return pipeline.training_predictions()


def run_staged_training_and_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = STAGED_GRID,
) -> DataFrame:
    """Run all three stages on the prepared datasets, save the model and return its test report."""
    pipeline = _create_staged_run(spark, data_dir, output_dir, grid)
    pipeline.run()
    n_test = row_count().alias("n_test")
    return pipeline.report().select(
        "metric", "value", "standard_deviation", n_test, *COUNTS
    )


def _create_staged_run(
    spark: SparkSession, data_dir: str, folder: str | None, grid: Grid
) -> StagedRun:
    folder = folder or new_scratch_dir(spark, "staged")
    return StagedRun(
        spark,
        _export_datasets(spark, data_dir, folder),
        folder,
        grid,
        features=STAGED_FEATURES,
    )


def _export_datasets(spark: SparkSession, data_dir: str, folder: str) -> str:
    export_sets(Tables(spark, data_dir)["model_inputs"], f"{folder}/sets")
    return f"{folder}/sets"
