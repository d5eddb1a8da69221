"""Forecast district elections from wide survey tables and polls, on Apache Spark."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from seatcast import queries
from seatcast.models.search import Grid
from seatcast.models.settings import ForestSettings
from seatcast.operators.frames import create_local_dataframe
from seatcast.plans import forecast, imports, preparation, records, staged, training
from seatcast.plans.feature_sets import score_columns
from seatcast.session import get_session
from seatcast.sources import storage
from seatcast.sources.arrivals import read_file_stream
from seatcast.sources.formats import CsvFormat
from seatcast.sources.snapshots import get_variable_columns
from seatcast.sources.tables import Tables
from seatcast.streaming.outcomes import ContestLeaders
from seatcast.streaming.polls import LatestPollAverages, WeeklyPollMeans
from seatcast.streaming.predictions import DailyMetrics, DistrictScores
from seatcast.streaming.survey import FeatureScreen, LatestRecords

STREAMING_JOBS = {
    "poll-averages": LatestPollAverages,
    "weekly-polls": WeeklyPollMeans,
    "contest-leaders": ContestLeaders,
    "survey-records": LatestRecords,
    "feature-screen": FeatureScreen,
    "district-scores": DistrictScores,
    "daily-metrics": DailyMetrics,
}
# Errors caused by invalid input or options, reported in one line without a stack trace.
USER_ERRORS = (
    ValueError,
    FileNotFoundError,
    FileExistsError,
    AnalysisException,
    storage.IncompleteOutputError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result and return the exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("seatcast").setLevel(logging.INFO)
    try:
        inputs = Tables(get_session(dict(args.conf)), args.input, dict(args.csv))
        args.run(inputs, args).show(args.show, truncate=40)
    except USER_ERRORS as error:
        print(f"seatcast: {error}", file=sys.stderr)
        return 1
    return 0


def _import(inputs: Tables, args: Namespace) -> DataFrame:
    """Import CSV files as typed input tables, quarantining values that cannot be parsed."""
    report = imports.import_tables(inputs, args.output, args.tables)
    saved_report = storage.write_table(report, f"{args.output}/import_report")
    return saved_report.orderBy(
        saved_report.n_unreadable.desc(), "table_name", "column_name"
    )


def _ingest(inputs: Tables, args: Namespace) -> DataFrame:
    """Build each year's snapshot from landed survey records, skipping finished years."""
    snapshots = records.ingest(inputs, args.output, args.years)
    sizes = [
        (year, df.count(), len(get_variable_columns(df)))
        for year, df in snapshots.items()
    ]
    return create_local_dataframe(
        inputs.spark, sizes, "year int, n_districts bigint, n_variables int"
    )


def _prepare(inputs: Tables, args: Namespace) -> DataFrame:
    """Build the labelled train and test sets from snapshots, outcomes and polls."""
    return preparation.write_training_sets(inputs, args.output)


def _compare(inputs: Tables, args: Namespace) -> DataFrame:
    """Tune and evaluate forests with and without poll features on the prepared datasets."""
    return training.compare_feature_sets(
        inputs.spark,
        inputs.folder,
        args.output,
        _grid_from_args(args, Grid()),
        args.components and training.get_comparison_feature_sets(args.components),
        _settings_from_args(args),
    )


def _staged(inputs: Tables, args: Namespace) -> DataFrame:
    """Preprocess, train and evaluate on the prepared datasets, resuming an unfinished run."""
    grid = None if args.no_tuning else _grid_from_args(args, staged.STAGED_GRID)
    options = (
        grid,
        _settings_from_args(args),
        args.components and score_columns(args.components),
    )
    run = staged.StagedRun(inputs.spark, inputs.folder, args.output, *options)
    results = run.run(args.until)
    if args.until != "preprocess":
        metrics = run.training_metrics()
        metrics.select("split", metrics.colRegex("`displayed_.*`")).show()
    if args.until == "evaluate":
        return run.report()
    return create_local_dataframe(
        inputs.spark, results, "stage string, action string, n_rows bigint"
    )


def _backtest(inputs: Tables, args: Namespace) -> DataFrame:
    """Prepare the raw tables, fit on the training year and predict the test year."""
    return forecast.backtest(inputs, args.output, _settings_from_args(args))


def _forecast(inputs: Tables, args: Namespace) -> DataFrame:
    """Fit a model and forecast a year without results from its survey records and polls."""
    return forecast.forecast(inputs, args.output, args.year, _settings_from_args(args))


def _predict(inputs: Tables, args: Namespace) -> DataFrame:
    """Forecast a year from its snapshot and polls using a saved model, without refitting."""
    model = forecast.ElectionModel.load(inputs.spark, args.model)
    predictions = forecast.predict_year(
        inputs, model, inputs.snapshot(args.year), args.year
    )
    return storage.write_table(predictions, f"{args.output}/forecast")


def _explain(inputs: Tables, args: Namespace) -> DataFrame:
    """Show how much each score and poll feature contributes to a saved model's district forecasts."""
    model = forecast.ElectionModel.load(inputs.spark, args.model)
    contributions = forecast.explain_year(
        inputs, model, inputs.snapshot(args.year), args.year
    )
    return storage.write_table(contributions, f"{args.output}/contributions")


def _stream(inputs: Tables, args: Namespace) -> DataFrame:
    """Incrementally update a table as Parquet files land in an input table's directory."""
    job = STREAMING_JOBS[args.job].over(inputs, args.output)
    stream = read_file_stream(
        inputs.spark, inputs.location(job.source), inputs.schema(job.source)
    )
    if not args.every:
        return job.catch_up(stream)
    job.start(stream, processingTime=args.every).awaitTermination()
    return job.result()


def _query(inputs: Tables, args: Namespace) -> DataFrame:
    """Run a predefined query and write its result to Parquet."""
    query = queries.get_queries_by_name()[args.name]
    parameters = inspect.signature(query).parameters
    kwargs = {}
    if "output_dir" in parameters:
        kwargs["output_dir"] = args.output
    if "grid" in parameters:
        kwargs["grid"] = _grid_from_args(args, parameters["grid"].default)
    result_df = query(inputs.spark, inputs.folder, **kwargs)
    return storage.write_table(result_df, f"{args.output}/{args.name}.parquet")


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="seatcast", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str, handler: Callable[[Tables, Namespace], DataFrame]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument(
            "--input", required=True, metavar="DIR", help="the folder to read"
        )
        command.add_argument(
            "--output", required=True, metavar="DIR", help="the folder to fill"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        command.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            metavar="KEY=VALUE",
            help="for Spark",
        )
        command.add_argument(
            "--csv",
            type=_parse_csv_format,
            action="append",
            metavar="TABLE=JSON",
            help="""a file's format, such as 'house_polls={"date_format": "yyyy-MM-dd"}'""",
        )
        command.set_defaults(run=handler, conf=[], csv=[])
        return command

    command = add_command("import", _import)
    command.add_argument(
        "--tables", nargs="+", help="default: all that are there as CSV"
    )

    command = add_command("ingest", _ingest)
    command.add_argument(
        "--years", type=int, nargs="+", help="default: all that have records"
    )

    add_command("prepare", _prepare)

    _add_tuning_options(add_command("compare", _compare), ForestSettings())

    command = add_command("staged", _staged)
    command.add_argument(
        "--until", choices=staged.STAGES, default="evaluate", help="last stage"
    )
    command.add_argument("--no-tuning", action="store_true", help="skip the search")
    _add_tuning_options(command, staged.STAGED_SETTINGS)

    _add_forest_options(add_command("backtest", _backtest), ForestSettings())

    command = add_command("forecast", _forecast)
    command.add_argument("--year", type=int, default=forecast.FORECAST_YEAR)
    _add_forest_options(command, ForestSettings())

    for command in (add_command("predict", _predict), add_command("explain", _explain)):
        command.add_argument("--year", type=int, default=forecast.FORECAST_YEAR)
        command.add_argument(
            "--model",
            required=True,
            metavar="DIR",
            help="the model of backtest or forecast, or a folder with saved_basis and saved_forest",
        )

    command = add_command("stream", _stream)
    command.add_argument("job", choices=STREAMING_JOBS)
    command.add_argument(
        "--every", help="such as '1 minute'; default: catch up once and stop"
    )

    command, reports = add_command("query", _query), queries.get_queries_by_name()
    command.add_argument(
        "name", choices=reports, metavar="name", help="one of those below"
    )
    _add_grid_options(command)
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in reports.items()
    )
    return parser


def _add_tuning_options(command: ArgumentParser, settings: ForestSettings) -> None:
    command.add_argument(
        "--components", type=int, metavar="N", help="scores to use; default: all"
    )
    _add_grid_options(command)
    _add_forest_options(
        command, settings, searched={*dataclasses.asdict(Grid()), "rounds"}
    )


def _add_grid_options(command: ArgumentParser) -> None:
    group = command.add_argument_group(
        "grid to search; each axis defaults to its full range"
    )
    for name, values in dataclasses.asdict(Grid()).items():
        kwargs = {"type": type(values[0]), "nargs": "+", "metavar": "X"}
        group.add_argument(_to_cli_flag(name), dest=f"grid_{name}", **kwargs)


def _add_forest_options(
    command: ArgumentParser, settings: ForestSettings, searched: Collection[str] = ()
) -> None:
    group = command.add_argument_group("forest settings")
    for name, value in dataclasses.asdict(settings).items():
        if name not in searched and not isinstance(value, bool):
            kwargs = {"type": type(value), "default": value, "metavar": "X"}
            group.add_argument(_to_cli_flag(name), help=f"default: {value}", **kwargs)


def _parse_csv_format(text: str) -> tuple[str, CsvFormat]:
    table, options = _parse_setting(text)
    try:
        return table, CsvFormat(**json.loads(options))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{options} is no format: {error}") from error


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return name, value


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _grid_from_args(args: Namespace, default_grid: Grid) -> Grid:
    axes = dataclasses.asdict(default_grid).items()
    return Grid(
        **{
            name: tuple(getattr(args, f"grid_{name}") or values)
            for name, values in axes
        }
    )


def _settings_from_args(args: Namespace) -> ForestSettings:
    names = (field.name for field in dataclasses.fields(ForestSettings))
    return ForestSettings(
        **{name: getattr(args, name) for name in names if name in args}
    )
