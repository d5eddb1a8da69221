"""Backfills for the streaming jobs. Each replays a full table and returns the final result.

Pass the ``output_dir`` of an interrupted backfill to resume it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatcast.sources.storage import new_scratch_dir
from seatcast.sources.tables import Tables
from seatcast.streaming.job import StreamingJob
from seatcast.streaming.outcomes import ContestLeaders
from seatcast.streaming.polls import LatestPollAverages, WeeklyPollMeans
from seatcast.streaming.predictions import DailyMetrics, DistrictScores
from seatcast.streaming.survey import FeatureScreen, LatestRecords


def stream_latest_poll_average(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each race's latest poll averages as answers arrive."""
    return _backfill(LatestPollAverages, spark, data_dir, output_dir)


def stream_weekly_poll_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average each major party's share by state and week, updating for late-arriving answers."""
    return _backfill(WeeklyPollMeans, spark, data_dir, output_dir)


def stream_contest_leaders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each contest's leading ballot lines as results arrive."""
    return _backfill(ContestLeaders, spark, data_dir, output_dir)


def stream_survey_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched and refetched survey records, keeping the latest per district and year."""
    return _backfill(LatestRecords, spark, data_dir, output_dir)


def stream_feature_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update feature screening results as districts from the test-year snapshot arrive."""
    return _backfill(FeatureScreen, spark, data_dir, output_dir)


def stream_score_districts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score model inputs with a stored classifier as they arrive."""
    return _backfill(DistrictScores, spark, data_dir, output_dir)


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's daily confusion counts from a log with late and redelivered rows."""
    return _backfill(DailyMetrics, spark, data_dir, output_dir)


def _backfill(
    job: type[StreamingJob], spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return job.backfill(
        Tables(spark, data_dir), output_dir or new_scratch_dir(spark, "stream")
    )
