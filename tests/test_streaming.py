"""Tests that streaming results are independent of restarts and row arrival order."""

from __future__ import annotations

import math
import os
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seatcast.queries import streams_sql, survey_sql
from seatcast.sources.arrivals import REPLAY_BATCHES, read_file_stream
from seatcast.sources.tables import Tables
from seatcast.streaming.outcomes import ContestLeaders
from seatcast.streaming.polls import LatestPollAverages, WeeklyPollMeans
from seatcast.streaming.predictions import DailyMetrics, DistrictScores
from seatcast.streaming.survey import FeatureScreen, LatestRecords
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    read_arrow,
    collect_sorted_tuples,
)

FINAL_RESULT_SQL = {
    LatestPollAverages: streams_sql.STREAM_LATEST_POLL_AVERAGE,
    WeeklyPollMeans: streams_sql.STREAM_WEEKLY_POLL_MEANS,
    ContestLeaders: streams_sql.STREAM_CONTEST_LEADERS,
    LatestRecords: streams_sql.STREAM_SURVEY_UPSERT,
    FeatureScreen: streams_sql.STREAM_FEATURE_SCREEN,
    DistrictScores: streams_sql.STREAM_SCORE_DISTRICTS,
    DailyMetrics: streams_sql.STREAM_DAILY_METRICS,
}


def assert_final_result(job_type, result_df, input_dir: str) -> None:
    expected = connect_duckdb(input_dir).sql(FINAL_RESULT_SQL[job_type])
    assert_same_rows(result_df.toArrow(), expected.to_arrow_table())


def list_committed_batches(job_dir: Path) -> list[Path]:
    return sorted(job_dir.glob("progress/commits/[0-9]*"))


@pytest.mark.parametrize("job_type", FINAL_RESULT_SQL)
def test_batch_replay_is_idempotent(spark, awkward, tmp_path, job_type):
    inputs = Tables(spark, awkward)
    landing_dir = tmp_path / "inbox"
    source_table = read_arrow(awkward, job_type.source)
    landing_dir.mkdir()

    def restart_job():
        stream_df = read_file_stream(
            spark, str(landing_dir), inputs.schema(job_type.source), files_per_batch=1
        )
        return job_type.over(inputs, str(tmp_path)).catch_up(stream_df)

    chunk_size = len(source_table) // 3
    pq.write_table(source_table[2 * chunk_size :], landing_dir / "last.parquet")
    pq.write_table(source_table[:chunk_size], landing_dir / "first.parquet")
    restart_job()
    # Simulate a crash after the latest batch was written but before its checkpoint commit.
    latest_commit = list_committed_batches(tmp_path)[-1]
    for commit_file in (
        latest_commit,
        latest_commit.with_name(f".{latest_commit.name}.crc"),
    ):
        commit_file.unlink()
    pq.write_table(
        source_table[chunk_size : 2 * chunk_size], landing_dir / "late.parquet"
    )
    os.utime(landing_dir / "late.parquet", (1, 1))
    assert_final_result(job_type, restart_job(), awkward)


def test_backfill_splits_single_file_into_multiple_batches(spark, awkward, tmp_path):
    for _ in range(2):
        result_df = LatestRecords.backfill(Tables(spark, awkward), str(tmp_path))
    assert_final_result(LatestRecords, result_df, awkward)
    assert len(list_committed_batches(tmp_path)) == REPLAY_BATCHES

    expected_invalid = connect_duckdb(awkward).sql(
        f"""SELECT record_id, status, deliveries FROM ({survey_sql.SURVEY_RECORD_VALIDATION})
        WHERE status IN ('malformed', 'no_key') ORDER BY ALL"""
    )
    quarantine_groups = spark.read.parquet(f"{tmp_path}/quarantine").groupBy(
        "record_id", "status"
    )
    assert (
        collect_sorted_tuples(quarantine_groups.count()) == expected_invalid.fetchall()
    )


def test_backfill_reads_multi_file_table_without_copying(spark, awkward, tmp_path):
    inputs = Tables(spark, str(tmp_path / "in"))
    outcomes_df = Tables(spark, awkward)["house_outcomes"]
    outcomes_df.repartition(2).write.partitionBy("year").parquet(
        inputs.location("house_outcomes")
    )
    assert_final_result(
        ContestLeaders, ContestLeaders.backfill(inputs, str(tmp_path)), awkward
    )
    assert len(list_committed_batches(tmp_path)) >= REPLAY_BATCHES
    assert not (tmp_path / "inbox").exists()


def test_job_restores_session_config_and_stops_queries(spark, awkward, tmp_path):
    conf_before = spark.conf.getAll
    DailyMetrics.backfill(Tables(spark, awkward), str(tmp_path))
    assert spark.conf.getAll == conf_before
    assert not spark.streams.active


class TestDailyMetrics:
    SCHEMA = """
        prediction_id bigint, model_id bigint, label int, probability double, scored_at timestamp"""
    NOON = datetime(2024, 10, 1, 12, tzinfo=UTC)

    @pytest.fixture
    def job(self, spark, tmp_path):
        return DailyMetrics(spark, str(tmp_path))

    @pytest.fixture
    def feed(self, spark, frame, job, tmp_path):
        """Provide a function that processes one batch and returns its state operator metrics."""
        landing_dir = str(tmp_path / "inbox")

        def process_batch(rows: list[tuple]):
            frame(self.SCHEMA, rows).coalesce(1).write.mode("append").parquet(
                landing_dir
            )
            query = job.start(
                read_file_stream(spark, landing_dir, self.SCHEMA), availableNow=True
            )
            query.awaitTermination()
            return query.lastProgress.stateOperators[0]

        return process_batch

    def test_batch_for_existing_day_updates_state_once(self, feed):
        feed([(0, 1, 1, 0.9, self.NOON)])
        state_metrics = feed([(i, 1, 1, 0.9, self.NOON) for i in range(1, 51)])
        assert state_metrics.numRowsUpdated == 50

    def test_one_state_store_lookup_per_distinct_prediction(self, feed):
        state_metrics = feed([(i % 500, 1, 1, 0.9, self.NOON) for i in range(2_000)])
        assert state_metrics.customMetrics["rocksdbGetCount"] == 500

    def test_deduplicates_input_with_null_and_unscorable_rows(self, job, feed):
        rows = [(1, 1, 1, 0.9, self.NOON), (None, 1, 0, 0.5, self.NOON)]
        feed([*rows, *rows, (2, None, 1, 0.1, None)])
        feed([(3, 1, None, 0.9, self.NOON), (4, 1, 1, math.nan, self.NOON)])
        feed([*rows, (1, 1, 0, 0.9, self.NOON)])
        assert collect_sorted_tuples(job.result()) == [
            (None, None, 0, 0, 1, 0, 0.0),
            (1, date(2024, 10, 1), 1, 1, 0, 1, 2 / 3),
        ]
