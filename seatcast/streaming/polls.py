"""Streaming jobs that update poll averages as poll answers arrive."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from seatcast.plans import polls
from seatcast.sources.keyed_table import KeyedTable
from seatcast.sources.tables import Tables
from seatcast.streaming.job import StreamingJob, create_update_writer


class PollJob(StreamingJob):
    """Base class for poll jobs, which need a lookup from full state names to state codes."""

    source = "house_polls"

    def __init__(self, spark: SparkSession, output_dir: str, state_codes: DataFrame):
        super().__init__(spark, output_dir)
        self.state_codes = state_codes

    @classmethod
    def over(cls, inputs: Tables, output_dir: str) -> PollJob:
        return cls(inputs.spark, output_dir, inputs["state_codes"])


class LatestPollAverages(PollJob):
    """Maintains each race's latest averages. The table, one row per average, is the only state."""

    @cached_property
    def table(self) -> polls.PollAverageTable:
        return polls.PollAverageTable(self.spark, self.table_dir)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        answers_df = polls.get_dated_answers(stream_df, self.state_codes)
        projected_df = answers_df.select(*polls.RACE_PARTY, "end_date", "pct")
        return projected_df.writeStream.foreachBatch(self.table.absorb)

    def result(self) -> DataFrame:
        return self.table.averages().drop("last_delivery")


class WeeklyPollMeans(PollJob):
    """Maintains mean poll shares per state and week.

    Streaming state grows with the number of weeks, not the number of answers.
    """

    @cached_property
    def table(self) -> KeyedTable:
        keys = ["cycle", "week_start", "state_po", "party"]
        return KeyedTable(self.spark, self.table_dir, keys, period="cycle")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return create_update_writer(
            polls.compute_weekly_means(stream_df, self.state_codes), self.table.upsert
        )

    def result(self) -> DataFrame:
        return self.table.read()
