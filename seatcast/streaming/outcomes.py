"""Streaming job that updates contest leaders as election results arrive."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from seatcast.plans.outcomes import (
    CONTEST,
    LEADER_COUNTS,
    combine_leaders,
    summarize_contest_leaders,
)
from seatcast.sources.keyed_table import KeyedTable
from seatcast.streaming.job import StreamingJob


class ContestLeaders(StreamingJob):
    """Tracks each contest's top vote count and how many ballot lines (total and REP) have it."""

    source = "house_outcomes"

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.table_dir, CONTEST, period="year")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        projected_df = stream_df.select(*CONTEST, "party", "candidatevotes")
        return projected_df.writeStream.foreachBatch(self._absorb)

    def result(self) -> DataFrame:
        return self.table.read().select(
            *CONTEST, "n_lines", "top_votes", *LEADER_COUNTS
        )

    def _absorb(self, lines: DataFrame, batch_id: int) -> None:
        self.table.merge(summarize_contest_leaders(lines), batch_id, combine_leaders)
