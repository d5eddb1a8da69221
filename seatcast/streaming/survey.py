"""Streaming jobs that update survey tables as records and district rows arrive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seatcast.functions.payloads import extract_numeric_entries
from seatcast.operators import wide
from seatcast.plans import records
from seatcast.plans.districts import TEST_YEAR, covered
from seatcast.sources import storage
from seatcast.sources.keyed_table import KeyedTable
from seatcast.sources.snapshots import get_variable_columns
from seatcast.sources.tables import snapshot_name
from seatcast.streaming.job import StreamingJob

# Keep buckets small because a record can contain thousands of values.
RECORDS_PER_BUCKET = 10_000


class LatestRecords(StreamingJob):
    """Maintains the latest valid record per district and year, with its numeric values as a map."""

    source = "survey_records"

    @cached_property
    def table(self) -> KeyedTable:
        partition_options = {"period": "year", "rows_per_bucket": RECORDS_PER_BUCKET}
        return KeyedTable(
            self.spark, self.table_dir, records.DISTRICT_YEAR_KEYS, **partition_options
        )

    @cached_property
    def quarantine_dir(self) -> str:
        return f"{self.folder}/quarantine"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return records.with_keys_and_status(stream_df).writeStream.foreachBatch(
            self._absorb
        )

    def result(self) -> DataFrame:
        n_values = F.size("values").alias("n_values")
        return self.table.read().select(
            *records.DISTRICT_YEAR_KEYS, "state", "record_id", n_values
        )

    def _absorb(self, keyed_df: DataFrame, batch_id: int) -> None:
        storage.materialize_once(
            self.spark,
            f"{self.quarantine_dir}/batch={batch_id}",
            lambda: records.get_unusable_records(keyed_df),
        )
        values = extract_numeric_entries(F.col("payload"), records.IDENTITY_KEYS)
        parsed_df = (
            records.usable(keyed_df).withColumn("values", values).drop("payload")
        )
        self.table.merge(records.newest(parsed_df), batch_id, records.newest)


class FeatureScreen(StreamingJob):
    """Tracks which variables have no missing or negative values in any covered district."""

    source = snapshot_name(TEST_YEAR)

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.table_dir, ["variable"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return covered(stream_df).writeStream.foreachBatch(self._absorb)

    def result(self) -> DataFrame:
        return self.table.read().select(
            "variable", "n_rows", "n_bad", "kept", "first_bad"
        )

    def _absorb(self, districts_df: DataFrame, batch_id: int) -> None:
        self.table.merge(
            _screen_variables(districts_df, get_variable_columns(districts_df)),
            batch_id,
            _merge_screening_results,
        )


def _screen_variables(districts_df: DataFrame, variables: Sequence[str]) -> DataFrame:
    invalid_counts_df = (
        wide.unpivot_variables(districts_df, variables, ["geo_id"])
        .filter(wide.is_invalid_cell())
        .groupBy("position")
        .agg(F.count("*").alias("n_bad"), F.min("geo_id").alias("first_bad"))
    )
    stats_df = (
        wide.complete_variable_stats(districts_df, variables, invalid_counts_df)
        .drop("position")
        .fillna(0, ["n_bad"])
    )
    return stats_df.withColumn("kept", F.col("n_bad") == 0)


def _merge_screening_results(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy("variable").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_bad").alias("n_bad"),
        F.min("first_bad").alias("first_bad"),
        F.bool_and("kept").alias("kept"),
    )
