"""Base class and helpers for streaming jobs that maintain an output table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seatcast.session import temporary_settings
from seatcast.sources.arrivals import replay_as_stream
from seatcast.sources.tables import Tables

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamingJob(ABC):
    """Maintains an output table and its streaming checkpoint under ``output_dir``.

    Every sink skips batches it has already committed, which gives exactly-once results even if the
    job is interrupted and restarted. No job uses a watermark, so late polls and results are never
    dropped.
    """

    # Name of the input table the job consumes.
    source: str
    # Job-specific Spark settings. A streaming query copies them when it starts.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.folder = spark, output_dir
        self.table_dir = f"{output_dir}/table"

    @classmethod
    def over(cls, inputs: Tables, output_dir: str) -> StreamingJob:
        """Create the job, loading any required lookup table or model from ``inputs``."""
        return cls(inputs.spark, output_dir)

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job with the given trigger, e.g. ``processingTime="1 minute"``."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with temporary_settings(
            self.spark, {**_get_local_shuffle_conf(self.spark), **self.settings}
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the last run, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    @classmethod
    def backfill(cls, inputs: Tables, output_dir: str) -> DataFrame:
        """Replay the entire source table through the job in multiple micro-batches."""
        return cls.over(inputs, output_dir).catch_up(
            replay_as_stream(inputs, cls.source, f"{output_dir}/inbox")
        )


def create_update_writer(
    aggregated_df: DataFrame, write_batch: Callable[[DataFrame, int], bool]
) -> DataStreamWriter:
    """Create an update-mode writer for a streaming aggregation.

    ``write_batch`` returns whether it applied the batch's updates.
    """

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not write_batch(updates_df, batch_id):
            # Consume skipped batches too: Spark only commits aggregation state when a batch is read.
            updates_df.write.format("noop").mode("append").save()

    return aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch)


def _get_local_shuffle_conf(spark: SparkSession) -> dict[str, str]:
    """In local mode, default to one shuffle partition (and state store) per core instead of 200."""
    sc = spark.sparkContext
    is_unset = spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    is_local = sc.master.startswith("local")
    return (
        {SHUFFLE_PARTITIONS_KEY: str(sc.defaultParallelism)}
        if is_unset and is_local
        else {}
    )
