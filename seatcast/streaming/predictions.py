"""Streaming jobs for district scoring and model monitoring."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from seatcast.functions.dates import utc_date
from seatcast.models.classifier import Classifier
from seatcast.operators.metrics import COUNTS, confusion_counts, compute_rate
from seatcast.plans.evaluation import is_scorable
from seatcast.sources.keyed_table import KeyedTable
from seatcast.sources.tables import Tables
from seatcast.streaming.job import StreamingJob, create_update_writer

MODEL_DAY = ("model_id", "scored_on")
ROCKSDB_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
SCORE_SCHEMA = "row_id bigint, year int, probability double, prediction int"


class DistrictScores(StreamingJob):
    """Appends a prediction for each model input row. The job is stateless and needs no shuffle."""

    source = "model_inputs"

    def __init__(self, spark: SparkSession, output_dir: str, classifier: Classifier):
        super().__init__(spark, output_dir)
        self.classifier = classifier

    @classmethod
    def over(
        cls, inputs: Tables, output_dir: str, model: str = "with_polls"
    ) -> DistrictScores:
        return cls(
            inputs.spark,
            output_dir,
            Classifier.from_node_table(inputs["forest_nodes"], model),
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        scored_df = self.classifier.predict(stream_df).to(
            StructType.fromDDL(SCORE_SCHEMA)
        )
        return scored_df.writeStream.format("parquet").option("path", self.table_dir)

    def result(self) -> DataFrame:
        return self.spark.read.schema(SCORE_SCHEMA).parquet(self.table_dir)


class DailyMetrics(StreamingJob):
    """Maintains confusion matrix counts and accuracy per model and UTC day.

    Predictions are deduplicated no matter how late they arrive, so the state retains all of them.
    It is stored on disk in RocksDB because it would eventually exceed executor memory.
    """

    source = "prediction_log"
    settings = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STORE,
        # Counting state rows costs a lookup per write. With it off, progress reports show 0 rows.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.table_dir, MODEL_DAY)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle.
        scored_on = utc_date(F.col("scored_at")).alias("scored_on")
        predictions_df = (
            stream_df.filter(is_scorable())
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("prediction_id", "model_id", scored_on, "label", "probability")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )
        # Drop the prediction IDs so Spark does not treat the batch as partitioned by them. Otherwise
        # the merge gets a cache miss when it reuses the counts, and the state is updated twice.
        new_predictions_df = predictions_df.filter("is_new").select(
            *MODEL_DAY, "label", "probability"
        )
        return create_update_writer(new_predictions_df, self._absorb)

    def result(self) -> DataFrame:
        return self.table.read()

    def _absorb(self, predictions_df: DataFrame, batch_id: int) -> bool:
        counts = _with_accuracy(confusion_counts(predictions_df, MODEL_DAY))
        return self.table.merge(counts, batch_id, _combine_counts)


def _combine_counts(counts: DataFrame) -> DataFrame:
    return _with_accuracy(
        counts.groupBy(*MODEL_DAY).agg(*(F.sum(c).alias(c) for c in COUNTS))
    )


def _with_accuracy(counts: DataFrame) -> DataFrame:
    return counts.withColumn("accuracy", compute_rate("accuracy"))
