"""Out-of-core training and scoring of large forests, a few boosting rounds at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.models.boosting import FitSpec, Trainer
from seatcast.models.forest import (
    NODE_SCHEMA,
    Forest,
    collect_nodes,
    margins,
    to_probability,
)
from seatcast.models.settings import ForestSettings
from seatcast.models.training_set import TrainingSet
from seatcast.operators.frames import TooLargeError
from seatcast.sources import storage


@dataclass(frozen=True, eq=False)
class StoredForest:
    """A forest backed by a ``nodes`` table in shared storage, loaded ``max_nodes`` at a time."""

    features: tuple[str, ...]
    nodes: DataFrame
    max_nodes: int

    @cached_property
    def n_trees(self) -> int:
        return self.nodes.filter(F.col("node") == 0).count()

    @property
    def n_nodes(self) -> int:
        return sum(self._round_sizes.values())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return self.nodes

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Score ``features`` into a ``probability`` column, in one pass per chunk of the forest."""
        if df.isStreaming:
            raise TooLargeError(
                f"A stream is scored with at most {self.max_nodes:,} tree nodes"
            )
        # The column accumulates log-odds until every chunk has been applied.
        df = df.withColumn("probability", F.lit(0.0))
        for chunk in self._parts():
            margin = F.col("probability") + margins([chunk], F.col("features"))[0]
            df = storage.checkpoint(df.withColumn("probability", margin))
        return df.withColumn("probability", to_probability(F.col("probability")))

    @cached_property
    def _round_sizes(self) -> dict[int, int]:
        return dict(sorted(self.nodes.groupBy("boost_round").count().collect()))

    def _parts(self) -> Iterator[Forest]:
        """Yield chunks of whole, consecutive rounds, each as large as ``max_nodes`` allows."""
        chunks, remaining_capacity = [], 0
        for boost_round, n_nodes in self._round_sizes.items():
            if n_nodes > remaining_capacity:
                chunks.append([])
                remaining_capacity = self.max_nodes
            chunks[-1].append(boost_round)
            remaining_capacity -= n_nodes
        for chunk in chunks:
            nodes_df = self.nodes.filter(
                F.col("boost_round").between(chunk[0], chunk[-1])
            )
            yield Forest.from_nodes(
                collect_nodes(nodes_df, self.max_nodes), self.features
            )


def fit_in_parts(
    examples: DataFrame,
    features: Sequence[str],
    settings: ForestSettings,
    validation: DataFrame | None = None,
) -> Forest | StoredForest:
    """Train the same forest as ``fit_forest``, spilling trees whenever they exceed ``max_nodes``."""
    spark, spill_dirs = examples.sparkSession, []
    training_set = TrainingSet.of(
        examples, features, settings.max_bins, validation=validation
    )
    with closing(Trainer(training_set, settings.base_probability)) as trainer:
        (fitted,) = trainer.fit([FitSpec(settings)])
        if not fitted.branch.is_overfull:
            return fitted.forest
        while fitted.branch.rounds:
            spill_dirs.append(storage.new_scratch_dir(spark, "trees"))
            fitted.all_rounds.to_frame(spark).write.parquet(spill_dirs[-1])
            (fitted,) = trainer.fit([FitSpec(settings, resume=fitted.without_trees())])

    nodes_df = spark.read.schema(NODE_SCHEMA).parquet(*spill_dirs)
    curve = fitted.validation_loss
    retained_df = (
        nodes_df.filter(F.col("boost_round") <= curve.best)
        if curve.losses
        else nodes_df
    )
    return StoredForest(training_set.features, retained_df, settings.max_nodes)
