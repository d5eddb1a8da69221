"""Feature assembly and the classifier that combines it with a forest to make predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from seatcast.functions.columns import double_array
from seatcast.models.forest import (
    NODE_SCHEMA,
    Forest,
    get_split_features,
    collect_nodes,
)
from seatcast.models.stored_forest import StoredForest
from seatcast.operators.frames import require_columns
from seatcast.operators.metrics import prediction
from seatcast.sources import storage


@dataclass(frozen=True)
class Featurizer:
    """Assembles named numeric columns into a single ``features`` vector, without scaling."""

    columns: tuple[str, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Featurizer:
        """Validate the training data's columns and types, and record the feature order."""
        require_columns(df, columns, "The training set")
        for name in columns:
            if not isinstance(df.schema[name].dataType, (NumericType, BooleanType)):
                raise TypeError(f"Feature {name} is not numeric")
        return cls(tuple(columns))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features``. Columns are matched by name, so their order does not matter."""
        require_columns(df, self.columns, "The model's input")
        return df.withColumn("features", double_array(self.columns))

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_manifest(spark, path, {"features": self.columns})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Featurizer:
        return cls(tuple(storage.read_manifest(spark, path)["features"]))


@dataclass(frozen=True)
class Classifier:
    """A forest and the featurizer that assembles its input."""

    forest: Forest | StoredForest

    @classmethod
    def from_node_table(
        cls, nodes_df: DataFrame, model: str, features: Sequence[str] | None = None
    ) -> Classifier:
        """Load one model from a node table. ``features`` defaults to those used in its splits."""
        nodes_pdf = collect_nodes(nodes_df.filter(F.col("model") == model))
        if nodes_pdf.empty:
            raise LookupError(f"The node table has no model named {model}")
        return cls(
            Forest.from_nodes(nodes_pdf, features or get_split_features(nodes_pdf))
        )

    def to_node_table(self, spark: SparkSession, model: str) -> DataFrame:
        """Return the trees as node table rows under the given model name."""
        nodes_df = self.forest.to_frame(spark)
        node_id = F.monotonically_increasing_id().alias("node_id")
        return nodes_df.select(node_id, F.lit(model).alias("model"), "*")

    @property
    def featurizer(self) -> Featurizer:
        return Featurizer(self.forest.features)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` to batch or streaming data without a shuffle."""
        scored_df = self.forest.with_probability(self.featurizer.transform(df))
        return scored_df.withColumn("prediction", prediction()).drop("features")

    def save(self, spark: SparkSession, path: str, **metadata) -> None:
        """Write the trees, then a manifest with the feature order and any extra ``metadata``."""
        storage.write_table(self.forest.to_frame(spark), path)
        manifest = {"features": self.forest.features, "n_nodes": self.forest.n_nodes}
        if isinstance(self.forest, StoredForest):
            manifest["max_nodes"] = self.forest.max_nodes
        storage.write_manifest(spark, path, metadata | manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a saved classifier, raising an error if the manifest or any node is missing."""
        manifest = storage.read_manifest(spark, path)
        features = tuple(manifest["features"])
        n_nodes = manifest["n_nodes"]
        nodes_df = spark.read.schema(NODE_SCHEMA).parquet(path)
        if (n_found := nodes_df.count()) != n_nodes:
            raise storage.IncompleteOutputError(
                f"{path} holds {n_found} of its {n_nodes} nodes"
            )
        if "max_nodes" in manifest:
            return cls(
                StoredForest(
                    features, storage.checkpoint(nodes_df), manifest["max_nodes"]
                )
            )
        return cls(Forest.from_nodes(collect_nodes(nodes_df, n_nodes), features))
