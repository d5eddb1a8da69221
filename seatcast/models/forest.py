"""Fitted boosted forest: batch scoring and serialization to and from a node table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.models.settings import ForestSettings
from seatcast.models.trees import (
    LEAF,
    Trees,
    add_leaf_values,
    make_leaf_level,
    stack_levels,
    summed_log_loss,
)
from seatcast.operators.frames import collect_bounded
from seatcast.operators.matrices import map_vectors
from seatcast.operators.reduction import reduce_matrix

NODE_SCHEMA = """
    boost_round int, tree int, node int, feature string, threshold double,
    left_node int, right_node int, leaf_value double, gain double, cover double"""


@dataclass(frozen=True, eq=False)
class Forest:
    """Tree ensemble keyed by boosting round. Leaf values sum to the positive-class log-odds.

    ``features`` lists the feature names in input vector order.
    """

    features: tuple[str, ...]
    rounds: dict[int, Trees]

    @property
    def n_trees(self) -> int:
        return sum(trees.n_trees for trees in self.rounds.values())

    @property
    def n_nodes(self) -> int:
        return sum(trees.n_nodes for trees in self.rounds.values())

    def head(self, n_rounds: int) -> Forest:
        """Return the forest truncated to its first ``n_rounds`` boosting rounds."""
        return replace(self, rounds=dict(islice(self.rounds.items(), n_rounds)))

    def probability(self, vectors: Column) -> Column:
        """Return the positive-class probability for each feature vector."""
        return predict_probabilities([self], vectors)[0]

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column predicted from the ``features`` column."""
        return df.withColumn("probability", self.probability(F.col("features")))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. Roots are node 0; leaves have no feature and child IDs of -1."""
        tables = (
            _trees_to_node_table(n, trees, self.features)
            for n, trees in self.rounds.items()
        )
        return spark.createDataFrame(pa.concat_tables(tables), NODE_SCHEMA).coalesce(1)

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, features: Sequence[str]) -> Forest:
        """Rebuild a forest from a collected node table. Row order does not matter."""
        if unknown := set(get_split_features(nodes)) - set(features):
            raise ValueError(
                f"The trees split on unknown features: {', '.join(sorted(unknown))}"
            )
        by_round = nodes.groupby("boost_round")
        return cls(
            tuple(features),
            {int(n): _node_table_to_trees(rows, features) for n, rows in by_round},
        )


def collect_nodes(
    nodes_df: DataFrame, max_nodes: int = ForestSettings.max_nodes
) -> pd.DataFrame:
    """Collect a node table to the driver after checking it is small enough to send to executors."""
    return collect_bounded(nodes_df, max_nodes, "tree nodes").to_pandas()


def get_split_features(nodes: pd.DataFrame) -> list[str]:
    """Return the sorted names of the features used in a node table's splits."""
    return sorted(nodes.loc[nodes["left_node"] != LEAF, "feature"].unique())


def margins(forests: Sequence[Forest], vectors: Column) -> Column:
    """Return an array column of log-odds, one per forest. All must use the same features."""
    models = [list(forest.rounds.values()) for forest in forests]

    def score_batch(matrix: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(matrix.T)
        batch_margins = np.zeros((len(models), len(matrix)))
        for rounds, model_margins in zip(models, batch_margins, strict=True):
            for trees in rounds:
                add_leaf_values(trees, columns, model_margins)
        return batch_margins.T

    return map_vectors(vectors, _common_feature_count(forests), score_batch)


def predict_probabilities(forests: Sequence[Forest], vectors: Column) -> Column:
    """Return an array column of positive-class probabilities, one per forest."""
    return F.transform(margins(forests, vectors), to_probability)


def to_probability(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def compute_loss_curves(
    forests: Sequence[Forest], examples_df: DataFrame
) -> list[tuple[float, ...]]:
    """Compute each forest's mean log loss after every boosting round in a single pass.

    The curves are empty if there are no examples.
    """
    models = [list(forest.rounds.values()) for forest in forests]

    def count_and_sum_losses(matrix: np.ndarray) -> np.ndarray:
        is_positive = matrix[:, 0] == 1
        columns = np.ascontiguousarray(matrix[:, 1:].T)
        losses = [
            loss
            for rounds in models
            for loss in _iter_round_losses(rounds, columns, is_positive)
        ]
        return np.array([len(matrix), *losses])

    labelled_df = examples_df.select(
        F.array_prepend("features", F.col("label").cast("double"))
    )
    width = _common_feature_count(forests) + 1
    n_sums = sum(map(len, models)) + 1
    totals = reduce_matrix(labelled_df, width, count_and_sum_losses, sum, 8 * n_sums)
    mean_losses = iter([] if totals is None else (totals[1:] / totals[0]).tolist())
    return [tuple(islice(mean_losses, len(rounds))) for rounds in models]


def _iter_round_losses(
    rounds: Sequence[Trees], columns: np.ndarray, is_positive: np.ndarray
) -> Iterator[float]:
    log_odds = np.zeros(len(is_positive))
    for trees in rounds:
        add_leaf_values(trees, columns, log_odds)
        yield summed_log_loss(log_odds, is_positive)


def _common_feature_count(forests: Sequence[Forest]) -> int:
    if len({forest.features for forest in forests}) != 1:
        raise ValueError("Forests that are scored together must share their features")
    return len(forests[0].features)


def _trees_to_node_table(
    boost_round: int, trees: Trees, features: Sequence[str]
) -> pa.Table:
    node_ids = pd.Series(trees.tree).groupby(trees.tree).cumcount().to_numpy()
    is_split = trees.feature != LEAF
    return pa.table(
        {
            "boost_round": np.full(trees.n_nodes, boost_round),
            "tree": trees.tree,
            "node": node_ids,
            "feature": np.array([*features, ""], object)[trees.feature],
            "threshold": np.where(is_split, trees.threshold, 0.0),
            "left_node": np.where(is_split, node_ids[trees.right] - 1, LEAF),
            "right_node": np.where(is_split, node_ids[trees.right], LEAF),
            "leaf_value": np.where(is_split, 0.0, trees.value),
            "gain": pa.array(trees.gain, from_pandas=True),
            "cover": pa.array(trees.cover, from_pandas=True),
        }
    )


def _node_table_to_trees(nodes: pd.DataFrame, features: Sequence[str]) -> Trees:
    """Arrange one boosting round's nodes in breadth-first order, with siblings adjacent."""
    columns = {name: np.full(len(nodes), np.nan) for name in ("gain", "cover")}
    columns |= {name: nodes[name].to_numpy() for name in nodes}
    feature_indices = pd.Index(features).get_indexer(columns["feature"])
    tree_key = columns["tree"].astype(np.int64) << 32
    node_index = pd.Index(tree_key + columns["node"])

    roots = np.flatnonzero(columns["node"] == 0)
    rows, levels, n_visited = roots[tree_key[roots].argsort()], [], 0
    while len(rows):
        tree, value, cover = (
            columns[name][rows] for name in ("tree", "leaf_value", "cover")
        )
        level = make_leaf_level(n_visited, tree, len(levels), value, cover)
        n_visited += len(rows)
        if n_visited > len(nodes) or rows.min() < 0:
            raise ValueError(
                "The node table holds no trees: a node is missing or reached twice"
            )
        is_split = columns["left_node"][rows] != LEAF
        parents = rows[is_split]
        level.feature[is_split] = feature_indices[parents]
        level.threshold[is_split] = columns["threshold"][parents]
        level.gain[is_split] = columns["gain"][parents]
        level.right[is_split] = n_visited + 1 + 2 * np.arange(len(parents))
        levels.append(level)
        children = np.column_stack(
            [columns["left_node"][parents], columns["right_node"][parents]]
        )
        rows = node_index.get_indexer((tree_key[parents, None] + children).ravel())
    return stack_levels(*levels)
