"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Rows are hash-partitioned by id, so a large cluster of vectors does not skew any single task.
Queries are sent to every shard in blocks, and the top results from each shard are merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from seatcast.llm.hnsw import HnswGraph
from seatcast.llm.model_store import load_model, save_model
from seatcast.llm.shards import MAX_PARTITIONS, checkpoint_and_release, unpack_fields
from seatcast.operators.frames import require_columns

DEGREE = 16
BUILD_BEAM = 100
SEARCH_BEAM = 200
VALUES_PER_SHARD = 1 << 21
MIN_SHARDS = 8
QUERIES_PER_BLOCK = 4_096
SHARDS = """shard int, dimension int, ids array<long>, id_offsets array<long>,
    vectors array<double>, neighbours array<int>"""
MATCHES = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A sharded HNSW index. ``shards`` stores each graph as one row of flat arrays.

    Inputs require ``vec_id`` and ``embedding``; other columns are ignored. A row is skipped if its
    id is null, or its vector is null, zero or has a null or non-finite component. Only vectors of
    the same dimension are compared. Duplicate vectors within a shard share a graph node.
    """

    shards: DataFrame
    n_shards: int
    degree: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        degree: int = DEGREE,
        beam: int = BUILD_BEAM,
        values_per_shard: int = VALUES_PER_SHARD,
    ) -> VectorIndex:
        """Build the index, with up to roughly ``values_per_shard`` vector components per shard."""
        if not 2 <= degree <= beam:
            raise ValueError(
                "The degree must be at least 2, and the beam at least as large"
            )
        valid_embeddings = _filter_valid_embeddings(embeddings)
        n_values = valid_embeddings.agg(F.sum("dimension")).first()[0] or 0
        n_shards = max(MIN_SHARDS, math.ceil(n_values / values_per_shard))
        groups = _spread(
            valid_embeddings.withColumn("shard", _hash_bucket(n_shards)),
            "shard",
            n_shards,
        )
        shards = groups.applyInArrow(
            lambda group: _build_shard(group, degree, beam), SHARDS
        )
        return cls(checkpoint_and_release(shards), n_shards, degree)

    def save(self, folder: str) -> None:
        save_model(
            folder,
            VectorIndex,
            [self.shards],
            n_shards=self.n_shards,
            degree=self.degree,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VectorIndex:
        (shards,), params = load_model(spark, folder, VectorIndex)
        return cls(shards, **params)

    def search(
        self, queries: DataFrame, k: int, beam: int | None = SEARCH_BEAM
    ) -> DataFrame:
        """Find the ``k`` nearest neighbours of each query, excluding its own id.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the double-precision cosine
        similarity of the original vectors. Ties are broken by ascending id, and duplicate ids count
        once, with their best score. ``beam=None`` bypasses the graphs and runs a brute-force
        search, which provides the ground truth for measuring recall.
        """
        valid_queries = _filter_valid_embeddings(queries)
        n_blocks = max(1, math.ceil(valid_queries.count() / QUERIES_PER_BLOCK))
        task = (F.col("block").cast("long") * self.n_shards + F.col("shard")).alias(
            "task"
        )
        shard_queries = valid_queries.select(
            "*",
            _hash_bucket(n_blocks).alias("block"),
            _explode_range(self.n_shards).alias("shard"),
        )
        graphs = self.shards.withColumn("block", _explode_range(n_blocks))
        n_tasks, degree, beam = (
            n_blocks * self.n_shards,
            self.degree,
            beam and max(beam, k + 1),
        )
        matches = (
            _spread(shard_queries.select("*", task), "task", n_tasks)
            .cogroup(_spread(graphs.select("*", task), "task", n_tasks))
            .applyInArrow(
                lambda block, shard: _search_shard(block, shard, degree, k, beam),
                MATCHES,
            )
        )

        best = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return best.select("query_id", rank, "vec_id", "score").where(
            F.col("rank") <= k
        )

    def recall(self, queries: DataFrame, k: int, beam: int = SEARCH_BEAM) -> float:
        """Return recall@k against a brute-force search, or 1 if there are no true neighbours."""
        retrieved = self.search(queries, k, beam).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        ground_truth = self.search(queries, k, None).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        hits, total = ground_truth.agg(F.count("found"), F.count("*")).first()
        return hits / total if total else 1.0


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    require_columns(embeddings, ["vec_id", "embedding"], "embeddings")
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return embeddings.where(is_valid).select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.size(vector).alias("dimension"),
    )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), n_buckets).cast("int")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _spread(df: DataFrame, key: str, n_tasks: int) -> GroupedData:
    """Repartition and group with one task per ``key`` value, up to ``MAX_PARTITIONS``.

    Graph operations are far more expensive than their input size suggests.
    """
    n_partitions = min(n_tasks, MAX_PARTITIONS)
    assigned = df.withColumn("partition", (F.col(key) % n_partitions).cast("int"))
    return assigned.repartitionById(n_partitions, "partition").groupBy(
        "partition", key, "dimension"
    )


def _build_shard(table: pa.Table, degree: int, beam: int) -> pa.Table:
    values = unpack_fields(table, "vector")[0].reshape(len(table), -1)
    vectors, inverse = np.unique(values, axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[np.argsort(permutation)]
    nodes, ids = np.unique(
        np.stack([permutation[inverse], table["vec_id"].to_numpy()]), axis=1
    )
    arrays = {
        "ids": ids,
        "id_offsets": lengths_to_offsets(np.bincount(nodes)),
        "vectors": vectors.ravel(),
        "neighbours": HnswGraph.build(_l2_normalize(vectors), degree, beam).flat(),
    }
    lists = {
        name: to_list_array([0, len(array)], array) for name, array in arrays.items()
    }
    return pa.table(
        {"shard": table["shard"][:1], "dimension": table["dimension"][:1], **lists}
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, degree: int, k: int, beam: int | None
) -> pa.Table:
    empty_ids = np.empty(0, np.int64)
    results = [
        pd.DataFrame({"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)})
    ]
    if len(queries) and len(shard):
        ids, offsets, values = unpack_fields(shard, "ids", "id_offsets", "vectors")
        query_vectors = _rescale(
            unpack_fields(queries, "vector")[0].reshape(len(queries), -1)
        )
        query_ids = queries["vec_id"].to_numpy()
        vectors = _rescale(values.reshape(-1, query_vectors.shape[1]))
        graph = HnswGraph.from_flat(
            _l2_normalize(vectors), *unpack_fields(shard, "neighbours"), degree
        )
        batch_size = graph.batch_size if beam else 1
        for start in range(0, len(query_vectors), batch_size):
            batch = query_vectors[start : start + batch_size]
            candidates = (
                graph.search(_l2_normalize(batch), beam)
                if beam
                else np.arange(len(vectors))[None]
            )
            query_indices, nodes, scores = _rerank_exact(
                batch, vectors, candidates, k + 1
            )
            counts = np.minimum(offsets[nodes + 1] - offsets[nodes], k + 1)
            matches = {
                "query_id": np.repeat(query_ids[start + query_indices], counts),
                "vec_id": ids[concat_ranges(offsets[nodes], counts)],
                "score": np.repeat(scores, counts),
            }
            results.append(pd.DataFrame(matches))
    neighbours = pd.concat(results).query("query_id != vec_id")
    best = neighbours.sort_values(["score", "vec_id"], ascending=[False, True])
    best = best.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
    return pa.Table.from_pandas(best, preserve_index=False)


def _rerank_exact(
    queries: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, nodes and exact cosines for each query's top ``count``, with ties."""
    candidates = vectors[nodes]
    norms = (
        np.linalg.norm(candidates, axis=2) * np.linalg.norm(queries, axis=1)[:, None]
    )
    scores = np.where(
        nodes >= 0, (candidates * queries[:, None]).sum(axis=2) / norms, -np.inf
    )
    cutoff = np.sort(scores, axis=1)[:, -min(count, nodes.shape[1]), None]
    top_mask = (scores >= cutoff) & (nodes >= 0)
    return np.nonzero(top_mask)[0], nodes[top_mask], scores[top_mask]


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by powers of two so squaring cannot overflow. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
