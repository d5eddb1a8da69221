"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are unit vectors in random order, so each layer can use a prefix of them. Each layer is a
matrix of neighbour ids, padded with -1. Searches and insertions are batched so that they can be
vectorised with NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from seatcast.llm.arrays import concat_ranges

EXPANSIONS_PER_STEP = 4
VALUES_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class HnswGraph:
    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build a graph from ``vectors``. The bottom layer allows ``2 * degree`` neighbours."""
        shapes = _layer_shapes(len(vectors), degree)
        graph = cls(vectors, [np.full(shape, -1, np.int32) for shape in shapes])
        nodes = np.arange(len(vectors))
        for start in nodes[:: graph.batch_size]:
            graph._insert(nodes[start : start + graph.batch_size], degree, beam)
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, degree: int
    ) -> HnswGraph:
        shapes = _layer_shapes(len(vectors), degree)
        flat_layers = np.split(neighbours, np.cumsum(np.prod(shapes, axis=1))[:-1])
        return cls(vectors, list(map(np.reshape, flat_layers, shapes)))

    def flat(self) -> np.ndarray:
        """Flatten all neighbour matrices into one array, bottom layer first."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    @property
    def batch_size(self) -> int:
        return int(np.clip(VALUES_PER_BATCH // self.vectors.shape[1], 32, 256))

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to ``beam`` approximate nearest neighbours per unit query vector, unsorted."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points, _ = self._search_layer(layer, queries, entry_points, 1)
        return self._search_layer(self.layers[0], queries, entry_points, beam)[0]

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> None:
        vectors = self.vectors[nodes]
        nearest = np.full((len(nodes), 1), 0 if nodes[0] else -1, np.int32)
        for layer in reversed(self.layers):
            new_nodes = nodes[nodes < len(layer)]
            nearest, similarities = self._search_layer(
                layer, vectors, nearest, beam if new_nodes.size else 1
            )
            if new_nodes.size:
                # Nodes in this batch are not in the graph yet, so compare them directly.
                batch_similarities = self.vectors[new_nodes] @ self.vectors[new_nodes].T
                np.fill_diagonal(batch_similarities, -np.inf)
                candidates = np.hstack(
                    [nearest[: len(new_nodes)], np.tile(new_nodes, (len(new_nodes), 1))]
                )
                similarities = np.hstack(
                    [similarities[: len(new_nodes)], batch_similarities]
                )
                neighbours = self._diverse(candidates, similarities, degree, beam)
                layer[new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer, new_nodes, neighbours)

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges, pruning overfull neighbour lists with the diversity heuristic."""
        has_reverse_edge = (layer[neighbours] == nodes[:, None, None]).any(axis=2)
        rows, slots = np.nonzero((neighbours >= 0) & ~has_reverse_edge)
        sources = nodes[rows]
        targets = neighbours[rows, slots]
        max_degree = layer.shape[1]
        similarities = np.einsum(
            "ij,ij->i", self.vectors[sources], self.vectors[targets]
        )
        sources = sources[np.lexsort((-similarities, targets))]
        targets, counts = np.unique(targets, return_counts=True)
        incoming = np.full((len(targets), counts.max(initial=0)), -1, np.int32)
        incoming[
            np.repeat(np.arange(len(targets)), counts), concat_ranges(0, counts)
        ] = sources

        merged = -np.sort(
            -np.hstack([layer[targets], incoming[:, :max_degree]]), axis=1
        )
        layer[targets] = merged[:, :max_degree]
        degrees = np.count_nonzero(merged >= 0, axis=1)
        for degree in np.unique(degrees[degrees > max_degree]):
            overfull_nodes = targets[degrees == degree]
            candidates = merged[degrees == degree, :degree]
            similarities = np.einsum(
                "ijk,ik->ij", self.vectors[candidates], self.vectors[overfull_nodes]
            )
            layer[overfull_nodes] = self._diverse(
                candidates, similarities, max_degree, degree
            )

    def _diverse(
        self,
        candidates: np.ndarray,
        similarities: np.ndarray,
        k: int,
        max_candidates: int,
    ) -> np.ndarray:
        """Select ``k`` neighbours, preferring those closer to the node than to any already selected."""
        order = np.argsort(-similarities, axis=1)[:, :max_candidates]
        similarities = np.take_along_axis(similarities, order, 1)
        candidates = np.where(
            similarities > -np.inf, np.take_along_axis(candidates, order, 1), -1
        )
        vectors = self.vectors[candidates]
        dominates = (
            vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
            > similarities[:, None, :]
        )
        is_pruned = candidates < 0
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, kind="stable")[:, :k], 1
        )

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer until every node in each query's beam is expanded."""
        nodes = np.full((len(queries), beam), -1, np.int32)
        similarities = np.full(nodes.shape, -np.inf, np.float32)
        in_frontier = np.zeros(nodes.shape, bool)
        # The extra column marks the padding value, -1, as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = True
        active = np.arange(len(queries))
        candidate_groups = [entry_points]
        while active.size:
            unvisited_masks = []
            for group in candidate_groups:
                unvisited_masks.append(~visited[active[:, None], group])
                visited[active[:, None], group] = True
            is_unvisited = np.hstack(unvisited_masks)
            candidates = np.where(is_unvisited, np.hstack(candidate_groups), -1)
            scores = np.full(candidates.shape, -np.inf, np.float32)
            query_vectors = np.repeat(queries[active], is_unvisited.sum(axis=1), axis=0)
            candidate_vectors = self.vectors.take(candidates[is_unvisited], axis=0)
            scores[is_unvisited] = np.einsum(
                "ij,ij->i", candidate_vectors, query_vectors
            )

            top_indices = _top_k_indices(
                np.hstack([similarities[active], scores]), beam
            )
            for state, updates in (
                (nodes, candidates),
                (similarities, scores),
                (in_frontier, is_unvisited),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], updates]), top_indices, 1
                )

            active = active[in_frontier[active].any(axis=1)]
            frontier_scores = np.where(
                in_frontier[active], similarities[active], -np.inf
            )
            to_expand = active[:, None], _top_k_indices(
                frontier_scores, min(beam, EXPANSIONS_PER_STEP)
            )
            candidate_groups = np.where(
                in_frontier[to_expand][..., None], layer[nodes[to_expand]], -1
            ).swapaxes(0, 1)
            in_frontier[to_expand] = False
        return nodes, similarities


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(n_nodes, 2 * degree)]
    while (n_nodes := n_nodes // degree) > 1:
        shapes.append((n_nodes, degree))
    return shapes


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(values, -k, axis=1)[:, -k:]
