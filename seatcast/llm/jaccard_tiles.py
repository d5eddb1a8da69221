"""Executor-side pruning and verification of candidate pairs within LSH tiles.

Each tile row holds a ``bucket``, its ``band``, the ``low`` and ``high`` blocks to compare, and
their ``members`` sorted by block. Pairs are materialised only in this module, one chunk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from seatcast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_by_weight,
    concat_ranges,
)
from seatcast.llm.minhash import MinHasher, hash_shingles
from seatcast.llm.words import TEXT_BYTES_PER_STEP

TILE_KEYS = ("band", "bucket", "low", "high")
PAIRS_PER_STEP = 1 << 18
SHINGLES_PER_PRODUCT = 4_096


def promising_members(
    batches: Iterator[pa.RecordBatch], hasher: MinHasher
) -> Iterator[pa.RecordBatch]:
    """Yield the members still in a candidate pair after pruning, with their tile keys."""
    for batch in batches:
        tile_sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for rows in split_by_weight(tile_sizes**2, PAIRS_PER_STEP):
            tiles = _TileBatch(batch[rows])
            candidate_indices = np.flatnonzero(
                np.bincount(tiles.promising_pairs(hasher).ravel())
            )
            keys = batch[rows].select(TILE_KEYS).take(tiles.owners[candidate_indices])
            yield keys.append_column("member", tiles.members.take(candidate_indices))


def verified_links(
    batches: Iterator[pa.RecordBatch], hasher: MinHasher
) -> Iterator[pa.RecordBatch]:
    """Yield each linked ``node`` with its ``links`` count and component ``root`` in these tiles."""
    for batch in batches:
        all_tiles = _TileBatch(batch)
        text_bytes = np.diff(
            lengths_to_offsets(all_tiles.field("bytes"))[all_tiles.offsets]
        )
        for rows in split_by_weight(
            text_bytes + 8 * np.diff(all_tiles.offsets) ** 2, TEXT_BYTES_PER_STEP
        ):
            tiles = _TileBatch(batch[rows])
            pairs = tiles.promising_pairs(hasher)
            pairs = pairs[
                :, tiles.similarities(pairs, hasher.width) >= hasher.threshold
            ]
            nodes, node_indices = np.unique(tiles.field("node"), return_inverse=True)
            link_counts = np.zeros(len(nodes), np.int64)
            np.add.at(
                link_counts,
                node_indices[pairs].ravel(),
                tiles.field("copies")[pairs[::-1]].ravel(),
            )
            roots = nodes[_find_component_roots(node_indices[pairs], len(nodes))]
            yield pa.record_batch(
                {"node": nodes, "root": roots, "links": link_counts}
            ).filter(link_counts > 0)


class _TileBatch:
    """A batch of tiles with their members flattened into one array."""

    def __init__(self, batch: pa.RecordBatch):
        self.rows = batch
        self.members = batch["members"].flatten()
        self.offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        self.owners = offsets_to_parent_indices(self.offsets)

    def field(self, name: str) -> np.ndarray:
        return self.members.field(name).to_numpy()

    def promising_pairs(self, hasher: MinHasher) -> np.ndarray:
        """Pair each low-block member with later high-block members, then prune by signature."""
        band, _, low, high = (
            self.rows[key].to_numpy()[self.owners] for key in TILE_KEYS
        )
        member_indices = np.arange(len(self.members))
        block = self.field("block")
        tile_end = self.offsets[1:][self.owners]
        high_sizes = np.diff(lengths_to_offsets(block == high)[self.offsets])
        candidate_start = np.maximum(
            member_indices + 1, tile_end - high_sizes[self.owners]
        )
        pair_counts = np.where(block == low, tile_end - candidate_start, 0)
        pairs = np.stack(
            [
                np.repeat(member_indices, pair_counts),
                concat_ranges(candidate_start, pair_counts),
            ]
        )
        return hasher.prune(hasher.matrix(self.members.field("signature")), pairs, band)

    def similarities(self, pairs: np.ndarray, width: int) -> np.ndarray:
        """Compute the exact Jaccard similarity of each pair's shingle sets."""
        hashes, offsets = hash_shingles(self.members.field("text"), width)
        similarities = np.empty(pairs.shape[1])
        pairs_by_tile = pd.Series(similarities).groupby(self.owners[pairs[0]]).indices
        for tile, pair_indices in pairs_by_tile.items():
            start, end = self.offsets[tile : tile + 2]
            tile_offsets = offsets[start : end + 1]
            overlaps = _count_shared_shingles(
                hashes[tile_offsets[0] : tile_offsets[-1]],
                offsets_to_parent_indices(tile_offsets),
                end - start,
            )
            left, right = pairs[:, pair_indices] - start
            intersection = overlaps[left, right]
            similarities[pair_indices] = intersection / (
                overlaps[left, left] + overlaps[right, right] - intersection
            )
        return similarities


def _count_shared_shingles(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the distinct shingles shared by each pair of texts. The diagonal holds set sizes."""
    flat_indices = np.sort(pd.factorize(hashes)[0] * n_texts + text_indices)
    shingle_ids, text_indices = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], n_texts
    )
    set_sizes = np.bincount(text_indices, minlength=n_texts)

    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    columns = lengths_to_offsets(is_shared)[shingle_ids[shared_mask]]
    text_indices = text_indices[shared_mask]
    n_shared = is_shared.sum()
    overlaps = np.zeros((n_texts, n_texts))
    for start in range(0, n_shared, SHINGLES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + SHINGLES_PER_PRODUCT]))
        incidence = np.zeros(
            (n_texts, min(SHINGLES_PER_PRODUCT, n_shared - start)), np.float32
        )
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, set_sizes)
    return overlaps


def _find_component_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
