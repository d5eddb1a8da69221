"""A model's rows and current log-odds, packed into size-bounded slices, one per Spark row.

Boosting makes many passes over its rows. Packing transfers them between the JVM and Python as a
few buffers, which avoids per-row serialization in every pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from seatcast.models.trees import Trees, add_leaf_values, summed_log_loss

SLICE_SCHEMA = """
    model bigint, part bigint, n_validation bigint, draws binary, labels binary, bins binary,
    margins binary, best_margins binary"""


class Slice(NamedTuple):
    """One partition (``part``) of a model's rows, ordered as training, validation, then held-out.

    Only training rows have ``draws``, the 64-bit hashes used for sampling. ``bins`` has one row per
    feature. ``best_margins`` holds the held-out margins at the best round, excluding the latest.
    """

    model: int
    part: int
    n_validation: int
    draws: np.ndarray
    labels: np.ndarray
    bins: np.ndarray
    margins: np.ndarray
    best_margins: np.ndarray

    @classmethod
    def from_row(cls, row: dict) -> Slice:
        """Deserialize a slice from a ``SLICE_SCHEMA`` row."""
        return cls(
            row["model"],
            row["part"],
            row["n_validation"],
            np.frombuffer(row["draws"], np.uint64),
            np.frombuffer(row["labels"], np.uint8),
            np.frombuffer(row["bins"], np.uint8).reshape(-1, len(row["labels"])),
            np.frombuffer(row["margins"], np.float64),
            np.frombuffer(row["best_margins"], np.float64),
        )

    @property
    def held_out(self) -> slice:
        return slice(len(self.draws) + self.n_validation, None)

    def with_trees(self, trees: Trees, previous_was_best: bool) -> Slice:
        """Return the slice with one more boosting round applied.

        ``previous_was_best`` indicates whether the preceding round was the best so far.
        """
        margins = self.margins.copy()
        add_leaf_values(trees, self.bins, margins)
        best_margins = (
            self.margins[self.held_out] if previous_was_best else self.best_margins
        )
        return self._replace(margins=margins, best_margins=best_margins)

    def validation_loss(self) -> float:
        """Return the log loss summed over the validation rows."""
        validation_rows = slice(len(self.draws), self.held_out.start)
        return summed_log_loss(
            self.margins[validation_rows], self.labels[validation_rows] == 1
        )

    def to_batch(self, **extras) -> pa.RecordBatch:
        """Serialize the slice as one ``SLICE_SCHEMA`` row, appending any ``extras`` as columns."""
        values = (
            value.tobytes() if isinstance(value, np.ndarray) else value
            for value in self
        )
        return pa.RecordBatch.from_pylist(
            [dict(zip(self._fields, values, strict=True)) | extras]
        )


def read_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[Slice]:
    """Yield the slices in a partition of ``SLICE_SCHEMA`` rows."""
    for batch in batches:
        for index in range(len(batch)):
            (row,) = batch.slice(index, 1).to_pylist()
            yield Slice.from_row(row)
