"""Brute-force, single-machine reference implementations for validating the distributed models."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from tests.support import read_pandas

STATES = sorted(set(range(1, 57)) - {3, 7, 14, 43, 52})


class Decomposition(NamedTuple):
    singular_values: np.ndarray
    components: np.ndarray
    ratios: np.ndarray

    @property
    def kept(self) -> np.ndarray:
        return self.components[: max(1, np.sum(self.ratios[:64].cumsum() <= 0.975))]


class Split(NamedTuple):
    feature: str
    threshold: float
    gain: float


def build_feature_matrices(input_dir: str) -> dict[int, pd.DataFrame]:
    """Return a feature matrix per year for the districts in ``STATES``, indexed by ``geo_id``.

    Only variables that are non-null and non-negative in every district and year are included.
    """
    features_by_year = {}
    for year in (2020, 2022):
        snapshot = (
            read_pandas(input_dir, f"snapshot_{year}").set_index("geo_id").sort_index()
        )
        features_by_year[year] = (
            snapshot[snapshot["state"].isin(STATES)].filter(regex="^q").astype(float)
        )
    is_valid = pd.concat(features_by_year.values()).min(skipna=False) >= 0
    return {
        year: pdf[sorted(is_valid.index[is_valid])]
        for year, pdf in features_by_year.items()
    }


def decompose(matrix) -> Decomposition:
    matrix = np.asarray(matrix)
    _, singular_values, vectors = np.linalg.svd(matrix, full_matrices=False)
    above_tolerance = singular_values > 1e-6 * singular_values[0]
    vectors = np.array(
        [row * np.sign(max(row, key=abs)) for row in vectors[above_tolerance]]
    )
    variance_ratios = (matrix @ vectors.T).var(axis=0) / matrix.var(axis=0).sum()
    return Decomposition(singular_values[above_tolerance], vectors, variance_ratios)


def get_split_thresholds(pdf: pd.DataFrame, features) -> dict[str, list[float]]:
    quantile_indices = [step * len(pdf) // 48 for step in range(1, 48)]
    return {
        name: sorted(set(np.sort(pdf[name].to_numpy(float))[quantile_indices]))
        for name in features
    }


def with_gradients(pdf: pd.DataFrame, margin) -> pd.DataFrame:
    probability = 1 / (1 + np.exp(-margin))
    return pdf.assign(
        g=probability - pdf["party_rep"], h=probability * (1 - probability)
    )


def leaf_value(pdf: pd.DataFrame) -> float:
    return -pdf["g"].sum() / (pdf["h"].sum() + 1)


def find_best_split(pdf: pd.DataFrame, cuts: dict[str, list[float]]) -> Split | None:
    """Search all features and thresholds for the highest-gain split, taking the first on ties."""
    g, h = pdf["g"].to_numpy(), pdf["h"].to_numpy()

    def score_node(mask) -> float:
        return g[mask].sum() ** 2 / (h[mask].sum() + 1)

    candidates = []
    for feature, thresholds in cuts.items():
        for threshold in thresholds:
            left = pdf[feature].to_numpy() < threshold
            if min(h[left].sum(), h[~left].sum()) >= 6:
                candidates.append(
                    Split(
                        feature,
                        threshold,
                        score_node(left) + score_node(~left) - score_node(...),
                    )
                )
    return max(candidates, key=lambda split: round(split.gain, 9), default=None)


def iter_leaf_rows(tree: pd.DataFrame, pdf: pd.DataFrame, node: int = 0):
    """Yield each leaf in a tree's node table with the rows routed to it."""
    node_row = tree[tree["node"] == node].iloc[0]
    if node_row["left_node"] == -1:
        yield node_row, pdf
    else:
        goes_left = pdf[node_row["feature"]] < node_row["threshold"]
        yield from iter_leaf_rows(tree, pdf[goes_left], node_row["left_node"])
        yield from iter_leaf_rows(tree, pdf[~goes_left], node_row["right_node"])


def mean_log_loss(labels, probabilities) -> float:
    return float(
        -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()
    )
