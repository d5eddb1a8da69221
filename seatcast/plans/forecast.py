"""End-to-end forecast pipeline, from raw tables to predicted winners."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions.columns import constant_array
from seatcast.models import shapley
from seatcast.models.basis import SvdBasis
from seatcast.models.classifier import Classifier
from seatcast.models.forest import Forest, collect_nodes
from seatcast.models.settings import ForestSettings
from seatcast.operators.frames import MissingColumnsError, with_pushdown_barrier
from seatcast.operators.joins import broadcast_if_small
from seatcast.operators.packing import get_values_array
from seatcast.plans import components, polls, preparation, records, training
from seatcast.plans.districts import (
    TEST_YEAR,
    TRAIN_YEAR,
    covered,
    district_number,
    filter_years,
)
from seatcast.plans.feature_sets import LABEL, POLL_FEATURES, score_columns
from seatcast.sources import storage
from seatcast.sources.snapshots import normalized, get_variable_columns
from seatcast.sources.tables import Tables

logger = logging.getLogger(__name__)

FORECAST_YEAR = 2024
NEGLIGIBLE_CONTRIBUTION = 1e-10
PREDICTION_COLUMNS = ("probability", "prediction")


@dataclass(frozen=True)
class ElectionModel:
    """A forecast model combining an SVD basis over the survey variables with a classifier."""

    basis: SvdBasis
    classifier: Classifier

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, basis: SvdBasis, settings: ForestSettings
    ) -> ElectionModel:
        """Fit the classifier on all component scores and the poll features."""
        if not basis.rank:
            logger.warning(
                "No survey feature passed the screen; the model learns from polls alone"
            )
        scores_df = preparation.with_score_columns(labelled_df, basis.rank)
        train_df = scores_df.withColumn(
            "row_id", F.xxhash64("geo_id", "candidate", LABEL)
        )
        features = score_columns(basis.rank) + POLL_FEATURES
        return cls(basis, training.fit_classifier(train_df, features, settings))

    @property
    def parties(self) -> list[str]:
        """The parties whose poll shares are used by the classifier or the forecast output."""
        features = (*self.classifier.forest.features, *POLL_FEATURES)
        base_names = {name.removesuffix("_indicator") for name in features}
        return [party for party in polls.MAJOR_PARTIES if party.lower() in base_names]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add predictions to rows that have ``scores`` on this basis and the poll features."""
        return self.classifier.predict(
            preparation.with_score_columns(df, self.basis.rank)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.basis.save(spark, f"{folder}/basis")
        self.classifier.save(
            spark, f"{folder}/classifier", basis=self.basis.fingerprint
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ElectionModel:
        """Load a saved model, falling back to the ``saved_basis`` and ``saved_forest`` tables.

        Raises ``IncompleteOutputError`` if the classifier was saved with a different basis.
        """
        if not storage.exists(spark, f"{folder}/basis"):
            return cls.from_tables(
                *Tables(spark, folder).read("saved_basis", "saved_forest")
            )
        basis = SvdBasis.load(spark, f"{folder}/basis")
        if (
            storage.read_manifest(spark, f"{folder}/classifier")["basis"]
            != basis.fingerprint
        ):
            raise storage.IncompleteOutputError(
                f"The classifier in {folder} is for another basis"
            )
        return cls(basis, Classifier.load(spark, f"{folder}/classifier"))

    @classmethod
    def from_tables(cls, loadings_df: DataFrame, nodes_df: DataFrame) -> ElectionModel:
        """Import an external model whose trees use the names from ``get_feature_display_names``."""
        basis = SvdBasis.from_loadings(loadings_df)
        forest = Forest.from_nodes(
            collect_nodes(nodes_df), get_feature_display_names(basis.rank)
        )
        internal_names = score_columns(basis.rank) + POLL_FEATURES
        return cls(basis, Classifier(replace(forest, features=internal_names)))


def get_feature_display_names(rank: int) -> tuple[str, ...]:
    """Return feature display names in model order, with component scores named s1, s2, etc."""
    return (*(f"s{component}" for component in range(1, rank + 1)), *POLL_FEATURES)


def backtest(
    inputs: Tables, output_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit on the training year and predict the test year. Writes ``model`` and ``predictions``."""
    prepared = preparation.prepare(inputs)
    model = ElectionModel.fit(
        filter_years(prepared.rows, TRAIN_YEAR), prepared.basis, settings
    )
    model.save(inputs.spark, f"{output_dir}/model")
    predictions_df = model.predict(filter_years(prepared.rows, TEST_YEAR))
    output_df = predictions_df.select(
        "geo_id", LABEL, *POLL_FEATURES, *PREDICTION_COLUMNS
    )
    return storage.write_table(output_df, f"{output_dir}/predictions")


def forecast(
    inputs: Tables,
    output_dir: str,
    year: int = FORECAST_YEAR,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Forecast a year with no results yet from its landed survey records and current polls.

    Features are screened on the training and forecast years. Writes the year's snapshot,
    ``model`` and ``forecast``.
    """
    snapshot_df = normalized(records.ingest(inputs, output_dir, [year])[year])
    prepared = preparation.prepare(inputs, [TRAIN_YEAR], undecided={year: snapshot_df})
    model = ElectionModel.fit(prepared.rows, prepared.basis, settings)
    model.save(inputs.spark, f"{output_dir}/model")
    predictions_df = predict_year(inputs, model, snapshot_df, year)
    return storage.write_table(predictions_df, f"{output_dir}/forecast")


def predict_year(
    inputs: Tables, model: ElectionModel, snapshot_df: DataFrame, year: int
) -> DataFrame:
    """Predict every covered district in a snapshot using that year's latest polls.

    ``n_bad_cells`` counts the model's variables that are missing, infinite or negative in a
    district. Districts with invalid values are kept, with null ``probability`` and ``prediction``.
    """
    prediction_cols = (
        F.when(_has_valid_inputs(), F.col(name)).alias(name)
        for name in PREDICTION_COLUMNS
    )
    predictions_df = model.predict(
        _build_model_inputs(inputs, model, snapshot_df, year)
    )
    return predictions_df.select(
        "geo_id", "state", *POLL_FEATURES, "n_bad_cells", *prediction_cols
    )


def explain_year(
    inputs: Tables, model: ElectionModel, snapshot_df: DataFrame, year: int
) -> DataFrame:
    """Compute SHAP values per predicted district and feature, in log-odds from ``base_margin``."""
    classifier = model.classifier
    rank = model.basis.rank
    valid_df = _build_model_inputs(inputs, model, snapshot_df, year).filter(
        _has_valid_inputs()
    )
    features_df = classifier.featurizer.transform(
        preparation.with_score_columns(valid_df, rank)
    )
    shap_values = shapley.shap_values(classifier.forest, F.col("features"))
    feature_entries = F.inline(
        F.arrays_zip(
            constant_array(get_feature_display_names(rank)), "features", "moves"
        )
    )
    contributions_df = with_pushdown_barrier(features_df, "moves", shap_values).select(
        "geo_id",
        feature_entries.alias("feature", "feature_value", "contribution"),
        F.lit(shapley.base_margin(classifier.forest)).alias("base_margin"),
    )
    contribution = F.col("contribution")
    thresholded = F.when(F.abs(contribution) < NEGLIGIBLE_CONTRIBUTION, 0.0).otherwise(
        contribution
    )
    return contributions_df.withColumn("contribution", thresholded)


def _build_model_inputs(
    inputs: Tables, model: ElectionModel, snapshot_df: DataFrame, year: int
) -> DataFrame:
    """Build ``scores``, poll features and ``n_bad_cells`` for each covered district."""
    basis = model.basis
    if missing := sorted(set(basis.features) - set(get_variable_columns(snapshot_df))):
        raise MissingColumnsError(
            f"The {year} snapshot lacks the variables {', '.join(missing)}"
        )
    feature_vector = get_values_array(snapshot_df, basis.features).alias("features")
    districts_df = covered(snapshot_df).select(
        F.lit(year).alias("year"),
        "geo_id",
        "state",
        district_number(snapshot_df),
        feature_vector,
    )
    races_df = _with_postal_code(districts_df, inputs["state_codes"])
    valid_values = F.filter("features", lambda value: (value >= 0) & (value < math.inf))
    checked_df = races_df.withColumn(
        "n_bad_cells", len(basis.features) - F.size(valid_values)
    )
    shares_df = preparation.get_poll_shares(inputs, year, parties=model.parties)
    join_keys_df = races_df.select(*preparation.RACE)
    return preparation.with_polls(
        components.project(checked_df, basis), shares_df, counts_from=join_keys_df
    )


def _has_valid_inputs() -> Column:
    return F.col("n_bad_cells") == 0


def _with_postal_code(districts_df: DataFrame, state_codes_df: DataFrame) -> DataFrame:
    postal_codes_df = state_codes_df.groupBy(F.col("state_fips").alias("state")).agg(
        F.min("state_po").alias("state_po")
    )
    return districts_df.join(broadcast_if_small(postal_codes_df), "state", "left")
