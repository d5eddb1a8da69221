"""``pyspark.ml`` estimators and models for truncated SVD and the boosted forest.

They read and write ML vectors, so they can be combined with Spark's built-in scalers, encoders and
evaluators, and saved and loaded as part of a ``Pipeline``.
"""

from __future__ import annotations

import dataclasses

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, shared
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.models.basis import MAX_RANK, VARIANCE_SHARE, SvdBasis
from seatcast.models.boosting import fit_forest
from seatcast.models.classifier import Classifier
from seatcast.models.forest import margins, to_probability
from seatcast.models.settings import ForestSettings
from seatcast.models.svd import fit_basis
from seatcast.operators.metrics import DECISION_THRESHOLD


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base pipeline stage configured by keyword. ``defaults`` declares stage-specific params."""

    defaults: dict[str, object]

    def __init_subclass__(cls) -> None:
        super().__init_subclass__()
        for name in getattr(cls, "defaults", ()):
            setattr(cls, name, Param(Params._dummy(), name, name.replace("_", " ")))

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self.defaults)._set(**params)

    def _own_params(self) -> dict:
        return {name: self.getOrDefault(name) for name in self.defaults}


class _FittedStage(_Stage, Model):
    """Base model that wraps a ``fitted`` object and saves it alongside the params."""

    fitted_type: type

    def __init__(self, fitted=None):
        super().__init__()
        self.fitted = fitted

    def write(self) -> DefaultParamsWriter:
        return _FittedWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _FittedReader(cls)


class _FittedWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.fitted.save(self.sparkSession, f"{path}/data")


class _FittedReader(DefaultParamsReader):
    def load(self, path: str) -> _FittedStage:
        stage = super().load(path)
        stage.fitted = stage.fitted_type.load(self.sparkSession, f"{path}/data")
        return stage


class _SvdParams(shared.HasInputCol, shared.HasOutputCol):
    defaults = {"max_rank": MAX_RANK, "share": VARIANCE_SHARE}


class TruncatedSvd(_Stage, Estimator, _SvdParams):
    """Projects ``inputCol`` onto its top components. Unlike ``PCA``, it does not centre the data.

    Keeps the components whose cumulative explained variance ratio is at most ``share``, or all
    ``max_rank`` components if ``share`` is None.
    """

    def _fit(self, dataset: DataFrame) -> TruncatedSvdModel:
        features_df = dataset.select(
            vector_to_array(self.getInputCol()).alias("features")
        )
        basis = fit_basis(
            features_df, _generate_feature_names(features_df), **self._own_params()
        )
        return self._copyValues(TruncatedSvdModel(basis))


class TruncatedSvdModel(_FittedStage, _SvdParams):
    """Projects ``inputCol`` onto a fitted ``SvdBasis`` and adds the scores as ``outputCol``."""

    fitted_type = SvdBasis

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scores = self.fitted.scores(vector_to_array(self.getInputCol()))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(scores))


class _ForestParams(
    shared.HasFeaturesCol,
    shared.HasLabelCol,
    shared.HasValidationIndicatorCol,
    shared.HasRawPredictionCol,
    shared.HasProbabilityCol,
    shared.HasPredictionCol,
):
    defaults = dataclasses.asdict(ForestSettings())


class BoostedForest(_Stage, Estimator, _ForestParams):
    """A binary classifier with a param for every field of ``ForestSettings``.

    Rows flagged by ``validationIndicatorCol`` are excluded from training and used for early
    stopping.
    """

    def _fit(self, dataset: DataFrame) -> BoostedForestModel:
        def to_examples(df: DataFrame) -> DataFrame:
            vector = vector_to_array(self.getFeaturesCol())
            label = F.col(self.getLabelCol())
            examples_df = df.select(vector.alias("features"), label.alias("label"))
            return examples_df.withColumn("row_id", F.xxhash64("features", "label"))

        train_df, val_df = to_examples(dataset), None
        if self.isSet(self.validationIndicatorCol):
            is_val = F.col(self.getValidationIndicatorCol())
            train_df, val_df = (
                to_examples(dataset.filter(cond)) for cond in (~is_val, is_val)
            )
        settings = ForestSettings(**self._own_params())
        state = fit_forest(
            train_df, _generate_feature_names(train_df), settings, val_df
        )
        return self._copyValues(BoostedForestModel(Classifier(state.forest)))


class BoostedForestModel(_FittedStage, _ForestParams):
    """Adds per-class log-odds and probabilities, and the predicted class, from a ``Classifier``."""

    fitted_type = Classifier

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectors = vector_to_array(self.getFeaturesCol())
        margin = F.col("_margin")
        scored_df = dataset.withColumn(
            "_margin", margins([self.fitted.forest], vectors)[0]
        )
        probability = to_probability(margin)
        output_cols = {
            self.getRawPredictionCol(): array_to_vector(F.array(-margin, margin)),
            self.getProbabilityCol(): array_to_vector(
                F.array(1 - probability, probability)
            ),
            self.getPredictionCol(): (probability > DECISION_THRESHOLD).cast("double"),
        }
        return scored_df.withColumns(output_cols).drop("_margin")


def _generate_feature_names(df: DataFrame) -> list[str]:
    """Generate positional names (``x0``, ``x1``, ...) for the unnamed vector elements."""
    first_row = df.select(F.size("features")).first()
    if first_row is None:
        raise ValueError("There are no rows to fit on")
    return [f"x{index}" for index in range(first_row[0])]
