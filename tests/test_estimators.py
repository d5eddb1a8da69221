"""Tests for the models as Spark ML pipeline stages."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import functions as F

from seatcast.models.estimators import BoostedForest, TruncatedSvd
from seatcast.plans.feature_sets import SURVEY_ONLY_FEATURES
from seatcast.sources.tables import Tables
from tests.brute_force import decompose


@pytest.fixture
def rows(spark, sample):
    assembler = VectorAssembler(inputCols=SURVEY_ONLY_FEATURES, outputCol="survey")
    return assembler.transform(Tables(spark, sample)["model_inputs"])


def test_mixed_pipeline_predictions_match_after_save_and_load(rows, tmp_path):
    stages = [
        TruncatedSvd(inputCol="survey", outputCol="scores"),
        StandardScaler(inputCol="scores", outputCol="features"),
        BoostedForest(labelCol="party_rep", trees_per_round=8),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/pipeline")
    train_df = rows.where("year = 2020")
    test_df = rows.where("year = 2022")
    model = Pipeline.load(f"{tmp_path}/pipeline").fit(train_df)
    assert model.stages[-1].fitted.forest.n_trees == 5 * 8
    expected = decompose(train_df.toPandas()[list(SURVEY_ONLY_FEATURES)]).kept
    np.testing.assert_allclose(model.stages[0].fitted.components, expected, atol=1e-10)
    evaluator = BinaryClassificationEvaluator(labelCol="party_rep")
    assert evaluator.evaluate(model.transform(test_df)) > 0.8

    model.save(f"{tmp_path}/model")
    loaded = PipelineModel.load(f"{tmp_path}/model")
    assert loaded.transform(test_df).collect() == model.transform(test_df).collect()


def test_forest_supports_param_grid_and_early_stopping(rows):
    forest = BoostedForest(
        featuresCol="survey", validationIndicatorCol="held", patience=1
    )
    is_validation = F.col("row_id") % 5 == 0
    label = F.col("party_rep")
    flipped_label = F.when(is_validation, 1.0 - label).otherwise(label)
    flipped_df = rows.withColumns({"held": is_validation, "label": flipped_label})
    grid = ParamGridBuilder().addGrid(forest.max_depth, [1, 2]).build()
    rounds_per_model = [
        model.fitted.forest.rounds for model in forest.fit(flipped_df, grid)
    ]
    assert [(len(rounds), rounds[0].depth.max()) for rounds in rounds_per_model] == [
        (1, 1),
        (1, 2),
    ]
