"""A resumable preprocess, train and evaluate pipeline that persists data between stages."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions.columns import quoted
from seatcast.models.classifier import Classifier, Featurizer
from seatcast.models.search import Grid, evenly_spaced
from seatcast.models.settings import ForestSettings
from seatcast.operators.frames import fingerprint
from seatcast.operators.metrics import RATES, classification_summary, format_rate
from seatcast.plans import evaluation, feature_sets, scoring, training
from seatcast.plans.districts import TEST_YEAR
from seatcast.plans.feature_sets import (
    LABEL,
    SPLITS,
    filter_splits,
    score_columns,
    read_stored_rank,
)
from seatcast.sources import storage

logger = logging.getLogger(__name__)

STAGED_GRID = Grid(gamma=evenly_spaced(10))
STAGED_SETTINGS = ForestSettings(min_child_weight=8.0)

# Stages in execution order, mapped to the splits they process.
STAGES = {"preprocess": SPLITS, "train": ("train",), "evaluate": ("test",)}


class StageOutcome(NamedTuple):
    """Whether a stage ``ran`` or was ``reused``, and its row count."""

    stage: str
    action: str
    n_rows: int


@dataclass(frozen=True)
class StagedRun:
    """Train and evaluate a model using ``train_set`` and ``test_set`` in ``input_dir``.

    Validation rows are sampled from the test year. ``features`` defaults to all score columns.
    With ``grid=None``, the grid search is skipped and the forest is fitted with ``settings``.

    A stage is complete once its manifest is written, which happens after all of its output. It is
    rerun only if its upstream dependency has changed: the input rows or the previous stage.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    grid: Grid | None = STAGED_GRID
    settings: ForestSettings = STAGED_SETTINGS
    features: tuple[str, ...] | None = None

    def run(self, until: str = "evaluate") -> list[StageOutcome]:
        """Run the stages up to and including ``until``, skipping those that are up to date."""
        features = self.features or score_columns(
            read_stored_rank(self.spark, self.input_dir)
        )
        df = feature_sets.read_sets(self.spark, self.input_dir, features)
        steps = {
            "preprocess": (partial(self._preprocess, df, features), features),
            "train": (self._train, (self.grid, self.settings)),
            "evaluate": (self._evaluate, ()),
        }
        outcomes, upstream_id = [], fingerprint(df)
        for stage in list(STAGES)[: list(STAGES).index(until) + 1]:
            run_stage, options = steps[stage]
            manifest = storage.find_manifest(self.spark, self._path(stage))
            is_up_to_date = manifest is not None and manifest["after"] == upstream_id
            if manifest is not None and manifest["options"] != repr(options):
                raise ValueError(
                    f"{self._path(stage)} was made with other options; use a new output folder"
                )
            if not is_up_to_date:
                if manifest is not None:
                    # Invalidate first, so a crash cannot leave new output under a stale manifest.
                    storage.write_manifest(
                        self.spark, self._path(stage), manifest | {"after": ""}
                    )
                run_stage()
                manifest = {
                    "id": uuid.uuid4().hex,
                    "after": upstream_id,
                    "options": repr(options),
                    "n_rows": filter_splits(self.splits(), *STAGES[stage]).count(),
                }
                storage.write_manifest(self.spark, self._path(stage), manifest)
            upstream_id = manifest["id"]
            action = "reused" if is_up_to_date else "ran"
            logger.info("Stage %s %s on %d rows", stage, action, manifest["n_rows"])
            outcomes.append(StageOutcome(stage, action, manifest["n_rows"]))
        return outcomes

    @property
    def model_dir(self) -> str:
        return self._path("train/model")

    def splits(self) -> DataFrame:
        """Read the preprocessed rows, including their ``split`` column."""
        feature_ddl = "".join(
            f"{quoted(name)} double, " for name in self.featurizer().columns
        )
        schema = f"row_id bigint, year int, {feature_ddl}{LABEL} int, split string"
        return self.spark.read.schema(schema).parquet(self._path("preprocess/splits"))

    def featurizer(self) -> Featurizer:
        return Featurizer.load(self.spark, self._path("preprocess/featurizer"))

    def classifier(self) -> Classifier:
        return Classifier.load(self.spark, self.model_dir)

    def training_predictions(self) -> DataFrame:
        """Read the saved model's predictions for the train and validation splits."""
        return self.spark.read.parquet(self._path("train/predictions"))

    def training_metrics(self) -> DataFrame:
        """Read the train and validation confusion counts, with raw and formatted rates."""
        return self.spark.read.parquet(self._path("train/metrics"))

    def report(self) -> DataFrame:
        """Read the test metrics, one row per metric."""
        return evaluation.read_reports(self.spark, self._path("evaluate/report"))

    def _preprocess(self, df: DataFrame, features: tuple[str, ...]) -> None:
        split_df = feature_sets.with_split(df, validation_year=TEST_YEAR)
        featurizer = Featurizer.fit(filter_splits(split_df, "train"), features)
        featurizer.save(self.spark, self._path("preprocess/featurizer"))
        storage.write_table(
            split_df, self._path("preprocess/splits"), partition_by=["split"]
        )

    def _train(self) -> None:
        df = self.splits()
        features = self.featurizer().columns
        if self.grid is None:
            model = training.fit_classifier(
                filter_splits(df, "train"), features, self.settings
            )
            model.save(self.spark, self.model_dir)
        else:
            search_dir = self._path("train/search")
            search_result = training.search(
                df, features, search_dir, self.grid, self.settings
            )
            training.refit_and_save_best_model(search_result, self.model_dir)

        predictions = self.classifier().predict(
            filter_splits(df, "train", "validation")
        )
        output_columns = (
            "row_id",
            "split",
            F.col(LABEL).alias("label"),
            "probability",
            "prediction",
        )
        stored = storage.write_table(
            predictions.select(*output_columns), self._path("train/predictions")
        )
        formatted_rates = {
            f"displayed_{name}": format_rate(name, percent_places=2) for name in RATES
        }
        summary = classification_summary(stored, ["split"]).withColumns(formatted_rates)
        storage.write_table(summary, self._path("train/metrics"))

    def _evaluate(self) -> None:
        test_df = filter_splits(self.splits(), "test")
        scoring.evaluate(test_df, self.classifier(), self._path("evaluate/report"))

    def _path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"
