"""Driver traffic, shuffles and intermediate storage of multi-pass boosting."""

from __future__ import annotations

from collections import Counter
from contextlib import closing
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from seatcast.models import blocks, histograms, training_set
from seatcast.models.basis import SvdBasis
from seatcast.models.boosting import FitSpec, Trainer, fit_forest
from seatcast.models.cross_validation import Candidate, CrossValidation
from seatcast.models.search import Grid, HalvingSearch
from seatcast.models.settings import ForestSettings
from seatcast.models.training_set import TrainingSet
from seatcast.operators import reduction
from seatcast.plans import training
from seatcast.plans.feature_sets import (
    LABEL,
    SURVEY_ONLY_FEATURES,
    SURVEY_AND_POLL_FEATURES,
    examples,
    export_sets,
    with_split,
)
from seatcast.plans.forecast import ElectionModel
from seatcast.plans.preparation import label_districts
from seatcast.plans.staged import StagedRun
from seatcast.session import temporary_settings
from seatcast.sources.storage import ManagedFolders
from tests.support import get_physical_plan, collect_sorted_tuples

N_ROWS = 4_000
SMALL_FOREST = ForestSettings(rounds=2, trees_per_round=4, max_depth=2)
SINGLE_STUMP_GRID = Grid(max_depth=(1,), gamma=(0,), learning_rate=(0.5,))
# Large enough for one level of ``SMALL_FOREST`` splits, but too small for a single leaf histogram.
SPLIT_BYTES = 2_000


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return synthetic model inputs for 2020 and 2022."""
    feature_cols = {
        name: F.expr(f"pmod(xxhash64(row_id, '{name}'), 999) * 1d")
        for name in SURVEY_AND_POLL_FEATURES
    }
    ids_df = spark.range(0, N_ROWS, 1, 2)
    keys_df = ids_df.selectExpr("id AS row_id", "int(2020 + id % 2 * 2) AS year")
    return keys_df.withColumns(feature_cols).withColumn(
        LABEL, F.expr("int(c0 + c1 + rep > 1500)")
    )


@pytest.fixture
def in_passes(monkeypatch) -> None:
    monkeypatch.setattr(training_set, "SLICE_BYTES", 25_000)


@pytest.fixture
def fetched(in_passes, monkeypatch) -> list[int]:
    """Record the number of bytes collected to the driver in each pass."""
    sizes = []
    original_to_arrow = ClassicFrame.toArrow

    def spy_to_arrow(self):
        table = original_to_arrow(self)
        if "summary" in table.column_names:
            sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(ClassicFrame, "toArrow", spy_to_arrow)
    return sizes


@pytest.fixture
def in_waves(in_passes, monkeypatch) -> None:
    monkeypatch.setattr(blocks, "SLICES_PER_BLOCK", 1)
    monkeypatch.setattr(blocks, "MAX_SCANS_PER_WAVE", 3, raising=False)


def max_scans_per_stage(df: DataFrame) -> int:
    """Return the maximum number of Parquet scans in any stage of the physical plan."""
    scan_counts, exchanges = Counter(), []
    for line_number, line in enumerate(
        get_physical_plan(df).partition("\n\n")[0].splitlines()
    ):
        node = line.lstrip(" :+-")
        indent = len(line) - len(node)
        exchanges = [exchange for exchange in exchanges if exchange[0] < indent]
        if node.startswith("Exchange"):
            exchanges.append((indent, line_number))
        scan_counts[tuple(exchanges)] += "Scan parquet" in node
    return max(scan_counts.values())


def test_early_stopping_collects_only_splits(rows, fetched, tmp_path):
    history_df = training.train_with_early_stopping(
        with_split(rows, 2020), SURVEY_ONLY_FEATURES, SMALL_FOREST, str(tmp_path)
    )
    assert history_df.count() == SMALL_FOREST.rounds
    assert len(fetched) >= SMALL_FOREST.rounds * SMALL_FOREST.max_depth
    assert max(fetched) < SPLIT_BYTES


def test_distributed_fit_matches_single_task_fit(rows, fetched, monkeypatch):
    labelled_df = examples(rows, SURVEY_AND_POLL_FEATURES)
    settings = replace(SMALL_FOREST, max_depth=3)
    train_df = labelled_df.filter("year = 2020")
    validation_df = labelled_df.filter("year = 2022")
    monkeypatch.setattr("seatcast.models.blocks.SLICES_PER_BLOCK", 2)
    monkeypatch.setattr("seatcast.models.histograms.PAIRS_PER_TILE", 300)
    monkeypatch.setattr(reduction, "MAX_FAN_IN", 3)
    distributed = fit_forest(
        train_df, SURVEY_AND_POLL_FEATURES, settings, validation_df
    )
    assert max(fetched) < SPLIT_BYTES

    monkeypatch.setattr(training_set, "SLICE_BYTES", 100 * N_ROWS)
    single_task = fit_forest(
        train_df, SURVEY_AND_POLL_FEATURES, settings, validation_df
    )
    np.testing.assert_equal(
        distributed.all_rounds.rounds, single_task.all_rounds.rounds
    )
    assert distributed.validation_loss.losses == pytest.approx(
        single_task.validation_loss.losses, rel=1e-12
    )


def test_collected_bytes_do_not_grow_with_row_count(rows, fetched):
    training.fit_classifier(
        rows.filter("year = 2020"),
        SURVEY_AND_POLL_FEATURES,
        replace(SMALL_FOREST, rounds=1),
    )
    half_dataset_bytes = sum(fetched)
    training.fit_classifier(
        rows, SURVEY_AND_POLL_FEATURES, replace(SMALL_FOREST, rounds=1)
    )
    assert 0 < sum(fetched) - half_dataset_bytes <= half_dataset_bytes


def test_feature_importance_requires_only_splits(spark, rows, fetched):
    forest = training.fit_classifier(
        rows, SURVEY_AND_POLL_FEATURES, SMALL_FOREST
    ).forest
    top_features = (
        training.compute_feature_importance(spark, forest)
        .orderBy(F.desc("gain"))
        .take(3)
    )
    assert {row.feature for row in top_features} == {"c0", "c1", "rep"}
    assert max(fetched) < SPLIT_BYTES


def test_search_writes_bins_once(rows, in_passes, tmp_path, monkeypatch):
    written_columns = []
    original_write = ManagedFolders.write

    def spy_write(self, table, *args, **kwargs):
        written_columns.append(set(table.columns))
        return original_write(self, table, *args, **kwargs)

    monkeypatch.setattr(ManagedFolders, "write", spy_write)
    search = training.search(
        with_split(rows, 2020),
        SURVEY_ONLY_FEATURES,
        str(tmp_path),
        SINGLE_STUMP_GRID,
        SMALL_FOREST,
    )
    assert search.winner.rounds == len(written_columns) - 1
    assert "bins" in written_columns[0]
    assert not {"bins", "draws", "labels"} & set.union(*written_columns[1:])


@pytest.mark.parametrize("n_copies", [1, 300_000])
def test_label_districts_does_not_broadcast_scores(spark, n_copies):
    winner_exprs = (
        "2020 AS year",
        "string(least(id + 7, 7)) AS geo_id",
        "9 AS totalvotes",
    )
    score_exprs = (
        "2020 AS year",
        "string(id) AS geo_id",
        "array_repeat(id * 1d, 64) AS scores",
    )
    winners_df = spark.range(n_copies).selectExpr(*winner_exprs)
    labelled_df = label_districts(winners_df, spark.range(100).selectExpr(*score_exprs))
    assert "SortMergeJoin" in get_physical_plan(labelled_df)
    assert labelled_df.filter("scores[63] = 7").count() == n_copies


def test_resumed_run_collects_only_splits(spark, rows, fetched, tmp_path):
    export_sets(rows, f"{tmp_path}/sets")
    run = StagedRun(
        spark, f"{tmp_path}/sets", str(tmp_path), grid=None, settings=SMALL_FOREST
    )
    run.run(until="preprocess")
    assert [result.action for result in run.run(until="train")] == ["reused", "ran"]
    assert max(fetched) < SPLIT_BYTES


def test_election_model_fit_collects_only_splits(rows, fetched):
    districts_df = rows.withColumns(
        {"geo_id": F.col("row_id").cast("string"), "candidate": F.lit("A")}
    )
    model = ElectionModel.fit(districts_df, SvdBasis.empty(()), SMALL_FOREST)
    assert (
        model.classifier.forest.n_trees
        == SMALL_FOREST.rounds * SMALL_FOREST.trees_per_round
    )
    assert max(fetched) < SPLIT_BYTES


def test_cross_validation_shuffles_rows_only_for_binning(rows, in_passes, monkeypatch):
    shuffle_flags = []
    original_write = ManagedFolders.write

    def spy_write(self, table, *args, **kwargs):
        shuffle_flags.append("Exchange" in get_physical_plan(table))
        return original_write(self, table, *args, **kwargs)

    monkeypatch.setattr(ManagedFolders, "write", spy_write)
    grid = Grid(max_depth=(1, 2), gamma=(0,), learning_rate=(0.1, 0.5, 1))
    auc_scores = collect_sorted_tuples(
        training.grid_scores(rows, SURVEY_ONLY_FEATURES, grid, SMALL_FOREST)
    )
    assert shuffle_flags == [True] + [False] * SMALL_FOREST.rounds

    monkeypatch.setattr(training_set, "SLICE_BYTES", 100 * N_ROWS)
    assert (
        collect_sorted_tuples(
            training.grid_scores(rows, SURVEY_ONLY_FEATURES, grid, SMALL_FOREST)
        )
        == auc_scores
    )


def test_compare_feature_sets_collects_only_splits(spark, rows, fetched, tmp_path):
    export_sets(rows, f"{tmp_path}/sets")
    comparison_df = training.compare_feature_sets(
        spark,
        f"{tmp_path}/sets",
        str(tmp_path),
        SINGLE_STUMP_GRID,
        settings=SMALL_FOREST,
    )
    assert comparison_df.count() == 6
    assert max(fetched) < SPLIT_BYTES


def test_best_model_refit_collects_only_splits(spark, rows, fetched, tmp_path):
    search = training.search(
        with_split(rows, 2020),
        SURVEY_ONLY_FEATURES,
        str(tmp_path),
        SINGLE_STUMP_GRID,
        SMALL_FOREST,
    )
    nodes_df = training.refit_and_save_best_model(
        search, f"{tmp_path}/model"
    ).to_node_table(spark, "best")
    assert (
        nodes_df.filter("boost_round = 0").count() == 3 * SMALL_FOREST.trees_per_round
    )
    assert max(fetched) < SPLIT_BYTES


def test_training_stage_collects_only_splits(spark, rows, fetched, tmp_path):
    export_sets(rows, f"{tmp_path}/sets")
    run = StagedRun(
        spark, f"{tmp_path}/sets", str(tmp_path), SINGLE_STUMP_GRID, SMALL_FOREST
    )
    run.run(until="train")
    assert run.training_predictions().count() == 2_200
    assert max(fetched) < SPLIT_BYTES


def test_full_staged_run_collects_only_splits(
    spark, rows, fetched, tmp_path, monkeypatch
):
    monkeypatch.setattr(training_set, "SLICE_BYTES", 10_000)
    export_sets(rows, f"{tmp_path}/sets")
    run = StagedRun(
        spark, f"{tmp_path}/sets", str(tmp_path), SINGLE_STUMP_GRID, SMALL_FOREST
    )
    run.run()
    assert run.report().filter("metric = 'accuracy'").first().value > 0.72
    assert max(fetched) < SPLIT_BYTES


@pytest.mark.parametrize("aligned_unions", ["true", "false"])
def test_training_limits_block_scans_per_stage(
    spark, rows, in_waves, aligned_unions, monkeypatch
):
    scan_counts = []
    original_to_arrow = ClassicFrame.toArrow
    original_write = ClassicFrame.write.fget

    def record_scans(self):
        scan_counts.append(max_scans_per_stage(self))
        return self

    monkeypatch.setattr(
        ClassicFrame, "toArrow", lambda self: original_to_arrow(record_scans(self))
    )
    monkeypatch.setattr(
        ClassicFrame, "write", property(lambda self: original_write(record_scans(self)))
    )
    labelled_df = examples(rows, SURVEY_AND_POLL_FEATURES)
    train_df = labelled_df.filter("year = 2020")
    validation_df = labelled_df.filter("year = 2022")
    with temporary_settings(
        spark, {"spark.sql.unionOutputPartitioning": aligned_unions}
    ):
        distributed = fit_forest(
            train_df, SURVEY_AND_POLL_FEATURES, SMALL_FOREST, validation_df
        )
    assert 0 < max(scan_counts) <= 3

    monkeypatch.setattr(training_set, "SLICE_BYTES", 100 * N_ROWS)
    single_task = fit_forest(
        train_df, SURVEY_AND_POLL_FEATURES, SMALL_FOREST, validation_df
    )
    np.testing.assert_equal(
        distributed.all_rounds.rounds, single_task.all_rounds.rounds
    )
    assert distributed.validation_loss.losses == pytest.approx(
        single_task.validation_loss.losses, rel=1e-12
    )


def test_joint_aggregation_builds_same_trees_and_collects_fewer_bytes(
    rows, fetched, monkeypatch
):
    labelled_df = examples(rows, SURVEY_AND_POLL_FEATURES)
    settings = replace(
        SMALL_FOREST, trees_per_round=11, max_depth=4, max_bins=4, min_child_weight=30
    )
    monkeypatch.setattr(histograms, "PAIRS_PER_TILE", 1)
    per_tree_fit = fit_forest(labelled_df, SURVEY_AND_POLL_FEATURES, settings)
    per_tree_fit_bytes = sum(fetched)

    monkeypatch.setattr(histograms, "MIN_JOINT_ROWS", 1, raising=False)
    joint_fit = fit_forest(labelled_df, SURVEY_AND_POLL_FEATURES, settings)
    np.testing.assert_equal(joint_fit.all_rounds.rounds, per_tree_fit.all_rounds.rounds)
    assert sum(fetched) - per_tree_fit_bytes < 0.8 * per_tree_fit_bytes


def test_held_out_scoring_limits_block_scans_per_stage(rows, in_waves):
    labelled_df = examples(rows, SURVEY_AND_POLL_FEATURES)
    settings = replace(SMALL_FOREST, rounds=1, max_depth=1)
    train_filters = [F.col("year") == 2020, F.col("row_id") > 0]
    dataset = TrainingSet.of(
        labelled_df, SURVEY_AND_POLL_FEATURES, settings.max_bins, train_filters
    )
    with closing(Trainer(dataset, settings.base_probability)) as trainer:
        models = trainer.fit([FitSpec(settings, subset=0), FitSpec(settings, subset=1)])
        scores_df = trainer.held_out_scores(models)
        assert 0 < max_scans_per_stage(scores_df) <= 3
        actual = sorted(scores_df.select("model", "label", "score").collect())

    expected = [
        (model_id, row.label, row.probability)
        for model_id, (model, train_filter) in enumerate(
            zip(models, train_filters, strict=True)
        )
        for row in model.forest.with_probability(
            labelled_df.filter(~train_filter)
        ).collect()
    ]
    np.testing.assert_allclose(actual, sorted(expected), rtol=1e-12)


def test_best_rounds_are_scored_without_copying_margins(rows, in_passes, monkeypatch):
    labelled_df = examples(rows, SURVEY_AND_POLL_FEATURES)
    train_df = labelled_df.filter("year = 2020")
    flipped_df = labelled_df.filter("year = 2022").withColumn(
        "label", 1 - F.col("label")
    )
    candidates = [Candidate(1, 0, 0.5)]
    columns_by_path = {}
    original_write = ManagedFolders.write

    def spy_write(self, table, *args, **kwargs):
        path = original_write(self, table, *args, **kwargs)
        columns_by_path[Path(path)] = table.columns
        return path

    monkeypatch.setattr(ManagedFolders, "write", spy_write)
    with closing(
        CrossValidation(train_df, SURVEY_AND_POLL_FEATURES, SMALL_FOREST, flipped_df)
    ) as cv:
        assert cv.areas(candidates, rounds=1) == cv.areas(candidates, rounds=3)
        _, *round_paths = columns_by_path
        assert not any("best_margins" in columns_by_path[path] for path in round_paths)
        assert [path.exists() for path in round_paths] == [True, False, True]
    assert not any(path.exists() for path in columns_by_path)


def test_remove_partition_only_affects_managed_folders(spark, rows, tmp_path):
    managed_folders = ManagedFolders(spark)
    external_path = str(tmp_path / "foreign")
    rows.write.partitionBy("year").parquet(external_path)
    managed_path = managed_folders.write(rows, "rows", partition_by=["year"])
    for path, expected_count in ((managed_path, N_ROWS // 2), (external_path, N_ROWS)):
        managed_folders.remove_partition(path, "year=2020")
        assert spark.read.parquet(path).count() == expected_count


def test_search_evaluates_candidates_on_all_rows(spark, tmp_path, monkeypatch):
    binned_counts = []
    original_sliced = TrainingSet.sliced

    def spy_sliced(self, base_margin):
        binned_counts.append(self.n_examples)
        return original_sliced(self, base_margin)

    monkeypatch.setattr(TrainingSet, "sliced", spy_sliced)
    columns = "id AS row_id", "int(id % 2) AS label", "array(id % 2 * 1d) AS features"
    train_df = spark.range(1_000_001).selectExpr(*columns)
    search = HalvingSearch(
        train_df,
        train_df.limit(0),
        ["c0"],
        str(tmp_path),
        SINGLE_STUMP_GRID,
        SMALL_FOREST,
    )
    assert (
        replace(search, halving=replace(search.halving, min_rounds=1)).winner.mean_auc
        == 1
    )
    assert binned_counts == [1_000_001]


def test_all_folds_share_one_shuffle(rows, in_passes, monkeypatch):
    shuffled_counts = []
    original_repartition = ClassicFrame.repartitionById

    def spy_repartition(self, *args):
        shuffled_counts.append(self.count())
        return original_repartition(self, *args)

    monkeypatch.setattr(ClassicFrame, "repartitionById", spy_repartition)
    train_filters = [F.col("row_id") % 4 != fold for fold in range(4)]
    dataset = TrainingSet.of(
        examples(rows, SURVEY_AND_POLL_FEATURES),
        SURVEY_AND_POLL_FEATURES,
        SMALL_FOREST.max_bins,
        train_filters,
    )
    size_exprs = F.expr("sum(length(labels))"), F.expr("sum(length(draws)) div 8")
    fold_sizes_df = dataset.sliced(base_margin=0.0).groupBy("model").agg(*size_exprs)
    assert collect_sorted_tuples(fold_sizes_df) == [
        (fold, N_ROWS, N_ROWS * 3 // 4) for fold in range(4)
    ]
    assert shuffled_counts == [N_ROWS]
