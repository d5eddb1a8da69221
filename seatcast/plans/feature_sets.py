"""Feature sets, train/validation/test splits and CSV I/O for the prepared datasets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions.columns import double_array
from seatcast.models.classifier import Featurizer
from seatcast.operators.frames import require_columns, union_all
from seatcast.operators.splits import holdout_condition, with_row_ids
from seatcast.plans.districts import (
    DATASET_YEARS,
    TEST_YEAR,
    TRAIN_YEAR,
    dataset_name,
    filter_years,
)
from seatcast.sources import storage
from seatcast.sources.csv_files import read_csv, write_csv

LABEL = "party_rep"
POLL_FEATURES = ("rep", "rep_indicator")
SPLITS = ("train", "validation", "test")
VALIDATION_SHARE = 0.1
SPLIT_SEED = 2


def score_columns(rank: int) -> tuple[str, ...]:
    """Return the column names of the first ``rank`` component scores."""
    return tuple(f"c{index}" for index in range(rank))


SURVEY_ONLY_FEATURES = score_columns(16)
SURVEY_AND_POLL_FEATURES = SURVEY_ONLY_FEATURES + POLL_FEATURES
STAGED_FEATURES = score_columns(11)
FEATURE_SETS = {
    "survey_only": SURVEY_ONLY_FEATURES,
    "with_polls": SURVEY_AND_POLL_FEATURES,
    "staged": STAGED_FEATURES,
}

# The year from which each feature set's validation rows are sampled.
VALIDATION_YEARS = {
    "survey_only": TRAIN_YEAR,
    "with_polls": TRAIN_YEAR,
    "staged": TEST_YEAR,
}


def examples(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector and ``label`` column that the models expect."""
    return Featurizer.fit(df, features).transform(df).withColumnRenamed(LABEL, "label")


def with_split(df: DataFrame, validation_year: int) -> DataFrame:
    """Add ``split``: train or test by year, with 10% of ``validation_year`` as validation."""
    is_holdout = holdout_condition(
        filter_years(df, validation_year), "row_id", VALIDATION_SHARE, SPLIT_SEED
    )
    is_validation = (F.col("year") == validation_year) & is_holdout
    split = F.when(is_validation, "validation").otherwise(dataset_name())
    return filter_years(df, TRAIN_YEAR, TEST_YEAR).withColumn("split", split)


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    return df.filter(F.col("split").isin(*splits))


def vectors(df: DataFrame) -> DataFrame:
    """Build one vector per feature set for every train and test row, in a single scan."""
    vector_structs = (
        F.struct(
            F.lit(name).alias("feature_set"), double_array(features).alias("features")
        )
        for name, features in FEATURE_SETS.items()
    )
    exploded_df = filter_years(df, TRAIN_YEAR, TEST_YEAR).select(
        "*", F.inline(F.array(*vector_structs))
    )
    label = F.col(LABEL).alias("label")
    return exploded_df.select(
        "feature_set", "row_id", dataset_name(), label, "features"
    )


def compute_split_shapes(df: DataFrame) -> DataFrame:
    """Count rows and features per split. Fails unless each row is in exactly one split."""
    shape_dfs = []
    for year in dict.fromkeys(VALIDATION_YEARS.values()):
        split_counts = (
            F.count_if(F.col("split") == split).alias(split) for split in SPLITS
        )
        membership_df = with_split(df, year).groupBy("row_id").agg(*split_counts)
        n_invalid = F.count_if(sum(map(F.col, SPLITS)) != 1)
        split_error = F.raise_error(
            "The splits are not disjoint and complete; is row_id unique?"
        )
        sizes_df = membership_df.agg(
            *(
                F.when(n_invalid > 0, split_error)
                .otherwise(F.count_if(F.col(split) > 0))
                .alias(split)
                for split in SPLITS
            )
        )
        shape_structs = (
            F.struct(
                F.lit(name).alias("feature_set"),
                F.lit(split).alias("split"),
                F.col(split).alias("n_rows"),
                F.lit(len(features)).alias("n_features"),
            )
            for name, features in FEATURE_SETS.items()
            if VALIDATION_YEARS[name] == year
            for split in SPLITS
        )
        shape_dfs.append(sizes_df.select(F.inline(F.array(*shape_structs))))
    return union_all(shape_dfs)


def export_sets(df: DataFrame, folder: str) -> None:
    """Write prepared rows as the ``train_set`` and ``test_set`` CSV datasets."""
    for dataset, year in DATASET_YEARS.items():
        write_csv(filter_years(df, year), f"{folder}/{dataset}_set")


def read_sets(spark: SparkSession, folder: str, features: Iterable[str]) -> DataFrame:
    """Read ``row_id``, ``year``, the features and the label for ``train_set`` and ``test_set``.

    Each dataset is a CSV directory or a ``.csv`` file. Headers are case-insensitive, score
    columns may have numeric headers, and labels may be 1/0 or True/False. If ``row_id`` is
    missing, it is derived from the row's content. The CSV data is parsed only once.
    """
    features = list(dict.fromkeys(features))
    raw_dfs = []
    for dataset, year in DATASET_YEARS.items():
        raw_df = _read_set(spark, folder, dataset).withColumn("year", F.lit(year))
        require_columns(raw_df, [*features, LABEL], f"{folder}/{dataset}_set")
        raw_dfs.append(
            raw_df
            if "row_id" in raw_df.columns
            else with_row_ids(raw_df, raw_df.columns)
        )

    cast_exprs = [
        "year",
        "CAST(row_id AS BIGINT) AS row_id",
        *(f"CAST({name} AS DOUBLE) AS {name}" for name in features),
        f"CAST(CAST({LABEL} AS BOOLEAN) AS INT) AS {LABEL}",
    ]
    return storage.checkpoint(
        union_all(raw_df.selectExpr(*cast_exprs) for raw_df in raw_dfs)
    )


def read_stored_rank(spark: SparkSession, folder: str) -> int:
    """Return the number of component score columns in the stored datasets."""
    columns = set(_read_set(spark, folder, "train").columns)
    return len(list(takewhile(columns.__contains__, score_columns(len(columns)))))


def _read_set(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    path = f"{folder}/{dataset}_set"
    raw_df = read_csv(spark, path if storage.exists(spark, path) else f"{path}.csv")
    return raw_df.toDF(
        *(f"c{name}" if name.isdigit() else name.lower() for name in raw_df.columns)
    )
