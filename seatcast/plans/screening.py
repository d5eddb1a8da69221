"""Screen, align and profile the variables of yearly snapshots."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.functions.columns import constant_array
from seatcast.operators import wide
from seatcast.operators.encoding import missing_flag, zero_filled
from seatcast.operators.frames import union_tagged
from seatcast.operators.packing import get_values_array
from seatcast.operators.sketches import sketch_quantiles
from seatcast.plans.districts import covered, filter_years
from seatcast.sources import storage
from seatcast.sources.snapshots import get_variable_columns

Snapshots = Mapping[int, DataFrame]

PERCENTS = (5, 25, 50, 75, 95)
PERCENTILE_ACCURACY = 500


@dataclass(frozen=True)
class FeatureMatrix:
    """Rows of ``year``, ``geo_id``, ``state`` and a ``features`` vector, plus the feature names."""

    rows: DataFrame
    features: Sequence[str]

    def of_year(self, year: int) -> DataFrame:
        return filter_years(self.rows, year)

    def save(self, path: str) -> FeatureMatrix:
        """Write the rows partitioned by year, with a feature manifest; return the stored copy."""
        stored = storage.write_table(self.rows, path, partition_by=["year"])
        storage.write_manifest(
            stored.sparkSession, path, {"features": list(self.features)}
        )
        return FeatureMatrix(stored, self.features)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureMatrix:
        features = storage.read_manifest(spark, path)["features"]
        return cls(spark.read.parquet(path), features)


def align_features(snapshots: Snapshots) -> FeatureMatrix:
    """Build the feature matrix for covered districts.

    Keeps only the variables that appear in every snapshot and have no invalid values.
    """
    tables = {year: covered(snapshot) for year, snapshot in snapshots.items()}
    shared = sorted(
        set.intersection(
            *(set(get_variable_columns(table)) for table in tables.values())
        )
    )
    features = wide.find_valid_variables(list(tables.values()), shared)
    by_year = {
        year: table.select(
            "geo_id", "state", get_values_array(table, features).alias("features")
        )
        for year, table in tables.items()
    }
    return FeatureMatrix(union_tagged(by_year, "year"), features)


def screen_features(snapshots: Snapshots) -> DataFrame:
    """Count invalid values per year and variable in covered districts; flag the variables kept."""
    return _union_by_year(snapshots, wide.screen)


def build_alignment_report(snapshots: Snapshots) -> DataFrame:
    """Report each variable's feature index, or why it was dropped. Expects two snapshots."""
    failing_year = F.when(~F.col("kept"), F.col("year"))
    status = (
        F.when(F.count("*") == 1, F.concat(F.lit("only_"), F.min("year")))
        .when(F.count(failing_year) == 0, "common")
        .when(
            F.count(failing_year) == 1, F.concat(F.lit("fails_"), F.min(failing_year))
        )
        .otherwise("fails_both")
    )
    statuses = (
        screen_features(snapshots).groupBy("variable").agg(status.alias("status"))
    )
    # This window stays small: one row per variable, regardless of the snapshots' row counts.
    position = F.row_number().over(Window.partitionBy("status").orderBy("variable")) - 1
    return statuses.withColumn(
        "position", F.when(F.col("status") == "common", position)
    )


def find_blocking_districts(snapshots: Snapshots) -> DataFrame:
    """Find districts with invalid values and count the variables dropped solely due to each."""

    def count_invalid_by_district(
        table: DataFrame, variables: Sequence[str]
    ) -> DataFrame:
        invalid_df = wide.unpivot_variables(table, variables, ["geo_id"]).filter(
            wide.is_invalid_cell()
        )
        counts = wide.complete_variable_stats(
            table, variables, invalid_df.groupBy("position").count()
        )
        # Safe to broadcast: at most one row per variable.
        partially_valid = F.broadcast(counts.filter(F.col("count") < F.col("n_rows")))
        sole_failure_position = F.when(F.col("count") == 1, F.col("position"))
        districts = (
            invalid_df.join(partially_valid, "position")
            .groupBy("geo_id")
            .agg(
                F.count("*").cast("int").alias("n_bad"),
                F.count(sole_failure_position).cast("int").alias("n_sole"),
                F.min(sole_failure_position).alias("position"),
            )
        )
        return districts.withColumn("first_sole", wide.variable_name(variables)).drop(
            "position"
        )

    return _union_by_year(snapshots, count_invalid_by_district)


def compute_state_means(snapshots: Snapshots) -> DataFrame:
    """Compute each variable's mean per state, ignoring missing and negative values."""

    def compute_means(table: DataFrame, variables: Sequence[str]) -> DataFrame:
        valid_value = F.when(~wide.is_invalid_cell(), F.col("value"))
        return (
            wide.unpivot_variables(table, variables, ["state"])
            .groupBy("state", "position")
            .agg(
                F.count(valid_value).alias("n_values"),
                F.avg(valid_value).alias("mean_value"),
            )
            .select("state", wide.variable_name(variables), "n_values", "mean_value")
        )

    return _union_by_year(snapshots, compute_means)


def compute_variable_percentiles(
    snapshots: Snapshots, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute approximate percentiles of each variable's valid values, within 0.2% rank error."""
    fractions = [percent / 100 for percent in percents]
    by_percent = F.map_from_arrays(constant_array(percents, "int"), "quantiles")

    def compute_percentiles(table: DataFrame, variables: Sequence[str]) -> DataFrame:
        valid_df = wide.unpivot_in_column_batches(table, variables).filter(
            ~wide.is_invalid_cell()
        )
        return (
            sketch_quantiles(valid_df, "position", fractions, PERCENTILE_ACCURACY)
            .withColumnRenamed("count", "n_values")
            .select("*", F.explode(by_percent).alias("percent", "value"))
            .select(wide.variable_name(variables), "percent", "n_values", "value")
        )

    return _union_by_year(snapshots, compute_percentiles)


def compute_variance_shares(
    matrix: FeatureMatrix, base_year: int, later_year: int
) -> DataFrame:
    """Compute each feature's share of base-year variance and mean shift in standard deviations."""
    years = (base_year, later_year)
    base, later = (F.when(F.col("year") == year, F.col("value")) for year in years)
    variance = F.when(F.min(base) == F.max(base), 0.0).otherwise(F.var_pop(base))
    moments = (
        matrix.rows.select(
            "year", F.posexplode_outer("features").alias("position", "value")
        )
        .filter(F.col("position").isNotNull())
        .groupBy("position")
        .agg(
            F.avg(base).alias("base"),
            F.avg(later).alias("later"),
            variance.alias("variance"),
        )
    )
    total_variance = moments.agg(F.sum("variance")).scalar()
    return moments.select(
        wide.variable_name(matrix.features).alias("feature"),
        F.col("base").alias(f"mean_{base_year}"),
        F.col("later").alias(f"mean_{later_year}"),
        F.col("variance").alias(f"variance_{base_year}"),
        F.try_divide("variance", total_variance).alias("share"),
        F.try_divide(F.col("later") - F.col("base"), F.sqrt("variance")).alias("shift"),
    )


def impute_with_missing_indicators(
    snapshot: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Impute each district's missing values with 0 and add an array of 0/1 missing indicators."""
    packed = snapshot.select(
        *keep,
        get_values_array(snapshot, get_variable_columns(snapshot)).alias("values"),
    )
    encoded = packed.select(
        *keep,
        F.transform("values", zero_filled).alias("filled"),
        F.transform("values", missing_flag).alias("indicators"),
    )
    return encoded.withColumn("n_missing", F.size(F.array_remove("indicators", 0)))


def _union_by_year(
    snapshots: Snapshots, transform: Callable[[DataFrame, Sequence[str]], DataFrame]
) -> DataFrame:
    results = {
        y: transform(covered(df), get_variable_columns(df))
        for y, df in snapshots.items()
    }
    return union_tagged(results, "year")
