"""District coverage filters, and the join key between districts and the survey."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.functions.text import matches, zero_pad

TRAIN_YEAR = 2020
TEST_YEAR = 2022
DATASET_YEARS = {"train": TRAIN_YEAR, "test": TEST_YEAR}

# State FIPS codes run from 1 to 56, with five numbers unassigned. Higher codes are territories.
COVERED_STATES = tuple(code for code in range(1, 57) if code not in (3, 7, 14, 43, 52))

# The survey's geo ID prefix for the district map in effect in each election year.
GEO_PREFIXES = {2020: "5001600US", 2022: "5001800US"}
PREFIX_LENGTH = 9
CODE_WIDTH = 2


def is_covered() -> Column:
    """Return whether ``state`` is the FIPS code of a state or the District of Columbia."""
    return F.col("state").isin(*COVERED_STATES)


def covered(snapshot_df: DataFrame) -> DataFrame:
    """Filter to districts in a state or the District of Columbia."""
    return snapshot_df.filter(is_covered())


def geo_id(prefixes: Mapping[int, str] = GEO_PREFIXES) -> Column:
    """Build the survey join key from ``year``, ``state_fips`` and ``district``; null for unknown years."""
    prefix = F.coalesce(
        *(
            F.when(F.col("year") == year, year_prefix)
            for year, year_prefix in prefixes.items()
        )
    )
    codes = (zero_pad(F.col(name), CODE_WIDTH) for name in ("state_fips", "district"))
    return F.concat(prefix, *codes).alias("geo_id")


def district_number(snapshot_df: DataFrame) -> Column:
    """Parse the number from ``congressional_district``, or else ``geo_id``; null for non-district areas."""
    if "congressional_district" in snapshot_df.columns:
        district_code = F.col("congressional_district").cast("string")
    else:
        district_code = F.substr("geo_id", F.lit(PREFIX_LENGTH + CODE_WIDTH + 1))
    return F.when(
        matches(district_code, "[0-9]+"), district_code.try_cast("bigint")
    ).alias("district")


def dataset_name() -> Column:
    """Map ``year`` to ``train`` or ``test``, or to null for other years."""
    names = (
        F.when(F.col("year") == year, name) for name, year in DATASET_YEARS.items()
    )
    return F.coalesce(*names).alias("dataset")


def filter_years(df: DataFrame, *years: int) -> DataFrame:
    return df.filter(F.col("year").isin(*years))
