"""Data quality check for the population file: each place's six age group shares must sum to 100%."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from epilake.functions.arithmetic import PERCENT
from epilake.operators.pivot import pivot_sums
from epilake.plans.population import unpivot_years
from epilake.schemas import AGE_GROUPS, POPULATION_BY_AGE
from epilake.sources.feeds import read_feed


def find_invalid_share_totals(population: DataFrame, tolerance: int = 1) -> DataFrame:
    """Find places and years with all six shares whose sum differs from 100 by over `tolerance` percentage points."""
    shares = unpivot_years(population).filter(
        col("age_group").isin(*AGE_GROUPS) & (col("place_code") != "")
    )
    pivoted = shares.groupBy("place_code", "year").agg(
        count("percentage").alias("share_count"),
        *pivot_sums("percentage", AGE_GROUPS, by="age_group")
    )
    total = sum(map(col, AGE_GROUPS.values())).cast("decimal(18,2)")
    totals = pivoted.select("place_code", "year", "share_count", total.alias("total"))
    return totals.filter(F.abs(col("total") - PERCENT) > tolerance)


def age_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List places whose yearly age shares, summed as in the refresh, differ from 100 by over one percentage point.

    Returns one row per failing place and year with all six groups. A `share_count` above six indicates duplicate
    rows; exactly six indicates an incorrect value.
    """
    return find_invalid_share_totals(read_feed(spark, data_dir, POPULATION_BY_AGE))
