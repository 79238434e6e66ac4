"""An inventory of the indicators in the long-format tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from epilake.functions.names import ascii_lower, column_name
from epilake.operators.stacking import union_with_label
from epilake.schemas import (
    CASE_INDICATORS,
    CASES_DEATHS,
    DAILY_HOSPITAL_INDICATORS,
    HOSPITAL_ADMISSIONS,
    WEEKLY_HOSPITAL_INDICATORS,
)
from epilake.sources.feeds import read_feeds


def list_indicators(
    reports: DataFrame, used_indicators: Mapping[str, str]
) -> DataFrame:
    """List each indicator's row count, date range, derived column name and whether it is in `used_indicators`."""
    indicator_stats = reports.groupBy("indicator").agg(
        count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    name = column_name(col("indicator"))
    return indicator_stats.select(
        "indicator",
        name.alias("column_name"),
        (count("*").over(Window.partitionBy(ascii_lower(name))) > 1).alias(
            "name_clash"
        ),
        col("indicator").isin(*used_indicators).eqNullSafe(True).alias("is_used"),
        "row_count",
        "first_date",
        "last_date",
    )


def indicator_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all indicators in the case and hospital feeds, showing which ones the refresh silently drops.

    Returns one row per feed and indicator. `is_used` is false for new or misspelled indicators, and `name_clash`
    flags column names that would collide in a case-insensitive table.
    """
    cases, hospital = read_feeds(spark, data_dir, CASES_DEATHS, HOSPITAL_ADMISSIONS)
    inventories = {
        CASES_DEATHS.name: list_indicators(cases, CASE_INDICATORS),
        HOSPITAL_ADMISSIONS.name: list_indicators(
            hospital, DAILY_HOSPITAL_INDICATORS | WEEKLY_HOSPITAL_INDICATORS
        ),
    }
    return union_with_label(inventories, "table_name")
