"""Per-source data quality checks on the daily feeds: stale sources and invalid occupancy values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when

from epilake.functions.arithmetic import is_finite
from epilake.operators.joins import join_lookup
from epilake.operators.series import drop_null_rows, per_day, filter_reports
from epilake.operators.stacking import union_with_label
from epilake.schemas import (
    CASES_DEATHS,
    DAILY_HOSPITAL_INDICATORS,
    HOSPITAL_ADMISSIONS,
    HOSPITAL_OCCUPANCY,
    ICU_OCCUPANCY,
    REPORT_KEY,
    SOURCE_KEY,
)
from epilake.sources.feeds import read_feed
from epilake.workspace import materialize

DAILY_FEEDS = [CASES_DEATHS, HOSPITAL_ADMISSIONS]


def find_stale_sources(
    tables: Mapping[str, DataFrame], min_lag_days: int = 14
) -> DataFrame:
    """Find sources whose latest report is at least `min_lag_days` behind their country's latest in the same table."""
    sources = materialize(
        drop_null_rows(union_with_label(tables, "table_name"), *SOURCE_KEY, "date")
        .groupBy("table_name", *SOURCE_KEY)
        .agg(count("*").alias("row_count"), F.max("date").alias("last_date"))
    )
    countries = sources.groupBy("table_name", "country").agg(
        F.max("last_date").alias("country_last_date")
    )
    return (
        join_lookup(sources, countries, ["table_name", "country"], "inner")
        .select(
            *sources.columns,
            datediff("country_last_date", "last_date").alias("silent_days")
        )
        .filter(col("silent_days") >= min_lag_days)
    )


def count_occupancy_violations(hospital: DataFrame) -> DataFrame:
    """Count each source's days with a finite occupancy value, and how many of them fail each check."""
    value = col("value")
    indicator = col("indicator")
    icu_occupancy = F.max(when((indicator == ICU_OCCUPANCY) & (value >= 0), value))
    hospital_occupancy = F.max(
        when((indicator == HOSPITAL_OCCUPANCY) & (value >= 0), value)
    )
    daily = per_day(
        filter_reports(hospital, DAILY_HOSPITAL_INDICATORS, *REPORT_KEY).filter(
            is_finite(value)
        ),
        SOURCE_KEY,
        (F.min(value) < 0).alias("is_negative"),
        (icu_occupancy > hospital_occupancy).alias("is_inverted"),
    )
    return daily.groupBy(*SOURCE_KEY).agg(
        count("*").alias("days_reported"),
        count_if("is_negative").alias("negative_days"),
        count_if("is_inverted").alias("icu_above_hospital_days"),
        F.max(
            when(col("is_negative") | col("is_inverted"), col("reported_date"))
        ).alias("last_faulty_date"),
    )


def silent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stale sources that stopped reporting at least 14 days before their country's latest report.

    Returns one row per feed and source. `reporting_gaps` only detects a gap once reporting resumes; until then it
    looks like a drop in the country's totals. A source with very few rows is more likely a misspelled name.
    """
    return find_stale_sources(
        {feed.name: read_feed(spark, data_dir, feed) for feed in DAILY_FEEDS}
    )


def hospital_occupancy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hospital source's days with negative occupancy or with ICU occupancy above hospital occupancy.

    Returns one row per source. The refresh sums these values like any other, so -1 placeholders and swapped
    indicators reach the dashboard unless they are followed up manually.
    """
    return count_occupancy_violations(read_feed(spark, data_dir, HOSPITAL_ADMISSIONS))
