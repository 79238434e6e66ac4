"""Data quality checks for the week dimension and the week labels in reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from epilake.functions.arithmetic import coalesce_zero
from epilake.functions.weeks import (
    iso_year_week,
    label_week,
    label_year,
    year_week_number,
)
from epilake.operators.dimensions import date_bounds, with_week_bounds
from epilake.operators.joins import join_lookup
from epilake.operators.stacking import union_with_label
from epilake.schemas import DIM_DATE, HOSPITAL_ADMISSIONS, TESTING, TESTING_REGIONAL
from epilake.sources.feeds import read_feed

FEEDS_WITH_LABELS = [HOSPITAL_ADMISSIONS, TESTING, TESTING_REGIONAL]


def compare_week_bounds(calendar: DataFrame) -> DataFrame:
    """Compare each calendar-year week's bounds with those of the ISO week with the same year and week number."""
    weeks = calendar.groupBy("year", "week_of_year").agg(
        *date_bounds("reported_week_"), count("*").alias("day_count")
    )
    iso_weeks = calendar.groupBy("year_week").agg(*date_bounds("iso_"))
    keyed_weeks = weeks.withColumn(
        "year_week", year_week_number(col("year").cast("bigint"), col("week_of_year"))
    )
    joined = join_lookup(keyed_weeks, iso_weeks, ["year_week"]).drop("year_week")
    return joined.withColumn("week_count", weeks.agg(count("*")).scalar())


def audit_labels(tables: Mapping[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """Validate each table's week labels and count the rows whose `date` falls in a different ISO week.

    Rows are pre-aggregated by label and date, so each distinct pair is parsed only once.
    """
    label = col("year_week")
    is_week_mismatch = iso_year_week(col("date")) != year_week_number(
        label_year(label), label_week(label)
    )
    label_counts = (
        union_with_label(tables, "table_name")
        .groupBy("table_name", "year_week", "date")
        .count()
        .groupBy("table_name", "year_week")
        .agg(
            F.sum("count").alias("row_count"),
            coalesce_zero(F.sum(when(is_week_mismatch, col("count")))).alias(
                "other_week_rows"
            ),
        )
    )
    status = (
        when(label.isNull(), "missing")
        .when(label_year(label).isNull(), "malformed")
        .when(col("reported_week_start_date").isNull(), "unmatched")
        .otherwise("ok")
    )
    return with_week_bounds(label_counts, calendar, label).select(
        "table_name",
        "year_week",
        label_year(label).alias("label_year"),
        label_week(label).alias("label_week"),
        status.alias("status"),
        "row_count",
        "other_week_rows",
    )


def week_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly tables' week dimension, showing where year boundaries split or merge ISO weeks.

    Returns one row per calendar year and week number, with its start and end dates and those of the ISO week. Where
    they differ, use the weekly tables' dates with caution.
    """
    return compare_week_bounds(read_feed(spark, data_dir, DIM_DATE))


def week_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each week label in the feeds is well formed, exists in the calendar and matches its rows' dates.

    Returns one row per feed and label. Reports with a `missing`, `malformed` or `unmatched` label get no week
    dates in the refresh.
    """
    tables = {feed.name: read_feed(spark, data_dir, feed) for feed in FEEDS_WITH_LABELS}
    label_tables = {
        name: df.select(df.colRegex("`year_week|date`")) for name, df in tables.items()
    }
    return audit_labels(label_tables, read_feed(spark, data_dir, DIM_DATE))
