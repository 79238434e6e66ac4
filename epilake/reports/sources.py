"""Case trends and high-incidence episodes per reporting source."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, greatest, lead, lit, row_number

from epilake.functions.arithmetic import is_finite
from epilake.operators.series import (
    daily_window,
    build_daily_series,
    peak_date,
    filter_reports,
)
from epilake.schemas import (
    CASE_INDICATORS,
    CASES_DEATHS,
    CONFIRMED_CASES,
    REPORT_KEY,
    SERIES_KEY,
    SOURCE_KEY,
)
from epilake.sources.feeds import read_feed


def trend_lines(cases: DataFrame) -> DataFrame:
    """Compute trend metrics per series and reported day. The average skips missing days instead of zero-filling."""
    valid_reports = filter_reports(cases, CASE_INDICATORS, *REPORT_KEY, "daily_count")
    window = daily_window(SERIES_KEY)
    return build_daily_series(
        valid_reports, SERIES_KEY, day_count=(F.sum, col("daily_count"))
    ).select(
        *SERIES_KEY,
        "reported_date",
        "day_count",
        avg("day_count").over(window.rangeBetween(-6, 0)).alias("average_7_day"),
        F.sum("day_count").over(window).alias("running_total"),
        (col("day_count") - F.sum("day_count").over(window.rangeBetween(-7, -7))).alias(
            "week_change"
        ),
    )


def find_high_incidence_runs(cases: DataFrame, threshold: float = 500) -> DataFrame:
    """Find each source's runs of consecutive days with a published 14-day case rate of at least `threshold`."""
    rate = col("rate_14_day")
    # A day qualifies if any of its reports meets the threshold, so the others can be filtered out at the scan.
    high_reports = filter_reports(cases, [CONFIRMED_CASES], *REPORT_KEY).filter(
        is_finite(rate) & (rate >= threshold)
    )
    daily_rates = build_daily_series(high_reports, SOURCE_KEY, rate=(F.max, rate))
    return (
        daily_rates.withColumn(
            "run", col("day") - row_number().over(daily_window(SOURCE_KEY))
        )
        .groupBy(*SOURCE_KEY, "run")
        .agg(
            F.min("reported_date").alias("start_date"),
            F.max("reported_date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            F.max("rate").alias("peak_rate"),
            peak_date("rate").alias("peak_date"),
        )
        .drop("run")
    )


def rising_totals(cases: DataFrame) -> DataFrame:
    """Compute a non-decreasing running total and the matching daily count per series and reported day."""
    valid_reports = filter_reports(cases, CASE_INDICATORS, *REPORT_KEY, "daily_count")
    window = daily_window(SERIES_KEY)
    reverse_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("day"))
    clean_total = col("clean_total")
    return (
        build_daily_series(
            valid_reports, SERIES_KEY, day_count=(F.sum, col("daily_count"))
        )
        .withColumn("total", F.sum("day_count").over(window))
        .withColumn(
            "clean_total", greatest(F.min("total").over(reverse_window), lit(0))
        )
        .withColumn(
            "clean_count", clean_total - lead(clean_total, 1, 0).over(reverse_window)
        )
        .select(*SERIES_KEY, "reported_date", "day_count", "clean_count", clean_total)
    )


def absorb_negative_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redistribute negative corrections in each source's cases and deaths so that running totals never decrease.

    Returns one row per source, indicator and reported day. A negative count is deducted from the nearest earlier
    days with positive counts, and any remainder from the following days. `clean_count` is never negative, as charts
    and models require, and sums to the reported total unless that total is negative.
    """
    return rising_totals(read_feed(spark, data_dir, CASES_DEATHS))


def source_case_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7-day moving average, running total and week-over-week change of each source's cases and deaths.

    Returns one row per source, indicator and reported day. Windows span calendar days rather than rows, so reporting
    gaps never pull older days into a window.
    """
    return trend_lines(read_feed(spark, data_dir, CASES_DEATHS))


def high_incidence_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's runs of days with a 14-day rate of at least 500 cases per 100,000, and their peaks.

    Returns one row per run, based on the source's published rate. A missing or below-threshold day ends a run.
    """
    return find_high_incidence_runs(read_feed(spark, data_dir, CASES_DEATHS))
