"""Data quality checks on case reports per source: duplicates, gaps, outliers and rates inconsistent with counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    date_sub,
    datediff,
    greatest,
    lag,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from epilake.functions.arithmetic import (
    PER_100K,
    is_finite,
    exceeds_tolerance,
    median_of_sorted,
    rate,
)
from epilake.functions.evaluation import evaluate_once
from epilake.operators.joins import find_duplicate_candidates
from epilake.operators.series import (
    daily_window,
    build_daily_series,
    has_consecutive_days,
    drop_null_rows,
    per_day,
    filter_reports,
    aggregate_daily_source_cases,
)
from epilake.operators.sizing import tune_partitions_for
from epilake.plans.cases import is_european
from epilake.schemas import (
    CASE_INDICATORS,
    CASES_DEATHS,
    REPORT_KEY,
    SERIES_KEY,
    SOURCE_KEY,
)
from epilake.sources.feeds import read_feed
from epilake.workspace import materialize

RATE_DAYS = 14


def find_duplicates(cases: DataFrame) -> DataFrame:
    """Find report keys with multiple rows. `excess` is the sum of their counts minus the maximum.

    Unique reports are filtered out first: aggregation would not reduce them, and would hold each one in memory
    under a wide grouping key.
    """
    with tune_partitions_for(cases):
        candidates = find_duplicate_candidates(
            drop_null_rows(cases, *REPORT_KEY), REPORT_KEY
        )
        return materialize(_aggregate_duplicates(candidates))


def _aggregate_duplicates(candidates: DataFrame) -> DataFrame:
    count = col("daily_count").cast("bigint")
    value_counts = candidates.groupBy(*REPORT_KEY, "daily_count").agg(
        F.count("*").alias("copies")
    )
    reports = per_day(
        value_counts,
        SERIES_KEY,
        F.sum("copies").alias("row_count"),
        F.count(count).alias("distinct_counts"),
        F.min(count).alias("min_count"),
        F.max(count).alias("max_count"),
        F.sum(count * col("copies")).alias("summed_count"),
    )
    duplicates = reports.filter(col("row_count") > 1).drop("day")
    return duplicates.withColumn("excess", col("summed_count") - col("max_count"))


def find_conflicting_days(cases: DataFrame) -> DataFrame:
    """Find days on which a European source's reports have conflicting country codes or populations."""
    code = col("country_code")
    population = col("population")
    daily = per_day(
        drop_null_rows(cases.filter(is_european()), *SOURCE_KEY, "date"),
        SOURCE_KEY,
        F.count("*").alias("row_count"),
        (F.min(code) != F.max(code)).alias("codes_differ"),
        F.min(population).alias("least_population"),
        F.max(population).alias("greatest_population"),
        bool_or(population.isNull()).alias("lacks_population"),
    )
    min_population = col("least_population")
    max_population = col("greatest_population")
    populations_differ = (min_population < max_population) | (
        col("lacks_population") & min_population.isNotNull()
    )
    return daily.filter(col("codes_differ") | populations_differ).drop("day")


def find_wrong_rates(cases: DataFrame) -> DataFrame:
    """Find days whose published rate differs from the rate computed over a complete trailing 14-day window."""
    daily = build_daily_series(
        filter_reports(cases, CASE_INDICATORS, *REPORT_KEY, "daily_count"),
        SERIES_KEY,
        day_count=(F.max, col("daily_count")),
        population=(F.max, col("population")),
        published_rate=(F.max, when(is_finite(col("rate_14_day")), col("rate_14_day"))),
    )
    window = daily_window(SERIES_KEY)
    totals = daily.withColumns(
        {
            "count_14_day": F.sum("day_count").over(
                window.rowsBetween(1 - RATE_DAYS, 0)
            ),
            "is_unbroken": has_consecutive_days(window, RATE_DAYS),
        }
    )
    return (
        totals.withColumn(
            "computed_rate", rate(col("count_14_day"), col("population"), PER_100K)
        )
        .filter(
            col("is_unbroken")
            & exceeds_tolerance(col("published_rate"), col("computed_rate"))
        )
        .select(
            *SERIES_KEY,
            "reported_date",
            "count_14_day",
            "published_rate",
            "computed_rate",
        )
    )


def find_gaps(cases: DataFrame) -> DataFrame:
    """Find missing date ranges between each source's successive case counts."""
    previous_date = lag("reported_date").over(daily_window(SOURCE_KEY))
    daily = aggregate_daily_source_cases(cases).withColumn(
        "gap_days", datediff("reported_date", previous_date) - 1
    )
    return daily.filter(col("gap_days") > 0).select(
        *SOURCE_KEY,
        date_sub("reported_date", col("gap_days")).alias("gap_start"),
        date_sub("reported_date", 1).alias("gap_end"),
        "gap_days",
    )


def find_outliers(
    cases: DataFrame, half_window: int = 7, min_days: int = 8, threshold: float = 6
) -> DataFrame:
    """Find days more than `threshold` median absolute deviations (MAD) from the rolling median (Hampel filter).

    The window spans `half_window` calendar days on each side and requires `min_days` reported days. The MAD
    has a lower bound of 1; otherwise every change in a constant series would be flagged.
    """
    window_counts = collect_list("day_count").over(
        daily_window(SOURCE_KEY).rangeBetween(-half_window, half_window)
    )
    median = col("median_count")
    abs_deviation = F.abs(col("day_count") - median)
    # Most days are too close to the median to be outliers for any MAD, so filter them out before computing it.
    candidates = (
        aggregate_daily_source_cases(cases)
        .withColumn("nearby", window_counts)
        .withColumn("counts", evaluate_once(sort_array("nearby")))
        .withColumn("median_count", median_of_sorted(col("counts")))
        .filter((size("counts") >= min_days) & (abs_deviation > threshold))
    )
    sorted_deviations = sort_array(
        transform("counts", lambda count: F.abs(count - median))
    )
    return (
        candidates.withColumn("distances", evaluate_once(sorted_deviations))
        .withColumn("deviation", median_of_sorted(col("distances")))
        .filter(abs_deviation > threshold * greatest("deviation", lit(1)))
        .select(*SOURCE_KEY, "reported_date", "day_count", "median_count", "deviation")
    )


def repeated_case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate case reports and how much they inflate the aggregated table.

    Returns one row per duplicated country, source, indicator and day. The refresh sums these duplicates;
    `distinct_counts` distinguishes identical counts from conflicting ones.
    """
    return find_duplicates(read_feed(spark, data_dir, CASES_DEATHS))


def split_case_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List days on which a source has multiple rows in the wide cases and deaths table.

    Country code and population are part of that table's key. If a day's reports differ in either, its cases and
    deaths are pivoted into separate rows, which breaks per-row ratios of the two.
    """
    return find_conflicting_days(read_feed(spark, data_dir, CASES_DEATHS))


def published_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source's published 14-day rate against its daily counts.

    Returns one row per series and day whose rate differs by more than rounding error plus 1%. Only days with 14
    consecutive days of counts are checked. Duplicate reports are resolved by taking the maximum.
    """
    return find_wrong_rates(read_feed(spark, data_dir, CASES_DEATHS))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps in each source's case counts, so that missing data is not mistaken for zero.

    Returns one row per gap between two reported days, with its start and end dates. Dates before a source's first
    report or after its last are not gaps.
    """
    return find_gaps(read_feed(spark, data_dir, CASES_DEATHS))


def case_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List outliers in each source's daily case counts, such as reporting backlogs and corrections.

    Returns one row per flagged source and day, with the rolling median and median absolute deviation. Medians
    are used because a single spike would skew a mean.
    """
    return find_outliers(read_feed(spark, data_dir, CASES_DEATHS))
