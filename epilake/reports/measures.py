"""Reports on when response measures were active and how case counts changed around them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    lead,
    lit,
    nullif,
    sort_array,
    unix_date,
    when,
)

from epilake.functions.arithmetic import coalesce_zero, rate
from epilake.operators.joins import join_periods
from epilake.operators.series import (
    daily_window,
    filter_valid_cases,
    has_consecutive_days,
    drop_null_rows,
    per_day,
    aggregate_daily_source_cases,
)
from epilake.schemas import CASES_DEATHS, COUNTRY_RESPONSE, SOURCE_KEY
from epilake.sources.feeds import read_feed, read_feeds

MEASURE_KEY = ["country", "response_measure"]

# Sentinel end day for open-ended intervals: an epoch day later than any real date.
OPEN_END_DAY = 1 << 30


def get_valid_intervals(responses: DataFrame) -> DataFrame:
    """Return measure intervals with `first_day` and `last_day` as epoch days.

    Rows that have a null key or start date, or that end before they start, are dropped.
    """
    intervals = drop_null_rows(responses, *MEASURE_KEY, "date_start").select(
        *MEASURE_KEY,
        unix_date("date_start").alias("first_day"),
        coalesce(unix_date("date_end"), lit(OPEN_END_DAY)).alias("last_day"),
    )
    return intervals.filter(col("last_day") >= col("first_day"))


def merge_overlapping_intervals(responses: DataFrame) -> DataFrame:
    """Merge each measure's overlapping and adjacent intervals. A new period starts after each gap in coverage."""
    intervals_by_start = (
        get_valid_intervals(responses)
        .groupBy(*MEASURE_KEY, "first_day")
        .agg(
            F.max("last_day").alias("last_day"),
            count_distinct("last_day").alias("orders"),
        )
    )
    window = Window.partitionBy(*MEASURE_KEY).orderBy("first_day")
    previous_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_day = F.min("first_day")
    last_day = nullif(F.max("last_day"), lit(OPEN_END_DAY))
    return (
        intervals_by_start.withColumn(
            "follows_break", col("first_day") > previous_max_end + 1
        )
        .withColumn("period", count_if("follows_break").over(window))
        .groupBy(*MEASURE_KEY, "period")
        .agg(
            date_from_unix_date(first_day).alias("period_start"),
            date_from_unix_date(last_day).alias("period_end"),
            (last_day - first_day + 1).alias("day_count"),
            F.sum("orders").alias("order_count"),
        )
        .drop("period")
    )


def build_measure_timeline(responses: DataFrame) -> DataFrame:
    """Split each country's timeline at every interval boundary, with the sorted active `measures` per segment.

    Segments don't overlap, so reports can be joined to them without fan-out or re-aggregation.
    """
    intervals = get_valid_intervals(responses).distinct()
    bounds = intervals.select(
        "country", explode(array("first_day", col("last_day") + 1)).alias("day")
    ).distinct()
    segments = bounds.withColumn(
        "until", lead("day").over(daily_window(["country"])) - 1
    )
    return (
        join_periods(segments, intervals, ["country"], col("day"), "inner")
        .groupBy(
            "country", col("day").alias("first_day"), col("until").alias("last_day")
        )
        .agg(sort_array(collect_set("response_measure")).alias("measures"))
    )


def join_active_measures(cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each source's daily cases with the count and names of the active measures."""
    daily_cases = per_day(
        filter_valid_cases(cases), SOURCE_KEY, F.sum("daily_count").alias("day_count")
    )
    return join_periods(
        daily_cases, build_measure_timeline(responses), ["country"], col("day")
    ).select(
        *SOURCE_KEY,
        "reported_date",
        "day_count",
        coalesce_zero(array_size("measures")).alias("measure_count"),
        array_join("measures", "|").alias("measures"),
    )


def compare_cases_before_after(
    cases: DataFrame, responses: DataFrame, days: int = 14, delay: int = 14
) -> DataFrame:
    """Compare cases in the `days` days before each measure starts with an equal window `delay` days after the start.

    Only sources that reported on every day of both windows are included. Totals are computed for every possible
    start date, which avoids a many-to-many join between sources and measures.
    """
    window = daily_window(SOURCE_KEY)
    is_consecutive = has_consecutive_days(window, days)
    before, after = col("before"), col("after")
    totals = (
        aggregate_daily_source_cases(cases)
        .withColumn(
            "before",
            when(
                is_consecutive, F.sum("day_count").over(window.rowsBetween(1 - days, 0))
            ),
        )
        .withColumn(
            "after", F.max(before).over(window.rangeBetween(delay + days, delay + days))
        )
    )
    comparisons = (
        drop_null_rows(totals, "before", "after")
        .groupBy("country", date_add("reported_date", 1).alias("date_start"))
        .agg(
            count("*").alias("source_count"),
            F.sum(before).alias("cases_before"),
            F.sum(after).alias("cases_after"),
            count_if(after < before).alias("falling_sources"),
        )
    )
    start_key = [*MEASURE_KEY, "date_start"]
    measure_starts = drop_null_rows(responses, *start_key).select(*start_key).distinct()
    return measure_starts.join(comparisons, ["country", "date_start"], "left").select(
        *start_key,
        coalesce_zero("source_count").alias("source_count"),
        "cases_before",
        "cases_after",
        coalesce_zero("falling_sources").alias("falling_sources"),
        rate(col("cases_after"), col("cases_before")).alias("ratio"),
    )


def response_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous periods in which each country applied each measure.

    Measures are renewed, extended and repeated, so overlapping or adjacent intervals are merged. Returns one row per
    period, with a null end date and length if the measure is still active.
    """
    return merge_overlapping_intervals(read_feed(spark, data_dir, COUNTRY_RESPONSE))


def cases_under_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each source's daily case count with the measures active in its country on that day.

    Returns one row per source and day, with the measure names sorted and joined by `|`. Overlapping and duplicate
    intervals of a measure count once.
    """
    return join_active_measures(
        *read_feeds(spark, data_dir, CASES_DEATHS, COUNTRY_RESPONSE)
    )


def measure_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cases in the two weeks before each measure starts with the third and fourth weeks after.

    Returns one row per country, measure and start date. Only sources that reported on all 28 days are compared, so a
    change in reporting coverage is not mistaken for an effect of the measure.
    """
    return compare_cases_before_after(
        *read_feeds(spark, data_dir, CASES_DEATHS, COUNTRY_RESPONSE)
    )
