"""Streaming per-country aggregations of the case and testing feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from epilake.config import Lake
from epilake.functions.arithmetic import PERCENT, rate, decimal_sum
from epilake.functions.weeks import label_week, label_year, format_week_label
from epilake.operators.dimensions import WeekMatch, with_week_bounds
from epilake.operators.series import drop_null_rows
from epilake.plans.cases import case_sums, select_european_reports, with_two_letter_code
from epilake.plans.testing import with_numeric_tests
from epilake.schemas import CASES_DEATHS, COUNTRY_LOOKUP, DIM_DATE, TESTING
from epilake.sinks.versioned import VersionedTable
from epilake.sources.feeds import read_feed, stream_feed
from epilake.streaming.progress import catch_up, small_state_settings, upsert_summary

DAILY_CASES_TABLE = "live_cases_deaths"
DAILY_CASES_SCHEMA = (
    "country string, country_code_2_digit string, reported_date date, "
    "confirmed_cases bigint, deaths bigint, report_count bigint"
)
COUNTRY_DAY = ["country", "reported_date"]

POSITIVITY_TABLE = "live_testing_positivity"
POSITIVITY_SCHEMA = (
    "country string, label_year int, label_week int, week_start_date date, week_end_date date, "
    "new_cases bigint, tests_done bigint, positivity double"
)
COUNTRY_WEEK = ["country", "label_year", "label_week"]


def compute_european_daily_totals(cases_df: DataFrame) -> DataFrame:
    """Aggregate cases, deaths and report counts per European country and day, from batch or streaming input."""
    return (
        select_european_reports(cases_df)
        .groupBy(*COUNTRY_DAY)
        .agg(*case_sums(), count("*").alias("report_count"))
    )


def compute_weekly_positivity(testing_df: DataFrame) -> DataFrame:
    """Aggregate cases, tests and positivity per country and parsed week label, from batch or streaming input."""
    label = col("year_week")
    parsed_df = with_numeric_tests(testing_df).withColumns(
        {"label_year": label_year(label), "label_week": label_week(label)}
    )
    total_cases = F.sum("new_cases")
    total_tests = decimal_sum(col("tests_done"))
    return (
        drop_null_rows(parsed_df, *COUNTRY_WEEK, "new_cases", "tests_done")
        .groupBy(*COUNTRY_WEEK)
        .agg(
            total_cases.alias("new_cases"),
            total_tests.try_cast("bigint").alias("tests_done"),
            rate(total_cases, total_tests, PERCENT).alias("positivity"),
        )
    )


def stream_cases_deaths(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Incrementally update and return the table of daily cases and deaths for European countries.

    One row per country and day, summed over all sources. Late-arriving reports are always included.
    """
    folder = (lake or Lake.from_session(spark)).table_path(DAILY_CASES_TABLE)
    table = VersionedTable(spark, folder, DAILY_CASES_SCHEMA)
    lookup_df = read_feed(spark, data_dir, COUNTRY_LOOKUP)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert_summary(table, with_two_letter_code(batch_df, lookup_df), COUNTRY_DAY)

    catch_up(
        compute_european_daily_totals(stream_feed(spark, data_dir, CASES_DEATHS)),
        folder,
        upsert_batch,
        small_state_settings(spark),
    )
    return table.read()


def stream_testing_positivity(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Incrementally update and return the table of weekly tests and positivity per country.

    One row per country and week, treating `W05` and `W5` as the same week. Only reports with a well-formed label and
    both counts are used.
    """
    folder = (lake or Lake.from_session(spark)).table_path(POSITIVITY_TABLE)
    table = VersionedTable(spark, folder, POSITIVITY_SCHEMA)
    dim_date_df = read_feed(spark, data_dir, DIM_DATE)
    label = format_week_label(col("label_year"), col("label_week"))

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert_summary(
            table,
            with_week_bounds(
                batch_df, dim_date_df, label, WeekMatch.LITERAL, prefix=""
            ),
            COUNTRY_WEEK,
        )

    catch_up(
        compute_weekly_positivity(stream_feed(spark, data_dir, TESTING)),
        folder,
        upsert_batch,
        small_state_settings(spark),
    )
    return table.read()
