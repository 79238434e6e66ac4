"""Data profiles, previews and spot checks for manually reviewing a refresh."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    row_number,
    stddev_samp,
    struct,
)
from pyspark.sql.types import NumericType

from epilake.functions.population import percentage
from epilake.operators.dimensions import (
    filter_by_country_code,
    with_country,
    with_week_bounds,
)
from epilake.operators.joins import join_lookup
from epilake.operators.series import filter_reports
from epilake.plans.cases import (
    select_european_reports,
    pivot_cases,
    with_two_letter_code,
)
from epilake.plans.hospital import pivot_daily
from epilake.plans.testing import with_numeric_tests
from epilake.schemas import (
    CASES_DEATHS,
    COUNTRY_LOOKUP,
    DAILY_HOSPITAL_INDICATORS,
    DIM_DATE,
    HOSPITAL_ADMISSIONS,
    POPULATION_BY_AGE,
    SOURCE_KEY,
    TESTING,
)
from epilake.sources.feeds import read_feed, read_feeds


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute one row of summary statistics per column in a single pass."""
    profiles = []
    for field in df.schema:
        value = col(field.name)
        numeric_value = (
            value
            if isinstance(field.dataType, NumericType)
            else lit(None).cast("double")
        )
        profiles.append(
            struct(
                lit(field.name).alias("column_name"),
                count(value).alias("filled_count"),
                avg(numeric_value).alias("mean"),
                stddev_samp(numeric_value).alias("stddev"),
                F.min(value).cast("string").alias("min_value"),
                F.max(value).cast("string").alias("max_value"),
            )
        )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` rows sorted by all columns, with row numbers. Deterministic, unlike `show`."""
    return _with_row_number(df.orderBy(*df.columns).limit(num_rows))


def profile_cases_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of each column of the European case reports.

    Returns one row per column. Mean and standard deviation are null for non-numeric columns; the minimum and
    maximum are cast to strings so that all types can share a column.
    """
    return profile_columns(
        select_european_reports(read_feed(spark, data_dir, CASES_DEATHS))
    )


def lookup_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the country lookup.

    Rows are sorted by all columns, so the preview does not depend on the file's physical layout.
    """
    return preview(read_feed(spark, data_dir, COUNTRY_LOOKUP))


def distinct_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct two-letter codes in the cases and deaths table, with row numbers.

    Countries without a code appear as null. Use this after a refresh to spot missing countries or lookup codes.
    """
    cases, lookup = read_feeds(spark, data_dir, CASES_DEATHS, COUNTRY_LOOKUP)
    joined = with_country(
        select_european_reports(cases), lookup, "country_code_2_digit"
    )
    return _with_row_number(joined.select("country_code_2_digit").distinct()).select(
        "country_code_2_digit", "position"
    )


def distinct_age_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each parsed 2019 percentage with its row count and number of distinct raw values.

    Use this to verify that flags and padding were stripped correctly. Missing and unparseable values are grouped
    in the null row.
    """
    raw_value_counts = (
        read_feed(spark, data_dir, POPULATION_BY_AGE).groupBy("y2019").count()
    )
    return raw_value_counts.groupBy(
        percentage(col("y2019")).alias("percentage_2019")
    ).agg(F.sum("count").alias("row_count"), count("y2019").alias("spellings"))


def hospital_spot_check(
    spark: SparkSession, data_dir: str, code: str = "DK", day: date = date(2020, 9, 30)
) -> DataFrame:
    """Return a country's occupancy reports for one day, joined to their pivoted values.

    Returns one row per report for the given country `code` and `day`, so that the pivot can be verified manually.
    """
    hospital, lookup = read_feeds(spark, data_dir, HOSPITAL_ADMISSIONS, COUNTRY_LOOKUP)
    reports = filter_by_country_code(
        filter_reports(hospital, DAILY_HOSPITAL_INDICATORS).filter(col("date") == day),
        lookup,
        code,
    )
    return join_lookup(
        reports, pivot_daily(reports), SOURCE_KEY, nulls_match=True
    ).select(
        *SOURCE_KEY,
        "indicator",
        "value",
        "daily_hospital_occupancy",
        "daily_icu_occupancy"
    )


def country_case_series(
    spark: SparkSession, data_dir: str, code: str = "UK"
) -> DataFrame:
    """Return one country's full history in the wide cases and deaths table, sorted by date.

    `code` is the two-letter country code. Reports are filtered before the pivot, which produces the same rows as
    a full refresh at a lower cost.
    """
    cases, lookup = read_feeds(spark, data_dir, CASES_DEATHS, COUNTRY_LOOKUP)
    pivoted = with_two_letter_code(
        pivot_cases(filter_by_country_code(cases, lookup, code)), lookup
    )
    return pivoted.orderBy(
        "reported_date", "country", "source", "country_code_3_digit", "population"
    )


def testing_week_check(
    spark: SparkSession, data_dir: str, week_label: str = "2020-W01"
) -> DataFrame:
    """Return one week's testing reports with the week bounds assigned by the refresh.

    Returns one row per report that matches `week_label` exactly. The default week is truncated by the year boundary.
    """
    testing, calendar = read_feeds(spark, data_dir, TESTING, DIM_DATE)
    week_reports = with_numeric_tests(testing.filter(col("year_week") == week_label))
    selected = week_reports.select(
        "country", "testing_data_source", "year_week", "new_cases", "tests_done"
    )
    return with_week_bounds(selected, calendar, col("year_week"))


def _with_row_number(df: DataFrame) -> DataFrame:
    """Add row numbers in a single partition. Use only on results bounded by a limit or the country lookup's size."""
    return df.select(
        row_number().over(Window.orderBy(*df.columns)).alias("position"), "*"
    )
