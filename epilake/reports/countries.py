"""Country-level metrics by day, week and month.

Feeds are unioned and summed in one aggregation instead of being joined. With map-side partial aggregation,
shuffle size scales with countries times periods, regardless of the number of sources.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, desc, grouping, row_number, when

from epilake.functions.arithmetic import (
    PER_100K,
    PER_MILLION,
    PERCENT,
    coalesce_zero,
    rate,
    decimal_sum,
)
from epilake.functions.weeks import (
    label_week,
    label_year,
    month_start,
    week_start,
    year_week_number,
)
from epilake.operators.dimensions import with_population
from epilake.operators.joins import join_lookup
from epilake.operators.pivot import pivot_sums
from epilake.operators.series import (
    all_not_null,
    daily_window,
    drop_null_rows,
    per_day,
    filter_reports,
)
from epilake.plans.cases import case_sums
from epilake.plans.testing import with_numeric_tests
from epilake.schemas import (
    CASE_INDICATORS,
    CASES_DEATHS,
    CONFIRMED_CASES,
    COUNTRY_LOOKUP,
    DEATHS,
    DIM_DATE,
    HOSPITAL_ADMISSIONS,
    HOSPITAL_OCCUPANCY,
    ICU_OCCUPANCY,
    TESTING,
)
from epilake.sources.feeds import read_feed, read_feeds

OCCUPANCY_COLUMNS = {
    HOSPITAL_OCCUPANCY: "hospital_occupancy",
    ICU_OCCUPANCY: "icu_occupancy",
}
INCIDENCE_DAYS = 14


def compute_daily_metrics(
    cases: DataFrame, hospital: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Aggregate cases, deaths and occupancy for each country and day present in either feed."""
    key_columns = ["country", "date", "indicator"]
    counts = filter_reports(cases, CASE_INDICATORS, *key_columns).select(
        *key_columns, "daily_count"
    )
    occupancy = filter_reports(hospital, OCCUPANCY_COLUMNS, *key_columns).select(
        *key_columns, "value"
    )
    combined = counts.unionByName(occupancy, allowMissingColumns=True)
    daily = per_day(
        combined, ["country"], *case_sums(), *pivot_sums("value", OCCUPANCY_COLUMNS)
    )
    return with_population(daily, lookup).select(
        "country",
        "reported_date",
        "population",
        *CASE_INDICATORS.values(),
        *OCCUPANCY_COLUMNS.values(),
        rate(col("confirmed_cases"), col("population"), PER_MILLION).alias(
            "cases_per_million"
        ),
    )


def compute_weekly_metrics(
    cases: DataFrame, testing: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate metrics by country and calendar week. Positivity uses only reports with both case and test counts."""
    counts = join_lookup(
        filter_reports(cases, CASE_INDICATORS, "country").select(
            "country", "date", "indicator", "daily_count"
        ),
        calendar.select("date", "year_week").distinct(),
        ["date"],
        "inner",
    )
    label = col("year_week")
    weekly_tests = with_numeric_tests(drop_null_rows(testing, "country")).select(
        "country",
        year_week_number(label_year(label), label_week(label)).alias("year_week"),
        "new_cases",
        "tests_done",
    )
    has_both = all_not_null("new_cases", "tests_done")
    positives = F.sum(when(has_both, col("new_cases")))
    tests = decimal_sum(when(has_both, col("tests_done")))
    weekly = (
        counts.unionByName(weekly_tests, allowMissingColumns=True)
        .groupBy("country", "year_week")
        .agg(
            *case_sums(),
            decimal_sum(col("tests_done")).try_cast("bigint").alias("tests_done"),
            rate(positives, tests, PERCENT).alias("positivity"),
        )
    )
    return join_lookup(weekly, calendar.select("year_week"), ["year_week"], "left_semi")


def compute_rolling_incidence(cases: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute case and death totals and rates over the trailing 14 calendar days, per country and reported day."""
    daily = per_day(
        filter_reports(cases, CASE_INDICATORS, "country", "date", "daily_count"),
        ["country"],
        *case_sums(),
    )
    rolling_window = daily_window(["country"]).rangeBetween(1 - INCIDENCE_DAYS, 0)
    totals = daily.select(
        "country",
        "reported_date",
        coalesce_zero(F.sum("confirmed_cases").over(rolling_window)).alias(
            "cases_14_day"
        ),
        coalesce_zero(F.sum("deaths").over(rolling_window)).alias("deaths_14_day"),
        count("*").over(rolling_window).cast("int").alias("days_reported"),
    )
    rates = {
        "case_rate": rate(col("cases_14_day"), col("population"), PER_100K),
        "death_rate": rate(col("deaths_14_day"), col("population"), PER_100K),
    }
    return with_population(totals, lookup).withColumns(rates).drop("population")


def rank_countries_by_week(
    cases: DataFrame, lookup: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each week's `top_n` countries by cases per 100,000 people, breaking ties by name."""
    weekly = (
        filter_reports(cases, [CONFIRMED_CASES], "country", "date", "daily_count")
        .groupBy(week_start("date").alias("week_start"), "country")
        .agg(F.sum("daily_count").alias("cases"))
    )
    incidence = drop_null_rows(
        with_population(weekly, lookup), "population"
    ).withColumn("cases_per_100k", rate(col("cases"), col("population"), PER_100K))
    position = row_number().over(
        Window.partitionBy("week_start").orderBy(desc("cases_per_100k"), "country")
    )
    ranked = incidence.select(
        "week_start", position.alias("position"), "country", "cases", "cases_per_100k"
    )
    return ranked.filter(col("position") <= top_n)


def compute_monthly_rollup(cases: DataFrame, calendar: DataFrame) -> DataFrame:
    """Roll up monthly country, continent and world totals, excluding pre-aggregated rows (no country code)."""
    reports = filter_reports(cases, CASE_INDICATORS).filter(col("country_code") != "")
    reports_with_month = join_lookup(
        reports, calendar.select("date", "year_month").distinct(), ["date"]
    )
    keys = ["year_month", "continent", "country"]
    # Grouping sets replicate their input once per level, so pre-aggregate to country totals first.
    country_totals = reports_with_month.groupBy(*keys).agg(*case_sums())
    subtotal_level = when(grouping("continent") == 1, "world").when(
        grouping("country") == 1, "continent"
    )
    level = subtotal_level.otherwise("country").alias("level")
    totals = [
        coalesce_zero(F.sum(column)).alias(column)
        for column in CASE_INDICATORS.values()
    ]
    rollup = country_totals.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level, *totals
    )
    return rollup.select("level", *keys, *CASE_INDICATORS.values())


def compute_monthly_fatality(cases: DataFrame, lag_days: int = 14) -> DataFrame:
    """Compute each country's monthly deaths as a percentage of the cases reported `lag_days` earlier."""
    is_case = col("indicator") == CONFIRMED_CASES
    outcome_date = when(is_case, date_add("date", lag_days)).otherwise(col("date"))
    return (
        filter_reports(cases, CASE_INDICATORS, "country", "date", "daily_count")
        .groupBy("country", month_start(outcome_date).alias("month_start"))
        .agg(
            *pivot_sums(
                "daily_count", {DEATHS: "deaths", CONFIRMED_CASES: "earlier_cases"}
            )
        )
        .withColumn(
            "fatality_percent", rate(col("deaths"), col("earlier_cases"), PERCENT)
        )
    )


def country_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily dashboard table: cases, deaths, occupancy and cases per million for each country.

    Returns one row per country and day present in either feed, summed over all sources and covering all continents.
    Unreported metrics are null, not zero.
    """
    return compute_daily_metrics(
        *read_feeds(spark, data_dir, CASES_DEATHS, HOSPITAL_ADMISSIONS, COUNTRY_LOOKUP)
    )


def country_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly dashboard table: cases, deaths, tests and positivity for each country.

    Returns one row per country and ISO week present in the calendar and in either feed. Positivity shows whether a
    rise in cases is explained by increased testing.
    """
    return compute_weekly_metrics(
        *read_feeds(spark, data_dir, CASES_DEATHS, TESTING, DIM_DATE)
    )


def country_incidence_14_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's rolling 14-day case and death rates per 100,000 people.

    Returns one row per country and reported day. The window smooths out day-of-week reporting effects, and
    `days_reported` is the number of days in the window that have data.
    """
    return compute_rolling_incidence(
        *read_feeds(spark, data_dir, CASES_DEATHS, COUNTRY_LOOKUP)
    )


def weekly_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by cases per 100,000 people for each week.

    Weeks run from Monday to Sunday. Countries without a valid population in the lookup are not ranked.
    """
    return rank_countries_by_week(
        *read_feeds(spark, data_dir, CASES_DEATHS, COUNTRY_LOOKUP)
    )


def monthly_case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cases and deaths at country, continent and world level for drill-down.

    `level` distinguishes subtotals from groups with an unknown continent or country. In every month the three
    levels add up to the same totals.
    """
    return compute_monthly_rollup(*read_feeds(spark, data_dir, CASES_DEATHS, DIM_DATE))


def lagged_case_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's monthly case fatality rate, with cases lagged by 14 days.

    Returns one row per country and month. Deaths lag cases, so an unlagged ratio would be too low while cases are
    rising and too high while they are falling.
    """
    return compute_monthly_fatality(read_feed(spark, data_dir, CASES_DEATHS))
