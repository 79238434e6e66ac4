"""European cases and deaths: pivot long-format reports to one wide row per country, source and day."""

import logging
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_date, lit

from epilake.config import Lake
from epilake.functions.arithmetic import coalesce_zero
from epilake.operators.dimensions import with_country
from epilake.operators.pivot import pivot_metrics, pivot_sums
from epilake.operators.series import DailyMetric, aggregate_by_day
from epilake.plans.tables import CASES_TABLE
from epilake.schemas import CASE_INDICATORS, CASES_DEATHS, COUNTRY_LOOKUP
from epilake.session import session_settings
from epilake.sources.feeds import read_feeds

log = logging.getLogger(__name__)

CONTINENT = "Europe"
WIDE_KEY = ["country", "country_code_3_digit", "population", "source", "reported_date"]

# Adaptive query execution prunes empty stages from the plan, which also discards their observed metrics.
DISABLE_EMPTY_RELATION_PROPAGATION = {
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
}


def is_european() -> Column:
    """Match rows of European countries. Rows without a country code, such as the continent total, are excluded."""
    return (col("continent") == CONTINENT) & (col("country_code") != "")


def select_european_reports(cases: DataFrame) -> DataFrame:
    """Return the European rows in long format, with the lake's column names."""
    return cases.filter(is_european()).select(
        "country",
        col("country_code").alias("country_code_3_digit"),
        "population",
        "indicator",
        col("daily_count").cast("bigint"),
        col("date").alias("reported_date"),
        "source",
    )


def case_sums() -> list[Column]:
    """Return the aggregate expressions `confirmed_cases` and `deaths` for long-format rows."""
    return pivot_sums("daily_count", CASE_INDICATORS)


def pivot_cases(cases: DataFrame, **extra_metrics: DailyMetric) -> DataFrame:
    """Pivot the European reports to one row per `WIDE_KEY`, with case and death totals and any `extra_metrics`."""
    *series_keys, date_col = WIDE_KEY
    return aggregate_by_day(
        select_european_reports(cases),
        series_keys,
        date_col,
        **pivot_metrics("daily_count", CASE_INDICATORS),
        **extra_metrics
    )


def with_two_letter_code(wide_df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the lookup's two-letter country code directly after the `country` column."""
    enriched = with_country(wide_df, lookup, "country_code_2_digit")
    return enriched.select(
        "country", "country_code_2_digit", *wide_df.drop("country").columns
    )


def with_run_date(df: DataFrame, as_of: date | None = None) -> DataFrame:
    return df.withColumn("creat_dt", lit(as_of) if as_of else current_date())


def european_cases_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wide European cases and deaths table without writing anything.

    Returns one row per country, code, population, source and day. Use it to preview what a refresh would write for
    a delivery, or to build on the result without a lake.
    """
    cases, lookup = read_feeds(spark, data_dir, CASES_DEATHS, COUNTRY_LOOKUP)
    return with_two_letter_code(pivot_cases(cases), lookup)


def cases_deaths_refresh(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the wide European cases and deaths table, its extract and its catalog entry.

    Returns the written table: one row per country, code, population, source and day, with the lookup's
    two-letter code. Duplicate reports and negative corrections are summed; a metric with no reports is null.
    Row counts are observed during the write and logged, which avoids extra scans. `as_of` overrides the
    run date in the audit column `creat_dt`.
    """
    cases, lookup = read_feeds(spark, data_dir, CASES_DEATHS, COUNTRY_LOOKUP)
    counts = Observation()
    wide_df = with_two_letter_code(pivot_cases(cases, reports=(count, lit(1))), lookup)
    observed = wide_df.observe(
        counts,
        coalesce_zero(F.sum("reports")).alias("filtered"),
        count("*").alias("written"),
    )
    written = CASES_TABLE.deliver(
        with_run_date(observed.drop("reports"), as_of), lake or Lake.from_session(spark)
    )
    log.info(
        "cases_deaths: %(filtered)d rows after filtering, %(written)d written",
        counts.get,
    )
    return written


def cases_stage_counts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the cases and deaths table and return each stage's row count and control totals.

    The stages are `read`, `filtered`, `pivoted`, `joined` and `written`. From `filtered` on, the totals must
    match: any difference means that reports were lost or duplicated. The first four stages are observed during
    a single write, and the last is computed from the written files. The extract is only updated by the refresh.
    """
    cases, lookup = read_feeds(spark, data_dir, CASES_DEATHS, COUNTRY_LOOKUP)
    metric_names = list(CASE_INDICATORS.values())
    wide_sums = [F.sum(name) for name in metric_names]
    observations = {}

    def build_totals(sums: list[Column]) -> list[Column]:
        aliased = (
            coalesce_zero(total).alias(name)
            for total, name in zip(sums, metric_names, strict=True)
        )
        return [count("*").alias("row_count"), *aliased]

    def observe(stage: str, df: DataFrame, sums: list[Column]) -> DataFrame:
        return df.observe(
            observations.setdefault(stage, Observation()), *build_totals(sums)
        )

    filtered = observe(
        "filtered",
        select_european_reports(observe("read", cases, case_sums())),
        case_sums(),
    )
    pivoted = observe(
        "pivoted", filtered.groupBy(*WIDE_KEY).agg(*case_sums()), wide_sums
    )
    with session_settings(spark, DISABLE_EMPTY_RELATION_PROPAGATION):
        joined = observe("joined", with_two_letter_code(pivoted, lookup), wide_sums)
        written = CASES_TABLE.store(
            with_run_date(joined), lake or Lake.from_session(spark)
        )

    written_totals = written.agg(
        lit("written").alias("stage"), *build_totals(wide_sums)
    )
    observed_totals = [
        {"stage": stage, **observation.get}
        for stage, observation in observations.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(observed_totals)).unionByName(
        written_totals
    )
