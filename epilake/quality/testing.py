"""Data quality checks on the testing feeds: consistency within reports and between national and regional levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from epilake.functions.arithmetic import PER_100K, PERCENT, exceeds_tolerance, rate
from epilake.functions.parsing import parse_count
from epilake.operators.series import drop_null_rows
from epilake.schemas import TESTING, TESTING_REGIONAL
from epilake.sources.feeds import read_feed

TESTING_SOURCE_KEY = ["country", "testing_data_source"]


def count_testing_violations(testing: DataFrame) -> DataFrame:
    """Count the reports that fail each check, per source. A report passes a check if its inputs are missing."""
    tests, cases = col("tests"), col("new_cases")
    checks = {
        "unreadable_tests": col("tests_done").isNotNull() & tests.isNull(),
        "cases_above_tests": cases > tests,
        "wrong_testing_rate": exceeds_tolerance(
            col("testing_rate"), rate(tests, col("population"), PER_100K)
        ),
        "wrong_positivity_rate": exceeds_tolerance(
            col("positivity_rate"), rate(cases, tests, PERCENT)
        ),
    }
    return (
        testing.withColumn("tests", parse_count(col("tests_done")))
        .groupBy(*TESTING_SOURCE_KEY)
        .agg(
            count("*").alias("row_count"),
            *(count_if(failed).alias(name) for name, failed in checks.items())
        )
    )


def reconcile_regions(regional: DataFrame) -> DataFrame:
    """Compare the national test count with the sum of each region's maximum count, per source and week label."""
    week_key = [*TESTING_SOURCE_KEY, "year_week"]
    valid_reports = drop_null_rows(regional, *week_key, "region", "tests_done").filter(
        col("level").isin("national", "subnational")
    )
    # National rows get a null region so that they form a single group per week.
    region = when(col("level") == "subnational", col("region")).alias("region")
    totals = (
        valid_reports.groupBy(*week_key, region)
        .agg(F.max("tests_done").alias("tests"))
        .groupBy(*week_key)
        .agg(
            F.sum(when(col("region").isNull(), col("tests"))).alias("national_tests"),
            F.sum(when(col("region").isNotNull(), col("tests"))).alias(
                "regional_tests"
            ),
            count("region").alias("region_count"),
        )
    )
    difference = col("national_tests") - col("regional_tests")
    status = (
        when(col("national_tests").isNull(), "no_national")
        .when(col("regional_tests").isNull(), "no_regions")
        .when(difference == 0, "equal")
        .otherwise("differs")
    )
    return totals.withColumns({"difference": difference, "status": status})


def testing_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check testing sources for unparseable counts, cases exceeding tests, and rates inconsistent with the counts.

    Returns one row per source with the number of reports that fail each check. If a source publishes its rates in
    the wrong unit, nearly all of its reports fail.
    """
    return count_testing_violations(read_feed(spark, data_dir, TESTING))


def regional_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's weekly national test count with the sum of its regional counts.

    Returns one row per source and week label, with both counts and a status: `equal`, `differs`, `no_national` or
    `no_regions`. A region with duplicate reports is counted once.
    """
    return reconcile_regions(read_feed(spark, data_dir, TESTING_REGIONAL))
