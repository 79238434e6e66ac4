"""Approximate dashboard metrics using mergeable sketches, which keep shuffles small for any number of sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from epilake.functions.arithmetic import is_finite
from epilake.functions.weeks import month_start, week_start
from epilake.operators.series import drop_null_rows, filter_reports
from epilake.schemas import CASES_DEATHS, CONFIRMED_CASES, SOURCE_KEY
from epilake.sources.feeds import read_feed

# 2^14 registers give a standard error of 0.8%, so a 5% error corresponds to six standard errors.
SKETCH_LOG_REGISTERS = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_source_counts(cases: DataFrame) -> DataFrame:
    """Estimate distinct sources per country and month, merging the HLL sketches into an all-time row (null month)."""
    # Hash source names first because the sketch ignores empty strings.
    monthly_sketches = (
        drop_null_rows(cases, *SOURCE_KEY, "date")
        .groupBy("country", month_start("date").alias("month"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("source"), SKETCH_LOG_REGISTERS).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn("month_start", explode(array("month", lit(None))))
        .groupBy("country", "month_start")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("source_count"),
        )
    )


def estimate_rate_quantiles(cases: DataFrame) -> DataFrame:
    """Estimate quantiles of the sources' published 14-day case rates per continent and week."""
    estimates = percentile_approx(
        "rate_14_day", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_reports(cases, [CONFIRMED_CASES], "date")
        .filter(is_finite(col("rate_14_day")))
        .groupBy("continent", week_start("date").alias("week_start"))
        .agg(
            count("*").alias("row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def approx_reporting_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting sources in each country, per month and over all time.

    Returns one row per country and month, plus an all-time row per country with a null month. The count indicates
    a country's reporting coverage and has a standard error under 1%.
    """
    return estimate_source_counts(read_feed(spark, data_dir, CASES_DEATHS))


def approx_incidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly distribution of local 14-day case rates on each continent, for fan charts.

    Returns one row per continent and week with the 10th, 50th, 90th and 99th percentiles. Each is an actual
    published rate, with a relative rank error of at most 0.1%.
    """
    return estimate_rate_quantiles(read_feed(spark, data_dir, CASES_DEATHS))
