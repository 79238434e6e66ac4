"""Lagged correlation and regression of hospital occupancy on cases, per country."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    inline,
    regr_intercept,
    regr_slope,
    stddev_pop,
    struct,
    when,
)

from epilake.functions.arithmetic import rate
from epilake.models.examples import TEST_START_DATE
from epilake.operators.series import (
    daily_window,
    aggregate_daily_country_metrics,
    drop_null_rows,
)
from epilake.schemas import CASES_DEATHS, HOSPITAL_ADMISSIONS
from epilake.sources.feeds import read_feeds


def lagged_correlations(
    cases: DataFrame, hospital: DataFrame, max_lag: int = 21, min_pairs: int = 28
) -> DataFrame:
    """Compute the correlation between daily cases and occupancy `lag_days` later, per country and lag."""
    recent_cases = collect_list(
        when(col("cases").isNotNull(), struct(col("day").alias("case_day"), "cases"))
    )
    daily_metrics = aggregate_daily_country_metrics(cases, hospital).withColumn(
        "recent", recent_cases.over(daily_window(["country"]).rangeBetween(-max_lag, 0))
    )
    # Spark's `corr` raises on a constant series under ANSI mode.
    correlation = rate(
        covar_pop("cases", "occupancy"), stddev_pop("cases") * stddev_pop("occupancy")
    )
    return (
        drop_null_rows(daily_metrics, "occupancy")
        .select("country", "day", "occupancy", inline("recent"))
        .groupBy("country", (col("day") - col("case_day")).alias("lag_days"))
        .agg(
            count("*").alias("pair_count"),
            correlation.alias("correlation"),
            (_is_non_constant("cases") & _is_non_constant("occupancy")).alias(
                "both_vary"
            ),
        )
        .filter((col("pair_count") >= min_pairs) & col("both_vary"))
        .drop("both_vary")
    )


def fit_occupancy(
    cases: DataFrame,
    hospital: DataFrame,
    lookback_days: int = 14,
    min_train_days: int = 14,
) -> DataFrame:
    """Regress occupancy on total cases in the previous `lookback_days` per country, and report the test error."""
    lookback_window = daily_window(["country"]).rangeBetween(-lookback_days, -1)
    daily_metrics = aggregate_daily_country_metrics(cases, hospital).withColumn(
        "recent",
        when(
            count("cases").over(lookback_window) == lookback_days,
            F.sum("cases").over(lookback_window),
        ),
    )
    is_test = col("reported_date") >= TEST_START_DATE
    country_window = Window.partitionBy("country")
    absolute_error = F.abs(
        col("occupancy") - col("intercept") - col("slope") * col("recent")
    )
    return (
        drop_null_rows(daily_metrics, "occupancy", "recent")
        .withColumn("trained_on", when(~is_test, col("recent")))
        .withColumns(
            {
                "intercept": regr_intercept("occupancy", "trained_on").over(
                    country_window
                ),
                "slope": regr_slope("occupancy", "trained_on").over(country_window),
            }
        )
        .groupBy("country")
        .agg(
            count_if(~is_test).alias("train_days"),
            count_if(is_test).alias("test_days"),
            F.max("intercept").alias("intercept"),
            F.max("slope").alias("slope"),
            avg(when(is_test, absolute_error)).alias("test_error"),
            _is_non_constant("trained_on").alias("is_determined"),
        )
        .filter((col("train_days") >= min_train_days) & col("is_determined"))
        .drop("is_determined")
    )


def case_hospital_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each country's hospital occupancy with its cases at lags of 0 to 21 days.

    Returns one row per country and lag with at least 28 pairs of days. The lag with the highest correlation is the
    lead time available to the country's hospitals.
    """
    return lagged_correlations(
        *read_feeds(spark, data_dir, CASES_DEATHS, HOSPITAL_ADMISSIONS)
    )


def occupancy_from_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate a linear model of each country's hospital occupancy on the previous two weeks of cases.

    Returns one row per country with at least 14 training days before `TEST_START_DATE`. `slope` is occupied beds per
    recent case, and `test_error` is the mean absolute error in beds.
    """
    return fit_occupancy(
        *read_feeds(spark, data_dir, CASES_DEATHS, HOSPITAL_ADMISSIONS)
    )


def _is_non_constant(column: str) -> Column:
    return F.min(column) < F.max(column)
