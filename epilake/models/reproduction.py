"""The reproduction number from the renewal equation (Cori et al., American Journal of Epidemiology, 2013)."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit, sqrt

from epilake.functions.arithmetic import NORMAL_QUANTILE_95
from epilake.operators.series import (
    daily_window,
    has_consecutive_days,
    aggregate_daily_source_cases,
)
from epilake.schemas import CASES_DEATHS, SOURCE_KEY
from epilake.sources.feeds import read_feed

# The reproduction number is assumed constant over this window, and has a weak gamma prior with a mean of five.
WINDOW_DAYS = 7
PRIOR_SHAPE = 1.0
PRIOR_RATE = 0.2


def serial_interval(
    mean: float = 4.7, stddev: float = 2.9, max_days: int = 14
) -> np.ndarray:
    """Return the serial interval distribution over 1, 2, ... `max_days` days, discretized from a gamma density."""
    days = np.arange(1, max_days + 1)
    density = days ** ((mean / stddev) ** 2 - 1) * np.exp(-days * mean / stddev**2)
    return density / density.sum()


def estimate_reproduction(cases: DataFrame, interval_weights: np.ndarray) -> DataFrame:
    """Estimate the reproduction number's posterior mean and 95% interval per country and day, over the trailing week.

    Compares the week's cases with its infection pressure: earlier cases weighted by `interval_weights`. Both include
    only sources that reported on every day involved, so a new source is not mistaken for an outbreak.
    """
    source_window = daily_window(SOURCE_KEY)
    weights = np.convolve(interval_weights, np.ones(WINDOW_DAYS)).tolist()
    pressure = sum(
        weight * F.lag("count", lag).over(source_window)
        for lag, weight in enumerate(weights, start=1)
    )
    rolling_totals = (
        aggregate_daily_source_cases(cases)
        .withColumn("count", greatest("day_count", lit(0)))
        .select(
            "country",
            "reported_date",
            F.sum("count")
            .over(source_window.rowsBetween(1 - WINDOW_DAYS, 0))
            .alias("cases"),
            pressure.alias("pressure"),
            has_consecutive_days(source_window, len(weights) + 1).alias("is_unbroken"),
        )
    )
    shape = PRIOR_SHAPE + F.sum("cases")
    mean = shape / (PRIOR_RATE + F.sum("pressure"))
    return (
        rolling_totals.filter("is_unbroken")
        .groupBy("country", "reported_date")
        .agg(
            count("*").alias("source_count"),
            F.sum("cases").alias("week_cases"),
            mean.alias("reproduction_number"),
            _gamma_quantile(shape, mean, -NORMAL_QUANTILE_95).alias("low"),
            _gamma_quantile(shape, mean, NORMAL_QUANTILE_95).alias("high"),
        )
    )


def country_reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of secondary cases per case, by country and day; values above one indicate growth.

    Returns one row per country and day on which at least one source has three consecutive weeks of reports. `low`
    and `high` bound the 95% credible interval, which is wide at low counts. Negative daily counts are clipped to zero.
    """
    return estimate_reproduction(
        read_feed(spark, data_dir, CASES_DEATHS), serial_interval()
    )


def _gamma_quantile(shape: Column, mean: Column, normal_quantile: float) -> Column:
    """Approximate a gamma quantile using Wilson-Hilferty: the cube root of a gamma variable is nearly normal."""
    return mean * (1 - 1 / (9 * shape) + normal_quantile / (3 * sqrt(shape))) ** 3
