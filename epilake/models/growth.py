"""Monthly Poisson fits of exponential growth to each source's daily cases."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    call_function,
    col,
    dayofmonth,
    lit,
    size,
    transform,
    when,
)

from epilake.functions.weeks import month_start
from epilake.operators.series import filter_valid_cases
from epilake.schemas import CASES_DEATHS, SOURCE_KEY
from epilake.sources.feeds import read_feed

_DAY_OFFSETS = np.arange(31)
# No ratio of 64-bit counts needs a steeper slope, so the root always lies inside this bracket.
_MAX_ABS_SLOPE = 50.0
_TOLERANCE = 1e-12
_MAX_ITERATIONS = 100


def fit_growth(cases: DataFrame, min_positive_days: int = 7) -> DataFrame:
    """Fit `start_level` and `daily_factor` per source and month by maximum likelihood, ignoring negative daily totals.

    The likelihood depends only on which days were reported, the total count and the count-weighted mean day.
    Spark aggregates these sufficient statistics, leaving one equation in one unknown per month.
    """
    day_counts = [
        F.sum(when(col("offset") == offset, col("daily_count")))
        for offset in _DAY_OFFSETS.tolist()
    ]

    def sum_over_days(
        term: Callable[[Column, Column], Column], initial_value: float
    ) -> Column:
        terms = transform(
            "counts",
            lambda count, offset: when(count >= 0, term(count, offset)).otherwise(0),
        )
        return aggregate(terms, lit(initial_value), lambda total, value: total + value)

    monthly_stats = (
        filter_valid_cases(cases)
        .withColumn("offset", dayofmonth("date") - 1)
        .groupBy(*SOURCE_KEY, month_start("date").alias("month_start"))
        .agg(array(*day_counts).alias("counts"))
        .filter(size(F.filter("counts", lambda count: count > 0)) >= min_positive_days)
        .withColumns(
            {
                "day_bits": sum_over_days(
                    lambda _, offset: call_function("shiftleft", lit(1), offset), 0
                ),
                "total": sum_over_days(lambda count, _: count.cast("double"), 0.0),
                "moment": sum_over_days(
                    lambda count, offset: count.cast("double") * offset, 0.0
                ),
            }
        )
    )
    solve_udf = arrow_udf(
        _solve_growth_slope, "struct<start_level double, daily_factor double>"
    )
    fitted = monthly_stats.withColumn("fit", solve_udf("day_bits", "total", "moment"))
    return fitted.select(
        *SOURCE_KEY, "month_start", bit_count("day_bits").alias("day_count"), "fit.*"
    )


def source_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the starting level and daily growth factor of each source's cases by month.

    Returns one row per source and month with at least seven days of cases. The fitted count on a day is
    `start_level * daily_factor ** d`, where `d` is the number of days since the first of the month.
    """
    return fit_growth(read_feed(spark, data_dir, CASES_DEATHS))


def _solve_growth_slope(
    day_bits: pa.Array, total: pa.Array, moment: pa.Array
) -> pa.Array:
    """Solve for the slope that reproduces the observed mean day, using Newton's method with a bisection fallback."""
    is_reported = (day_bits.to_numpy()[:, None] >> _DAY_OFFSETS) & 1 == 1
    mean_day = moment.to_numpy() / total.to_numpy()
    centred_days = _DAY_OFFSETS - mean_day[:, None]
    slope = np.zeros_like(mean_day)
    low = slope - _MAX_ABS_SLOPE
    high = slope + _MAX_ABS_SLOPE
    for _ in range(_MAX_ITERATIONS):
        exponents = np.where(is_reported, slope[:, None] * centred_days, -np.inf)
        max_exponent = exponents.max(axis=1)
        weights = np.exp(exponents - max_exponent[:, None])
        weight_sum = weights.sum(axis=1)
        residual = (weights * centred_days).sum(axis=1) / weight_sum
        variance = (weights * centred_days**2).sum(axis=1) / weight_sum - residual**2
        low = np.where(residual < 0, slope, low)
        high = np.where(residual > 0, slope, high)
        step = residual / np.maximum(variance, _TOLERANCE**2)
        if np.all(np.abs(step) < _TOLERANCE):
            break
        newton_slope = slope - step
        slope = np.where(
            (low <= newton_slope) & (newton_slope <= high),
            newton_slope,
            (low + high) / 2,
        )
    start_level = (
        total.to_numpy() / weight_sum * np.exp(-max_exponent - slope * mean_day)
    )
    return pa.StructArray.from_arrays(
        [start_level, np.exp(slope)], ["start_level", "daily_factor"]
    )
