"""Rate, sum and tolerance expressions that are safe for any input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, shiftright, when

PERCENT = 100
PER_100K = 100_000
PER_MILLION = 1_000_000

# Z-score for a two-sided 95% confidence interval.
NORMAL_QUANTILE_95 = 1.96

# A published rate may differ from the recomputed rate by rounding error plus one percent.
ABSOLUTE_TOLERANCE = 0.01
RELATIVE_TOLERANCE = 0.01


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return (value > -math.inf) & (value < math.inf)


def rate(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """Return `numerator * scale / denominator` as a double, or null if the denominator is not positive."""
    return when(
        denominator > 0, numerator.cast("double") * scale / denominator.cast("double")
    )


def exceeds_tolerance(published: Column, computed: Column) -> Column:
    """Return whether a published rate is out of tolerance or not finite, or null if either rate is null."""
    return F.abs(
        published - computed
    ) > ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(computed)


def decimal_sum(count: Column) -> Column:
    """Sum counts as exact decimals, since even a few large values can overflow 64 bits."""
    return F.sum(count.cast("decimal(28,0)"))


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted, non-empty array, averaging the middle two values if its length is even."""
    size = F.size(values)
    lower = get(values, shiftright(size - 1, 1))
    upper = get(values, shiftright(size, 1))
    return (lower.cast("double") + upper) / 2
