"""Pivot indicator tables from long to wide format.

Conditional sums need one shuffle where `DataFrame.pivot` needs two, and they allow map-side aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_sum, when

from epilake.functions.names import unique_column_names
from epilake.operators.series import DailyMetric


def pivot_sums(
    value_col: str, columns: Mapping[str | None, str], by: str = "indicator"
) -> list[Column]:
    """Return one sum of `value_col` for each value of `by` that `columns` maps to an output column name.

    A sum over no values is null, not 0. Overflow also gives null, so that one extreme value cannot fail a refresh.
    """
    return [
        agg_fn(expr).alias(name)
        for name, (agg_fn, expr) in pivot_metrics(value_col, columns, by).items()
    ]


def pivot_metrics(
    value_col: str, columns: Mapping[str | None, str], by: str = "indicator"
) -> dict[str, DailyMetric]:
    """Return the `pivot_sums` aggregates as metrics for `aggregate_by_day`, keyed by output column name."""
    return {
        name: (try_sum, when(col(by).eqNullSafe(label), col(value_col)))
        for label, name in columns.items()
    }


def get_pivot_values(df: DataFrame, column: str) -> list[str | None]:
    """Return the distinct values of `column` in ascending order, with null first.

    Like Spark's own pivot, this raises an error if there are more than `spark.sql.pivotMaxValues` values.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = [
        row[0] for row in df.select(column).distinct().orderBy(column).take(limit + 1)
    ]
    if len(values) > limit:
        raise ValueError(
            f"{column} has more than {limit} values; raise spark.sql.pivotMaxValues to allow them all"
        )
    return values


def pivot_dynamic(
    df: DataFrame, keys: Sequence[str], value_col: str, by: str = "indicator"
) -> DataFrame:
    """Sum `value_col` into one column per distinct value of `by`, named by `unique_column_names`."""
    pivot_values = get_pivot_values(df, by)
    if not pivot_values:
        return df.select(*keys)
    columns = dict(
        zip(pivot_values, unique_column_names(pivot_values, taken=keys), strict=True)
    )
    return df.groupBy(*keys).agg(*pivot_sums(value_col, columns, by))
