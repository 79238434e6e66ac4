"""Tests that task count, not task size, grows with the number of series, regardless of compression ratio."""

from datetime import date

import pytest
from pyspark.sql.functions import col, date_add, lit, spark_partition_id

from epilake.quality.case_reports import find_wrong_rates
from epilake.reports.sources import rising_totals, trend_lines
from epilake.session import session_settings
from epilake.workspace import materialize
from tests.support import rows_in

SOURCES, DAYS, ROWS_PER_TASK = 1000, 20, 500


@pytest.fixture
def cases(spark):
    # Synthetic data: one death per day, with a 14-day rate that is inconsistent with the counts.
    constants = {
        "country": "A",
        "indicator": "deaths",
        "daily_count": 1,
        "population": 1000,
        "rate_14_day": 0.0,
    }
    source = (col("id") % SOURCES).cast("string")
    day_offset = (col("id") / SOURCES).cast("int")
    derived_columns = {
        "source": source,
        "date": date_add(lit(date(2021, 3, 1)), day_offset),
    }
    columns = derived_columns | {name: lit(value) for name, value in constants.items()}
    return materialize(spark.range(SOURCES * DAYS).withColumns(columns))


def get_partition_sizes(transform, cases_df) -> list[int]:
    with session_settings(
        cases_df.sparkSession, {"spark.epilake.rows_per_task": str(ROWS_PER_TASK)}
    ):
        return [
            size
            for _, size in rows_in(
                transform(cases_df).groupBy(spark_partition_id()).count()
            )
        ]


def test_rising_totals_task_size_is_bounded(cases):
    sizes = get_partition_sizes(rising_totals, cases)
    assert sum(sizes) == SOURCES * DAYS and max(sizes) <= 2 * ROWS_PER_TASK


def test_rate_check_task_size_is_bounded(cases):
    sizes = get_partition_sizes(find_wrong_rates, cases)
    checked_days = DAYS - 13
    assert (
        sum(sizes) == SOURCES * checked_days
        and max(sizes) <= 2 * ROWS_PER_TASK * checked_days / DAYS
    )


def test_trend_lines_task_size_is_bounded(cases):
    sizes = get_partition_sizes(trend_lines, cases)
    assert sum(sizes) == SOURCES * DAYS and max(sizes) <= 2 * ROWS_PER_TASK
