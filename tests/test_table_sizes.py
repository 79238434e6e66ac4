"""Tests for the shuffle and storage costs of the cases table. All test data is synthetic."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, lit

from epilake.plans.cases import (
    WIDE_KEY,
    case_sums,
    select_european_reports,
    pivot_cases,
)
from epilake.schemas import CASES_DEATHS
from epilake.session import session_settings
from epilake.sinks.lake import write_table
from epilake.workspace import materialize
from tests.support import assert_same_rows, make_feed_df, rows_in

REPORT = {
    "country": "A",
    "country_code": "AAA",
    "continent": "Europe",
    "indicator": "deaths",
    "daily_count": 1,
}


def count_shuffled_rows(plan) -> int:
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


def test_pivot_cases_shuffles_one_row_per_week(spark):
    reports = [
        REPORT | {"date": date(2021, 3, 1) + timedelta(day)} for day in range(28)
    ]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        pivoted_df = pivot_cases(
            materialize(make_feed_df(spark, CASES_DEATHS, reports).coalesce(1))
        )
        assert len(pivoted_df.collect()) == 28
        assert count_shuffled_rows(pivoted_df._jdf.queryExecution().executedPlan()) == 4


def test_pivot_cases_matches_plain_group_by(spark):
    days = [
        None,
        date.min,
        date.max,
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(2021, 3, 7),
        date(2021, 3, 8),
    ]
    edge_cases = [
        {},
        {"daily_count": -5},
        {"indicator": "confirmed cases"},
        {"country": None},
        {"population": 7, "daily_count": None},
        {"source": "other", "indicator": "tests"},
        {"source": "unnamed", "indicator": None},
    ]
    cases_df = make_feed_df(
        spark,
        CASES_DEATHS,
        [REPORT | overrides | {"date": day} for day in days for overrides in edge_cases]
        * 2,
    )
    pivoted_df = pivot_cases(cases_df, reports=(count, lit(1)))
    expected_df = (
        select_european_reports(cases_df)
        .groupBy(*WIDE_KEY)
        .agg(*case_sums(), count("*").alias("reports"))
    )
    assert pivoted_df.dtypes == expected_df.dtypes
    assert_same_rows(pivoted_df, rows_in(expected_df))


def test_write_table_uses_session_compression_codec(spark, lake):
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        write_table(spark.range(3, numPartitions=1), lake, "numbers")
    (file,) = Path(lake.table_path("numbers")).rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"
