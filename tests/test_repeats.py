"""Tests for detecting duplicate case reports without holding all reports in memory. All test data is synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from epilake.jobs import load_expected_sql
from epilake.operators.joins import find_duplicate_candidates
from epilake.operators.sizing import (
    MIN_SCAN_PARTITIONS_SETTING,
    ADVISORY_PARTITION_SIZE_SETTING,
    INITIAL_SHUFFLE_PARTITIONS_SETTING,
    tune_partitions_for,
)
from epilake.quality import case_reports
from epilake.quality.case_reports import find_duplicates, repeated_case_reports
from epilake.schemas import CASES_DEATHS, REPORT_KEY
from epilake.session import session_settings
from epilake.workspace import materialize
from tests.support import (
    NO_BROADCAST,
    SMALL_BROADCAST,
    assert_matches_sql,
    physical_plan,
    rows_in,
    write_feed,
)
from tests.test_query_plans import shuffles_unreduced_reports

REPORT = {
    "country": "A",
    "source": "S",
    "indicator": "deaths",
    "date": date(2021, 3, 1),
    "daily_count": 1,
}


@pytest.fixture
def held_per_task(monkeypatch) -> list[int]:
    """Record the number of rows that each task groups by the full report key."""
    partition_sizes = []
    original_per_day = case_reports.per_day

    def per_day_spy(df, *group_cols):
        partition_sizes.extend(
            size for _, size in rows_in(df.groupBy(spark_partition_id()).count())
        )
        return original_per_day(df, *group_cols)

    monkeypatch.setattr(case_reports, "per_day", per_day_spy)
    return partition_sizes


def materialize_reports(spark, num_rows: int, sources: int, files: int = 4):
    columns = {name: lit(value) for name, value in REPORT.items()}
    columns["source"] = (col("id") % sources).cast("string")
    return materialize(spark.range(num_rows, numPartitions=files).withColumns(columns))


def test_unique_reports_are_filtered_out_before_grouping(spark, held_per_task):
    assert (
        find_duplicates(materialize_reports(spark, 20_100, sources=20_000)).count()
        == 100
    )
    assert 100 <= sum(held_per_task) < 1000


def test_task_size_is_bounded_when_all_reports_are_duplicated(spark, held_per_task):
    cases_df = materialize_reports(spark, 20_000, sources=10_000)
    settings = {
        "spark.epilake.rows_per_task": "500",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with session_settings(spark, settings):
        assert find_duplicates(cases_df).count() == 10_000
    assert sum(held_per_task) == 10_000 and max(held_per_task) <= 1000


def test_candidate_filter_is_skipped_when_most_keys_are_duplicated(spark):
    cases_df = materialize_reports(spark, 190, sources=100)
    assert find_duplicate_candidates(cases_df, REPORT_KEY) is cases_df


def test_scan_of_highly_compressed_files_is_partitioned_by_row_count(spark):
    num_files = 4 * spark.sparkContext.defaultParallelism
    cases_df = materialize_reports(spark, 100 * num_files, sources=100, files=num_files)
    original_setting = spark.conf.get(MIN_SCAN_PARTITIONS_SETTING, None)
    with session_settings(
        spark, {"spark.epilake.rows_per_task": "100"}
    ), tune_partitions_for(cases_df):
        partition_sizes = [
            size for _, size in rows_in(cases_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 100 * num_files and max(partition_sizes) <= 200
    assert spark.conf.get(MIN_SCAN_PARTITIONS_SETTING, None) == original_setting


def test_partition_tuning_preserves_session_settings_for_smaller_tasks(spark):
    settings = {
        MIN_SCAN_PARTITIONS_SETTING: "5000",
        INITIAL_SHUFFLE_PARTITIONS_SETTING: "5000",
        ADVISORY_PARTITION_SIZE_SETTING: "1024",
    }
    with session_settings(spark, settings), tune_partitions_for(spark.range(10)):
        assert {name: spark.conf.get(name) for name in settings} == settings


def test_skewed_report_key_is_aggregated_before_every_shuffle(
    spark, tmp_path, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize(df)

    for module in ("epilake.operators.joins", "epilake.quality.case_reports"):
        monkeypatch.setattr(f"{module}.materialize", materialize_spy)
    data_dir = write_feed(
        tmp_path,
        CASES_DEATHS,
        [REPORT] * 1000 + [REPORT | {"source": name} for name in "TUV"],
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        (duplicate,) = repeated_case_reports(spark, data_dir).collect()
    assert (duplicate.row_count, duplicate.distinct_counts, duplicate.excess) == (
        1000,
        1,
        999,
    )
    assert plans and not any(map(shuffles_unreduced_reports, plans))


@pytest.fixture
def odd_dir(tmp_path) -> str:
    counts_by_source = {
        "nulls": [None, None],
        "mixed": [None, -4, 3, 3, 7],
        "large": [2**31 - 1] * 3,
        "": [0, 0],
        "once": [5],
    }
    cases = [
        *(
            REPORT | {"source": source, "daily_count": count}
            for source, counts in counts_by_source.items()
            for count in counts
        ),
        *(REPORT | {"source": source} for source in ("S", "s", "S ")),
        *(REPORT | {column: None} for column in REPORT_KEY * 2),
        *(REPORT | {"source": str(i % 4000)} for i in range(5500)),
        {},
        {},
    ]
    return write_feed(tmp_path / "feeds", CASES_DEATHS, cases)


@pytest.mark.parametrize("settings", [{}, SMALL_BROADCAST, NO_BROADCAST])
def test_edge_case_duplicate_counts_are_exact_regardless_of_filter_saturation(
    spark, odd_dir, settings
):
    with session_settings(spark, settings):
        assert_matches_sql(
            repeated_case_reports(spark, odd_dir),
            load_expected_sql(repeated_case_reports),
            odd_dir,
        )
