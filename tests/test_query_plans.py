"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from epilake.jobs import discover_all_jobs, load_expected_sql, discover_jobs
from epilake.schemas import (
    CASES_DEATHS,
    COUNTRY_LOOKUP,
    DIM_DATE,
    HOSPITAL_ADMISSIONS,
    TESTING,
)
from epilake.session import session_settings
from epilake.sources import feeds
from epilake.sources.feeds import read_feeds
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    read_feed_rows,
    physical_plan,
)

JOBS = discover_all_jobs()


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def with_row_counter(accumulator, df):
    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def count_shuffles_by(plan: str, column: str) -> int:
    return len(re.findall(rf"Exchange hashpartitioning\([^)]*\b{column}#", plan))


def shuffles_unreduced_reports(plan: str) -> bool:
    """Return whether rows scanned from a feed that grows over time reach an exchange before any aggregate."""
    ancestors = {}
    for indent, operator in re.findall(
        r"^([ :+-]*)(?:\*\(\d+\) )?(\w.*)", plan, re.MULTILINE
    ):
        ancestors = {
            depth: name for depth, name in ancestors.items() if depth < len(indent)
        }
        if re.match(r"\w*(Aggregate|Exchange)", operator):
            ancestors[len(indent)] = operator
        elif re.match(
            r"FileScan.*/(cases_deaths|hospital_admissions|testing\w*|population_by_age)\.",
            operator,
        ):
            if ancestors and re.match(r"\w*Exchange", ancestors[max(ancestors)]):
                return True
    return False


def test_detects_shuffle_before_aggregation(spark, small_dir):
    (testing_df,) = read_feeds(spark, small_dir, TESTING)
    assert shuffles_unreduced_reports(
        physical_plan(testing_df.repartition("country").groupBy("country").count())
    )
    assert not shuffles_unreduced_reports(
        physical_plan(testing_df.groupBy("country").count())
    )


def test_cases_plan_pushes_down_filter_and_shuffles_once(spark, small_dir):
    plan = physical_plan(JOBS["european_cases_deaths"](spark, small_dir))
    assert "EqualTo(continent,Europe)" in plan
    assert "rate_14_day" not in plan
    assert count_shuffles_by(plan, "source") == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_outlier_filter_sorts_each_window_once_per_median(spark, small_dir):
    assert (
        physical_plan(JOBS["case_count_outliers"](spark, small_dir)).count("sort_array")
        == 2
    )


def test_revision_history_without_skewed_keys_shuffles_once(spark, small_dir):
    assert (
        physical_plan(JOBS["case_revision_history"](spark, small_dir)).count("Exchange")
        == 1
    )


@pytest.mark.parametrize(
    "name", ["cases_under_measures", "hospital_latest_and_peak", "source_growth_rates"]
)
def test_non_windowed_series_are_shuffled_once(spark, small_dir, name):
    assert count_shuffles_by(physical_plan(JOBS[name](spark, small_dir)), "source") == 1


def test_version_diff_aggregates_only_updated_reports(spark, small_dir):
    plan = physical_plan(JOBS["cases_version_diff"](spark, small_dir))
    assert re.search(
        r"partial_sum\(daily_count.*BroadcastHashJoin[^\n]*LeftSemi.*cases_deaths",
        plan,
        re.DOTALL,
    )


@pytest.mark.parametrize(("name", "feed"), [("cases_stage_counts", CASES_DEATHS)])
def test_feed_is_scanned_once(spark, small_dir, monkeypatch, name, feed):
    rows_scanned = spark.sparkContext.accumulator(0)
    read_feed_at = feeds.read_feed_at

    def read_with_counter(spark, path, requested_feed):
        df = read_feed_at(spark, path, requested_feed)
        return with_row_counter(rows_scanned, df) if requested_feed == feed else df

    monkeypatch.setattr(feeds, "read_feed_at", read_with_counter)
    JOBS[name](spark, small_dir).collect()
    assert rows_scanned.value == len(read_feed_rows(small_dir, feed))


def test_hospital_micro_batch_is_read_once_for_both_tables(
    spark, small_dir, monkeypatch
):
    rows_scanned = spark.sparkContext.accumulator(0)
    stream_df = with_row_counter(
        rows_scanned, feeds.stream_feed(spark, small_dir, HOSPITAL_ADMISSIONS)
    )
    monkeypatch.setattr("epilake.streaming.hospital.stream_feed", lambda *_: stream_df)
    JOBS["stream_hospital_split"](spark, small_dir)
    assert rows_scanned.value == len(read_feed_rows(small_dir, HOSPITAL_ADMISSIONS))


def test_spot_check_pushes_down_date_filter(spark, small_dir):
    assert "EqualTo(date,2020-09-30)" in physical_plan(
        JOBS["hospital_spot_check"](spark, small_dir)
    )


@pytest.mark.parametrize("name", [*discover_jobs("quality"), *discover_jobs("reports")])
def test_audits_and_reports_pre_aggregate_and_avoid_cross_joins_and_python_udfs(
    spark, small_dir, name
):
    plan = physical_plan(JOBS[name](spark, small_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InArrow|InPandas", plan
    )
    assert not shuffles_unreduced_reports(plan)


@pytest.mark.parametrize(
    "name",
    [
        "quarantine_bad_lines",
        "hospital_spot_check",
        "regional_positivity_by_age",
        "cases_under_measures",
        "cases_incremental_refresh",
        "case_revision_history",
        "cases_version_diff",
    ],
)
def test_results_match_expected_sql_with_broadcast_disabled(spark, awkward_dir, name):
    with session_settings(spark, NO_BROADCAST):
        assert_matches_sql(
            JOBS[name](spark, awkward_dir), load_expected_sql(JOBS[name]), awkward_dir
        )
