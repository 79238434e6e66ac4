import math
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from epilake.models.examples import TEST_START_DATE, build_weekly_examples
from epilake.models.forecast import (
    case_surge_warning,
    forecast_cases,
    warn_of_surges,
    weekly_case_forecast,
)
from epilake.schemas import CASES_DEATHS
from epilake.sources.feeds import read_feed
from tests.support import assert_same_rows, read_feed_rows


def held_out_weeks(data_dir: str) -> list[tuple]:
    """Return (country, source, week start, previous cases, cases) for each week that should have a forecast."""
    counts_by_week = defaultdict(lambda: defaultdict(int))
    for row in read_feed_rows(data_dir, CASES_DEATHS):
        country, source, day, count = required_values = (
            row["country"],
            row["source"],
            row["date"],
            row["daily_count"],
        )
        if (
            row["indicator"] == "confirmed cases"
            and None not in required_values
            and count >= 0
        ):
            daily_counts = counts_by_week[
                country, source, day - timedelta(day.weekday())
            ]
            daily_counts[day] = max(daily_counts[day], count)
    totals = {
        key: sum(daily_counts.values())
        for key, daily_counts in counts_by_week.items()
        if len(daily_counts) == 7
    }
    return [
        (*series_key, week_start, totals[*series_key, week_start - timedelta(7)], cases)
        for (*series_key, week_start), cases in totals.items()
        if week_start >= TEST_START_DATE
        and all((*series_key, week_start - timedelta(lag)) in totals for lag in (7, 14))
    ]


def test_every_held_out_week_has_valid_forecast_and_risk_on_edge_cases(
    spark, awkward_dir
):
    weeks = held_out_weeks(awkward_dir)
    forecasts = weekly_case_forecast(spark, awkward_dir).collect()
    assert_same_rows([row[:-1] for row in forecasts], weeks)
    assert all(0 <= row.forecast < math.inf for row in forecasts)

    warnings = case_surge_warning(spark, awkward_dir).collect()
    expected_labels = [
        (*key, cases >= 20 and 4 * cases >= 5 * previous)
        for *key, previous, cases in weeks
    ]
    assert_same_rows([row[:-1] for row in warnings], expected_labels)
    assert all(0 <= row.risk <= 1 for row in warnings)


def test_forecast_outperforms_naive_baseline(spark, medium_dir):
    rows = weekly_case_forecast(spark, medium_dir).collect()
    error = sum(abs(row.forecast - row.cases) for row in rows)
    assert error < 0.7 * sum(abs(row.previous_cases - row.cases) for row in rows)


def test_surge_risk_auc_exceeds_threshold(spark, medium_dir):
    rows = case_surge_warning(spark, medium_dir).collect()
    positives, negatives = (
        [row.risk for row in rows if row.surged is label] for label in (True, False)
    )
    assert sum(pos > neg for pos in positives for neg in negatives) > 0.8 * len(
        positives
    ) * len(negatives)


@pytest.mark.parametrize("predict", [forecast_cases, warn_of_surges])
def test_predictions_have_no_target_leakage(spark, awkward_dir, predict):
    week_start = date(2021, 1, 18)
    cases_df = read_feed(spark, awkward_dir, CASES_DEATHS)
    is_future = col("date") >= week_start
    perturbed_df = cases_df.filter(~is_future | (col("source") != "")).withColumn(
        "daily_count", when(is_future, 1000).otherwise(col("daily_count"))
    )
    original, perturbed = (
        {
            row[:2]: row[-1]
            for row in predict(build_weekly_examples(df)).collect()
            if row.week_start == week_start
        }
        for df in (cases_df, perturbed_df)
    )
    assert 0 < len(perturbed) < len(original)
    assert perturbed == pytest.approx(
        {series_key: original[series_key] for series_key in perturbed}
    )


def test_predictions_fall_back_to_baseline_without_training_data(spark, awkward_dir):
    examples_df = build_weekly_examples(
        read_feed(spark, awkward_dir, CASES_DEATHS).filter(
            col("date") >= date(2020, 12, 21)
        )
    )
    assert {
        row.forecast - row.previous_cases
        for row in forecast_cases(examples_df).collect()
    } == {0}
    assert {row.risk for row in warn_of_surges(examples_df).collect()} == {0.5}


def test_constant_series_has_constant_forecast_and_zero_risk(spark, awkward_dir):
    examples_df = build_weekly_examples(
        read_feed(spark, awkward_dir, CASES_DEATHS).withColumn("daily_count", lit(3))
    )
    assert {row.forecast for row in forecast_cases(examples_df).collect()} == {21}
    assert {row.risk for row in warn_of_surges(examples_df).collect()} == {0}
