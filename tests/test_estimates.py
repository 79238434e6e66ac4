import math
from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql.functions import col, lit, when

from epilake.reports.estimates import (
    QUANTILES,
    approx_incidence_quantiles,
    approx_reporting_sources,
    estimate_rate_quantiles,
    estimate_source_counts,
)
from epilake.schemas import CASES_DEATHS
from tests.support import read_feed_rows


def many_reports(spark):
    """Generate 90,000 reports across two days, with 40,000 distinct sources and rates from 0 to 89,999."""
    return spark.range(90_000, numPartitions=6).select(
        lit("A").alias("country"),
        lit("Europe").alias("continent"),
        lit("confirmed cases").alias("indicator"),
        (col("id") % 40_000).cast("string").alias("source"),
        when(col("id") < 3000, date(2021, 3, 31))
        .otherwise(date(2021, 4, 1))
        .alias("date"),
        (col("id") * 7919 % 90_000).cast("double").alias("rate_14_day"),
    )


def test_source_counts_are_exact_on_edge_cases(spark, awkward_dir):
    sources = defaultdict(list)
    for row in read_feed_rows(awkward_dir, CASES_DEATHS):
        if None not in (row["country"], row["source"], row["date"]):
            for month in (row["date"].replace(day=1), None):
                sources[row["country"], month].append(row["source"])
    estimates = approx_reporting_sources(spark, awkward_dir).collect()
    assert len(estimates) == len(sources)
    assert {row[:2]: row[2:] for row in estimates} == {
        key: (len(s), len(set(s))) for key, s in sources.items()
    }


def test_high_cardinality_source_counts_are_within_five_percent(spark):
    estimates = {
        row.month_start: row.source_count
        for row in estimate_source_counts(many_reports(spark)).collect()
    }
    for month, exact_count in {
        date(2021, 3, 1): 3000,
        date(2021, 4, 1): 40_000,
        None: 40_000,
    }.items():
        assert abs(estimates[month] - exact_count) <= 0.05 * exact_count


def test_quantiles_are_observed_values_within_rank_tolerance_on_edge_cases(
    spark, awkward_dir
):
    groups = defaultdict(list)
    for row in read_feed_rows(awkward_dir, CASES_DEATHS):
        day, rate = row["date"], row["rate_14_day"]
        if (
            row["indicator"] == "confirmed cases"
            and day
            and rate is not None
            and math.isfinite(rate)
        ):
            groups[row["continent"], day - timedelta(day.weekday())].append(rate)
    estimates = approx_incidence_quantiles(spark, awkward_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        rates = groups[row.continent, row.week_start]
        assert row.row_count == len(rates)
        for name, quantile in QUANTILES.items():
            assert row[name] in rates
            assert (
                sum(value < row[name] for value in rates)
                <= (quantile + 0.01) * len(rates) + 1
            )
            assert (
                sum(value <= row[name] for value in rates)
                >= (quantile - 0.01) * len(rates) - 1
            )


def test_quantile_rank_error_is_within_one_percent_on_large_input(spark):
    (week,) = estimate_rate_quantiles(many_reports(spark)).collect()
    assert all(
        abs(week[name] / 90_000 - quantile) <= 0.01
        for name, quantile in QUANTILES.items()
    )
