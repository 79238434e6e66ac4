"""Tests that validate per-source models against reference calculations."""

import math
import tracemalloc
from collections import defaultdict
from datetime import date, timedelta
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from epilake.models.back_projection import back_project, infection_back_projection
from epilake.models.growth import fit_growth, source_growth_rates
from epilake.models.reproduction import estimate_reproduction, serial_interval
from epilake.schemas import CASES_DEATHS
from tests.support import assert_same_rows, make_feed_df, read_feed_rows


@pytest.fixture(scope="module")
def series(awkward_dir) -> dict[tuple, dict[date, int]]:
    counts = defaultdict(lambda: defaultdict(int))
    for row in read_feed_rows(awkward_dir, CASES_DEATHS):
        required_values = (
            row["country"],
            row["source"],
            row["date"],
            row["daily_count"],
        )
        if row["indicator"] == "confirmed cases" and None not in required_values:
            counts[row["country"], row["source"]][row["date"]] += row["daily_count"]
    return counts


def reference_back_projection(counts: dict[date, int]) -> list[tuple]:
    weights = {
        timedelta(delay): weight / 16
        for delay, weight in enumerate([1, 2, 3, 4, 3, 2, 1])
    }
    onsets = {day - delay: 1.0 for day in counts for delay in weights}
    coverage = {
        day: sum(w for delay, w in weights.items() if day + delay in counts)
        for day in onsets
    }
    for _ in range(10):
        expected = {
            day: sum(w * onsets[day - delay] for delay, w in weights.items())
            for day in counts
        }
        ratios = {
            day: max(counts[day], 0) / expected[day] for day in counts if expected[day]
        }
        for day in onsets:
            onsets[day] *= (
                sum(w * ratios.get(day + delay, 0) for delay, w in weights.items())
                / coverage[day]
            )
    return [(day, coverage[day], onsets[day]) for day in onsets]


def test_back_projection_matches_reference_implementation(spark, awkward_dir, series):
    expected = [
        (*series_key, *row)
        for series_key, counts in series.items()
        for row in reference_back_projection(counts)
    ]
    assert_same_rows(infection_back_projection(spark, awkward_dir), expected)


def test_back_projection_has_low_memory_overhead_for_many_long_series(
    spark, monkeypatch
):
    monkeypatch.setattr(F, "arrow_udf", Mock(wraps=arrow_udf))
    back_project(make_feed_df(spark, CASES_DEATHS, []))
    kernel = arrow_udf.call_args.args[0]
    series_type = pa.list_(pa.struct([("day", pa.int32()), ("count", pa.float64())]))
    small_batch = pa.array(
        [[(day, day % 11.0) for day in range(0, 900, step)] for step in (1, 2, 9, 900)],
        series_type,
    )
    large_batch = pa.concat_arrays([small_batch] * 400)
    tracemalloc.start()
    try:
        onsets = kernel(large_batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert onsets.equals(pa.concat_arrays([kernel(small_batch)] * 400))
    assert peak_bytes < 1.5 * onsets.nbytes


def assert_is_maximum_likelihood(fit, counts: dict[int, int]) -> None:
    means = {offset: fit.start_level * fit.daily_factor**offset for offset in counts}
    assert fit.day_count == len(counts)
    assert math.isclose(sum(means.values()), sum(counts.values()), rel_tol=1e-9)
    assert math.isclose(
        sum(t * means[t] for t in counts),
        sum(t * counts[t] for t in counts),
        rel_tol=1e-9,
    )


def test_growth_fits_solve_likelihood_equations(spark, awkward_dir, series):
    counts_by_month = defaultdict(dict)
    for series_key, counts in series.items():
        for day, count in counts.items():
            if count >= 0:
                counts_by_month[*series_key, day.replace(day=1)][day.day - 1] = count
    fits = source_growth_rates(spark, awkward_dir).collect()
    assert_same_rows(
        [fit[:3] for fit in fits],
        [
            key
            for key in counts_by_month
            if sum(map(bool, counts_by_month[key].values())) >= 7
        ],
    )
    for fit in fits:
        assert_is_maximum_likelihood(fit, counts_by_month[fit[:3]])


def test_growth_fits_converge_on_extreme_months(spark):
    counts_by_source = {
        "doubling": {offset: 2**offset for offset in range(31)},
        "flat": dict.fromkeys(range(0, 31, 5), 4),
        "late burst": dict.fromkeys(range(24, 30), 1) | {30: 2**31 - 1},
        "early burst": dict.fromkeys(range(25, 31), 1) | {0: 2**31 - 1},
    }
    report = {"country": "A", "indicator": "confirmed cases"}
    rows = [
        report
        | {"source": source, "date": date(2021, 1, 1 + offset), "daily_count": count}
        for source, counts in counts_by_source.items()
        for offset, count in counts.items()
    ]
    fits = {
        fit.source: fit
        for fit in fit_growth(make_feed_df(spark, CASES_DEATHS, rows)).collect()
    }
    assert fits["doubling"][-2:] == pytest.approx((1, 2))
    for source, counts in counts_by_source.items():
        assert_is_maximum_likelihood(fits[source], counts)


@pytest.mark.parametrize("planted", [0.7, 1.0, 1.6])
def test_recovers_known_reproduction_number_when_new_source_starts_reporting(
    spark, planted
):
    interval = serial_interval()
    counts = [5000.0] * 14
    for _ in range(30):
        counts.append(
            planted
            * sum(
                weight * count
                for weight, count in zip(interval, reversed(counts), strict=False)
            )
        )
    report = {"country": "A", "source": "old", "indicator": "confirmed cases"}
    start_date = date(2021, 1, 1)
    rows = [
        report | {"date": start_date + timedelta(day), "daily_count": round(count)}
        for day, count in enumerate(counts)
    ]
    new_source_rows = [
        row | {"source": "new", "daily_count": 10**6} for row in rows[-10:]
    ]

    estimates = estimate_reproduction(
        make_feed_df(spark, CASES_DEATHS, [*rows, *new_source_rows, {}]), interval
    ).collect()
    assert len(estimates) == len(counts) - 20
    for row in estimates:
        assert row.reproduction_number == pytest.approx(planted, rel=1e-3)
        assert row.source_count == 1 and row.low < planted < row.high
