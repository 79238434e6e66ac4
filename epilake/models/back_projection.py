"""Reporting delay correction using Richardson-Lucy deconvolution."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
)

from epilake.operators.series import aggregate_daily_source_cases
from epilake.schemas import CASES_DEATHS, SOURCE_KEY
from epilake.sources.feeds import read_feed

# Fraction of cases reported 0, 1, ... 6 days after onset.
DELAY_WEIGHTS = np.array([1, 2, 3, 4, 3, 2, 1]) / 16

# Approximate number of reported days deconvolved at once. Limits memory, as each is held in a dozen working arrays.
SLICE_DAYS = 1 << 15

_ONSETS_TYPE = "array<struct<onset_date date, coverage double, onsets double>>"


def back_project(cases: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate `onsets` per source and day; `coverage` is the fraction whose reports fall on observed days.

    Each series is collected into one array, bounded by the date range, so the iterations need no shuffle.
    """
    report = struct("day", greatest("day_count", lit(0)).cast("double").alias("count"))
    series = (
        aggregate_daily_source_cases(cases)
        .groupBy(*SOURCE_KEY)
        .agg(sort_array(collect_list(report)).alias("reports"))
    )
    deconvolve_udf = arrow_udf(
        lambda reports: _deconvolve_in_slices(reports, iterations), _ONSETS_TYPE
    )
    return series.select(*SOURCE_KEY, inline(deconvolve_udf("reports")))


def infection_back_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the onset dates of each source's reported cases, allowing for up to six days of reporting delay.

    Returns one row per source and possible onset date. Estimates with low `coverage`, such as at the ends of a
    series, are based on little data.
    """
    return back_project(read_feed(spark, data_dir, CASES_DEATHS))


def _deconvolve_in_slices(series: pa.ListArray, iterations: int) -> pa.ListArray:
    """Deconvolve whole series in slices of about `SLICE_DAYS` days, as Spark's batch limit ignores series length."""
    lengths = series.value_lengths().to_numpy()
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // SLICE_DAYS, return_index=True
    )
    slices = (series[start:end] for start, end in pairwise([*starts, len(series)]))
    return pa.concat_arrays(
        [_deconvolve(series_slice, iterations) for series_slice in slices]
    )


def _deconvolve(series: pa.ListArray, iterations: int) -> pa.ListArray:
    """Deconvolve a batch of series at once by concatenating them along one axis.

    Reports more than the maximum delay apart share no onset day. Such gaps, and those between two series, are
    compressed to the kernel size, so the axis contains exactly the possible onset days.
    """
    kernel_size = len(DELAY_WEIGHTS)
    days, counts = (field.to_numpy() for field in series.flatten().flatten())
    lengths = series.value_lengths().to_numpy()
    series_starts = np.cumsum(lengths) - lengths
    gaps = np.minimum(np.diff(days, prepend=days[0]), kernel_size)
    gaps[series_starts] = kernel_size
    positions = np.cumsum(gaps) - 1

    def project_to_onset_days(report_values: np.ndarray | float) -> np.ndarray:
        dense_values = np.zeros(positions[-1] + kernel_size)
        dense_values[positions] = report_values
        return np.correlate(dense_values, DELAY_WEIGHTS, "valid")

    coverage = project_to_onset_days(1.0)
    onsets = np.ones_like(coverage)
    for _ in range(iterations):
        expected = np.convolve(onsets, DELAY_WEIGHTS)[positions]
        ratios = np.divide(
            counts, expected, out=np.zeros_like(expected), where=expected > 0
        )
        onsets *= project_to_onset_days(ratios) / coverage

    onset_days = (np.repeat(days - positions, gaps) + np.arange(len(onsets))).astype(
        np.int32
    )
    rows = pa.StructArray.from_arrays(
        [pa.array(onset_days, pa.date32()), coverage, onsets],
        ["onset_date", "coverage", "onsets"],
    )
    return pa.ListArray.from_arrays(
        np.append(positions[series_starts] + 1 - kernel_size, len(onsets)), rows
    )
