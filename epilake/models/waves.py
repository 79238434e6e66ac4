"""Clusters of countries with correlated weekly case curves."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    size,
    struct,
    unix_date,
    xxhash64,
)

from epilake.functions.arithmetic import coalesce_zero
from epilake.functions.weeks import week_start
from epilake.operators.components import find_connected_components
from epilake.operators.joins import join_lookup
from epilake.operators.series import filter_reports
from epilake.schemas import CASES_DEATHS, CONFIRMED_CASES
from epilake.sources.feeds import read_feed
from epilake.workspace import materialize

MIN_OVERLAP_WEEKS = 12
MIN_CORRELATION = Fraction(95, 100)
COUNTRIES_PER_BLOCK = 1000
MIN_BLOCKS = 4

# Floating-point comparisons within this tolerance, relative to the sums involved, are recomputed in exact integers.
_TOLERANCE = 1e-9


def cluster_countries_by_case_curve(
    cases: DataFrame, countries_per_block: int = COUNTRIES_PER_BLOCK
) -> DataFrame:
    """Assign each country to its connected component in the graph of highly correlated countries."""
    curves = materialize(
        filter_reports(cases, [CONFIRMED_CASES], "country", "date", "daily_count")
        .groupBy("country", unix_date(week_start("date")).alias("week"))
        .agg(F.sum("daily_count").alias("cases"))
        .groupBy("country")
        .agg(collect_list(struct("week", "cases")).alias("curve"))
    )
    edges = materialize(
        _correlate_block_pairs(
            curves.filter(size("curve") >= MIN_OVERLAP_WEEKS), countries_per_block
        )
    )
    roots = find_connected_components(edges.select("country", "leader")).toDF(
        "country", "root"
    )
    members = (
        curves.select("country")
        .unionByName(edges.select("country", "links"), allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("country")
        .agg(
            coalesce(F.min("root"), "country").alias("group_name"),
            coalesce_zero(F.sum("links")).alias("link_count"),
        )
    )
    sizes = members.groupBy("group_name").agg(count("*").alias("group_size"))
    return join_lookup(members, sizes, ["group_name"]).select(
        "country", "group_name", "group_size", "link_count"
    )


def country_wave_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries by the shape of their waves, with each group's size and each country's direct link count.

    Returns one row per country. Two countries are linked if their weekly cases correlate at 0.95 or more over at
    least twelve overlapping weeks. Each group is named after its first member in sort order.
    """
    return cluster_countries_by_case_curve(read_feed(spark, data_dir, CASES_DEATHS))


def _correlate_block_pairs(curves: DataFrame, countries_per_block: int) -> DataFrame:
    """Return each linked country's degree (`links`) and component root (`leader`) within each tile.

    Countries are hashed into blocks, and each tile compares two blocks using matrix products. Pairs are never
    materialized as rows: a tile returns at most one row per country, even if all of its countries are correlated.
    """
    num_blocks = max(MIN_BLOCKS, math.ceil(curves.count() / countries_per_block))
    block = col("block")
    other = col("other_block")
    return (
        curves.withColumn("block", pmod(xxhash64("country"), lit(num_blocks)))
        .withColumn("other_block", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {
                "tile": least(block, other) * num_blocks + greatest(block, other),
                "side": signum(block - other),
            }
        )
        .groupBy("tile")
        .applyInArrow(
            _correlate_block_pair, "country string, leader string, links bigint"
        )
    )


def _correlate_block_pair(tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("country").combine_chunks()
    curves = tile["curve"].chunk(0)
    weeks, counts = (field.to_numpy() for field in curves.flatten().flatten())
    indices = (
        curves.value_parent_indices().to_numpy(),
        np.unique(weeks, return_inverse=True)[1],
    )
    cases = np.zeros((len(tile), indices[1].max() + 1), np.int64)
    present = np.zeros_like(cases, bool)
    cases[indices], present[indices] = counts, True

    side = tile["side"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = _correlation_mask(
        cases[left], present[left], cases[right], present[right]
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    columns = {
        "country": tile["country"],
        "leader": tile["country"].take(_find_root_indices(adjacency)),
        "links": adjacency.sum(axis=1),
    }
    return pa.table(columns).filter(adjacency.any(axis=1))


def _correlation_mask(
    x: np.ndarray, has_x: np.ndarray, y: np.ndarray, has_y: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs from `x` and `y` that reach `MIN_CORRELATION` over enough overlapping weeks."""
    a = x.astype(float)
    mask_a = has_x.astype(float)
    b = y.T.astype(float)
    mask_b = has_y.T.astype(float)
    overlap = mask_a @ mask_b
    sum_a = a @ mask_b
    sum_b = mask_a @ b
    squares_a = overlap * (a**2 @ mask_b)
    squares_b = overlap * (mask_a @ b**2)
    covariance = overlap * (a @ b) - sum_a * sum_b
    threshold = (
        float(MIN_CORRELATION**2) * (squares_a - sum_a**2) * (squares_b - sum_b**2)
    )
    margin = covariance * np.abs(covariance) - threshold
    tolerance = _TOLERANCE * squares_a * squares_b
    has_min_overlap = overlap >= MIN_OVERLAP_WEEKS
    is_correlated = has_min_overlap & (margin > tolerance)
    for i, j in np.argwhere(
        has_min_overlap & (np.abs(margin) <= tolerance) & (tolerance > 0)
    ):
        overlap_mask = has_x[i] & has_y[j]
        is_correlated[i, j] = _is_correlated_exact(
            x[i, overlap_mask].astype(object), y[j, overlap_mask].astype(object)
        )
    return is_correlated


def _is_correlated_exact(x: np.ndarray, y: np.ndarray) -> bool:
    x, y = len(x) * x - x.sum(), len(y) * y - y.sum()
    return x @ y > 0 and (x @ y) ** 2 >= MIN_CORRELATION**2 * (x @ x) * (y @ y)


def _find_root_indices(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
