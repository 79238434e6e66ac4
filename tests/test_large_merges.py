"""Tests for merging updates that are too large to broadcast. All reports are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, when

from epilake.operators import joins
from epilake.schemas import CASE_UPDATES, CASES_DEATHS
from epilake.session import session_settings
from tests.support import NO_BROADCAST, SMALL_BROADCAST, assert_same_rows, rows_in

REPORT = {
    "country": "A",
    "indicator": "deaths",
    "date": date(2021, 3, 1),
    "daily_count": 1,
}
UPDATE = REPORT | {"received_at": datetime(2021, 5, 1), "daily_count": 2}


@pytest.mark.parametrize(
    ("settings", "most"), [({}, 1400), (SMALL_BROADCAST, 3500), (NO_BROADCAST, 10_002)]
)
def test_candidate_split_preserves_rows_and_has_no_false_negatives(
    spark, settings, most
):
    df = spark.range(10_002).select(when(col("id") < 10_000, col("id")).alias("key"))
    keys_df = spark.range(0, 10_000, 10).select(col("id").cast("int").alias("key"))
    with session_settings(spark, settings):
        candidates, unmatched = map(
            rows_in, joins.split_by_candidate_keys(df, keys_df.union(keys_df))
        )
    assert_same_rows(candidates + unmatched, rows_in(df))
    assert set(rows_in(keys_df)) <= set(candidates) and len(candidates) <= most


def test_empty_key_set_yields_no_candidates(spark):
    assert [
        df.count()
        for df in joins.split_by_candidate_keys(spark.range(9), spark.range(0))
    ] == [0, 9]
