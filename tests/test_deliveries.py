"""Tests for the case deliveries table and the nowcast derived from it."""

from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from epilake.models.nowcast import case_nowcast
from epilake.plans.deliveries import compact_lake_table, deliveries_table
from epilake.schemas import CASE_DELIVERIES
from tests.support import (
    assert_same_rows,
    make_feed_df,
    read_feed_rows,
    run_sql,
    read_data_files,
    write_feed,
)


def test_compaction_preserves_rows_and_skips_compacted_months(spark, awkward_dir, lake):
    sql = """
        SELECT date_trunc('month', date)::DATE, country, count(*), count(DISTINCT delivery_id), count(DISTINCT source),
               count(DISTINCT received_at::DATE), sum(daily_count), 1
        FROM case_deliveries GROUP BY 1, 2
    """
    assert_same_rows(
        compact_lake_table(spark, awkward_dir, lake), run_sql(sql, awkward_dir)[1]
    )
    for file in Path(lake.preprocessed).rglob("_day=*/*.parquet"):
        assert (
            len(
                {
                    timestamp.date()
                    for timestamp in pq.ParquetFile(file)
                    .read()["received_at"]
                    .to_pylist()
                }
            )
            == 1
        )
    files = read_data_files(lake.preprocessed)
    compact_lake_table(spark, awkward_dir, lake)
    assert read_data_files(lake.preprocessed) == files

    table = deliveries_table(spark, lake)
    other_month_files = set(table.read().inputFiles()) - set(
        table.read(202010).inputFiles()
    )
    late_delivery = {
        "delivery_id": -1,
        "received_at": datetime(2022, 1, 1),
        "date": date(2020, 10, 5),
    }
    table.load(make_feed_df(spark, CASE_DELIVERIES, [late_delivery]), "received_at")
    before, after = table.compact(1 << 20)
    assert (before.files, after.files) == (
        len(other_month_files) + 2,
        len(other_month_files) + 1,
    )
    assert other_month_files < set(table.read().inputFiles())
    rows = [
        *read_feed_rows(awkward_dir, CASE_DELIVERIES),
        dict.fromkeys(CASE_DELIVERIES.columns) | late_delivery,
    ]
    assert_same_rows(table.read().drop("file"), [tuple(row.values()) for row in rows])


def test_compacted_files_are_near_target_size(spark, lake):
    start_time = datetime(2021, 3, 1)
    rows = [
        {"delivery_id": 7**i % 2**62, "received_at": start_time + timedelta(i % 40)}
        for i in range(6000)
    ]
    table = deliveries_table(spark, lake)
    table.load(make_feed_df(spark, CASE_DELIVERIES, rows), "received_at")
    before, after = table.compact(20_000)
    assert before.files == 40 and 10_000 <= after.bytes / after.files <= 22_000
    assert table.read().count() == 6000


def counts_as_of(deliveries: list[dict], as_of: date) -> Counter:
    sorted_deliveries = sorted(
        deliveries, key=lambda row: (row["received_at"], row["delivery_id"])
    )
    received = (row for row in sorted_deliveries if row["received_at"].date() <= as_of)
    latest = {
        (row["country"], row["source"], row["date"]): row["daily_count"]
        for row in received
    }
    counts = Counter()
    for (country, _, day), count in latest.items():
        counts[country, day] += count
    return counts


def test_known_and_final_counts_match_reference_replay(spark, awkward_dir):
    rows = read_feed_rows(awkward_dir, CASE_DELIVERIES)
    valid_rows = [
        row
        for row in rows
        if row["indicator"] == "confirmed cases" and None not in row.values()
    ]
    last_date = max(row["received_at"] for row in valid_rows).date()
    final_counts = counts_as_of(valid_rows, date.max)
    week_offsets = {
        (last_date - row["date"] - timedelta(lag)).days // 7
        for row in valid_rows
        for lag in (0, 7)
    }
    expected = []
    for as_of in (
        last_date - timedelta(weeks=offset) for offset in week_offsets if offset >= 0
    ):
        known_counts, days = counts_as_of(valid_rows, as_of), [
            as_of - timedelta(lag) for lag in range(14)
        ]
        for country in {country for country, day in known_counts if day in days}:
            expected += [
                (
                    as_of,
                    country,
                    day,
                    known_counts[country, day],
                    final_counts[country, day],
                )
                for day in days
            ]
    assert expected
    assert_same_rows(
        case_nowcast(spark, awkward_dir).filter("nowcast >= 0").drop("nowcast"),
        expected,
    )


def test_nowcast_outperforms_known_counts_without_lookahead_bias(
    spark, medium_dir, tmp_path
):
    deliveries = read_feed_rows(medium_dir, CASE_DELIVERIES)
    rows = case_nowcast(spark, medium_dir).collect()
    first_date, last_date = (
        agg(row["received_at"] for row in deliveries).date() for agg in (min, max)
    )
    eval_rows = [
        row
        for row in rows
        if first_date + timedelta(60) <= row.as_of <= last_date - timedelta(60)
    ]
    errors = [
        sum(abs(row[name] - row.final_count) for row in eval_rows)
        for name in ("nowcast", "known_count")
    ]
    assert len(eval_rows) >= 1000 and errors[0] <= 0.7 * errors[1]

    as_of = eval_rows[0].as_of
    write_feed(
        tmp_path,
        CASE_DELIVERIES,
        [row for row in deliveries if row["received_at"].date() <= as_of],
    )
    backtest_df = case_nowcast(spark, str(tmp_path)).drop("final_count")
    assert_same_rows(
        backtest_df, [(*row[:4], row.nowcast) for row in rows if row.as_of <= as_of]
    )
