"""Tests for refresh outputs: tables, extracts and catalog entries."""

import csv
import logging
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from epilake import schemas
from epilake.cli import main
from epilake.operators.dimensions import WeekMatch, with_week_bounds
from epilake.plans.cases import cases_deaths_refresh
from epilake.plans.tables import LakeTableSpec
from epilake.session import session_settings
from epilake.sinks.catalog import create_database
from epilake.sinks.lake import (
    write_staged_snapshot,
    get_snapshot_path,
    read_extract,
    read_table,
    write_extract,
    write_table,
)
from epilake.sources.feeds import read_feed
from tests.support import (
    SMALL_PARTITIONS,
    assert_same_rows,
    make_feed_df,
    rows_in,
    read_data_files,
    write_feed,
)


def test_failed_write_leaves_table_unchanged(spark, lake, capsys):
    write_table(spark.range(3), lake, "numbers")
    with pytest.raises(Exception, match="bad delivery"):
        write_table(
            spark.range(5).filter(assert_true(col("id") < 4, "bad delivery").isNull()),
            lake,
            "numbers",
        )
    assert read_table(spark, lake, "numbers").count() == 3
    assert main(["superseded", lake.table_path("numbers")]) == 0
    (staged_path,) = capsys.readouterr().out.split()
    assert Path(staged_path).parent == Path(lake.preprocessed, "numbers/data")
    assert staged_path != get_snapshot_path(spark, lake, "numbers")


@pytest.mark.parametrize(
    "last_step", ["epilake.filesystem.rename", "epilake.plans.tables.register_table"]
)
def test_readers_see_consistent_snapshot_across_failures_overwrites_and_restores(
    spark, lake, monkeypatch, last_step
):
    table = LakeTableSpec("numbers", ("id",))
    table_name = f"{lake.preprocessed_database}.numbers"
    table.deliver(spark.range(3), lake)
    original_df = spark.table(table_name)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(last_step, Mock(side_effect=InterruptedError))
        table.deliver(spark.range(4), lake)
    assert spark.table(table_name).count() == 3
    previous_count = read_table(spark, lake, "numbers").count()
    assert previous_count in (3, 4)

    table.deliver(spark.range(5), lake)
    assert (original_df.count(), spark.table(table_name).count()) == (3, 5)
    table.restore(spark, lake)
    assert (
        spark.table(table_name).count()
        == read_extract(spark, lake, "numbers", "id bigint").count()
        == previous_count
    )


def test_retention_deletes_only_unused_snapshots_from_current_run(spark, lake):
    previous_run_path = Path(lake.table_path("numbers"), "data/earlier")
    previous_run_path.mkdir(parents=True)
    with session_settings(spark, {"spark.epilake.retention_hours": "0"}):
        write_staged_snapshot(spark.range(9), lake, "numbers")
        counts = [
            write_table(spark.range(size), lake, "numbers").count() for size in (3, 2)
        ]
    assert counts == [3, 2]
    assert set(previous_run_path.parent.iterdir()) == {
        previous_run_path,
        Path(get_snapshot_path(spark, lake, "numbers")),
    }


def test_overwriting_table_from_itself_keeps_previous_snapshots_readable(
    spark, lake, capsys
):
    table_df = write_table(spark.range(3), lake, "numbers")
    for _ in range(2):
        table_df = write_table(table_df.union(table_df), lake, "numbers")
    assert [
        read_table(spark, lake, "numbers", snapshot_offset).count()
        for snapshot_offset in range(3)
    ] == [12, 6, 3]
    with pytest.raises(FileNotFoundError, match="only 2 earlier"):
        read_table(spark, lake, "numbers", editions_back=3)
    assert main(["superseded", lake.table_path("numbers")]) == 0
    assert [
        spark.read.parquet(path).count() for path in capsys.readouterr().out.split()
    ] == [3, 6]


def test_overwrite_in_place_keeps_no_previous_snapshot(spark, lake):
    with session_settings(spark, {"spark.epilake.overwrite_in_place": "true"}):
        counts = [
            write_table(spark.range(size), lake, "numbers").count() for size in (3, 2)
        ]
    assert counts == [3, 2]
    assert [path.name for path in Path(lake.preprocessed).iterdir()] == ["numbers"]


def test_cases_refresh_writes_expected_rows(spark, tmp_path, lake, caplog):
    day, as_of = date(2020, 3, 1), date(2020, 3, 2)
    report = {
        "country": "A",
        "country_code": "AAA",
        "continent": "Europe",
        "population": 3 * 10**9,
        "date": day,
    }
    cases = [
        report | {"indicator": "confirmed cases", "daily_count": 3},
        report | {"indicator": "confirmed cases", "daily_count": -1},
        report | {"indicator": "deaths"},
        report | {"country": "Unlisted", "indicator": "recovered", "daily_count": 9},
        report | {"country_code": "", "indicator": "deaths", "daily_count": 5},
        report | {"continent": "Asia", "indicator": "deaths", "daily_count": 5},
    ]
    write_feed(tmp_path, schemas.CASES_DEATHS, cases)
    write_feed(
        tmp_path,
        schemas.COUNTRY_LOOKUP,
        [{"country": "A", "country_code_2_digit": c} for c in ("AA", "AB")],
    )
    with caplog.at_level(logging.INFO, "epilake"):
        result_df = cases_deaths_refresh(
            spark, str(tmp_path), replace(lake, table_format="orc"), as_of
        )
    assert_same_rows(
        result_df,
        [
            ("A", "AB", "AAA", 3 * 10**9, None, day, 2, None, as_of),
            ("Unlisted", None, "AAA", 3 * 10**9, None, day, None, None, as_of),
        ],
    )
    assert "4 rows after filtering, 2 written" in caplog.text


@pytest.mark.parametrize(
    ("match", "bounds"),
    [
        (
            WeekMatch.CALENDAR_YEAR,
            ["2020-12-28 2020-12-31", "2021-03-01 2021-03-07", "2021-01-01 2021-01-03"],
        ),
        (
            WeekMatch.ISO_YEAR,
            ["2020-12-28 2021-01-03", "2021-03-01 2021-03-07", "None None"],
        ),
        (
            WeekMatch.LITERAL,
            ["2020-12-28 2020-12-31", "None None", "2021-01-01 2021-01-03"],
        ),
    ],
)
def test_week_match_modes_differ_at_year_boundary_and_on_zero_padded_labels(
    spark, awkward_dir, match, bounds
):
    labels = ["2020-W53", "2021-W09", "2021-W53"]
    weeks_df = make_feed_df(
        spark, schemas.TESTING, [{"year_week": label} for label in labels]
    ).select("year_week")
    bounds_df = with_week_bounds(
        weeks_df,
        read_feed(spark, awkward_dir, schemas.DIM_DATE),
        weeks_df.year_week,
        match,
    )
    assert [f"{start} {end}" for _, start, end in sorted(rows_in(bounds_df))] == bounds


def test_lake_table_files_are_sorted_by_date(spark, small_dir, lake):
    cases_deaths_refresh(spark, small_dir, lake)
    files = Path(get_snapshot_path(spark, lake, "cases_deaths")).glob("*.parquet")
    dates_per_file = [
        pq.read_table(file)["reported_date"].drop_null().to_pylist() for file in files
    ]
    assert dates_per_file and all(dates == sorted(dates) for dates in dates_per_file)


@pytest.mark.parametrize("input_partitions", [1, 16])
def test_extract_splits_skewed_sort_key_across_files(spark, lake, input_partitions):
    skewed_df = spark.range(4000, numPartitions=input_partitions).selectExpr(
        "id >= 0 AS key"
    )
    with session_settings(spark, SMALL_PARTITIONS):
        write_extract(write_table(skewed_df, lake, "copies"), lake, "copies", ["key"])
    row_counts = [
        content.count(b"\n")
        for content in read_data_files(lake.extract_path("copies")).values()
    ]
    assert sum(row_counts) == 4000 and max(row_counts) <= 1000


def test_refresh_does_not_drop_managed_table_with_same_name(spark, small_dir, lake):
    create_database(spark, lake.preprocessed_database, lake.preprocessed)
    table_name = f"{lake.preprocessed_database}.cases_deaths"
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="not an external table"):
        cases_deaths_refresh(spark, small_dir, lake)
    assert spark.table(table_name).count() == 3
