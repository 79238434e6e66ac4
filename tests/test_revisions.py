from datetime import date, datetime
from pathlib import Path

import pytest

from epilake import filesystem
from epilake.cli import main
from epilake.revisions.incremental import (
    IncrementalCasesTable,
    cases_incremental_refresh,
)
from epilake.schemas import CASE_UPDATES, CASES_DEATHS
from epilake.sinks.lake import read_table
from epilake.workspace import allocate_scratch_folder
from tests.support import assert_same_rows, make_feed_df, read_data_files

MARCH, APRIL = date(2021, 3, 1), date(2021, 4, 1)
REPORT = {
    "country": "A",
    "country_code": "AAA",
    "continent": "Europe",
    "source": "S",
    "indicator": "deaths",
}


@pytest.fixture
def cases(spark):
    return make_feed_df(
        spark,
        CASES_DEATHS,
        [REPORT | {"date": day, "daily_count": 1} for day in (MARCH, MARCH, APRIL)],
    )


def update(spark, update_id: int, **overrides):
    row = (
        REPORT
        | {
            "update_id": update_id,
            "received_at": datetime(2021, 5, update_id),
            "date": MARCH,
        }
        | overrides
    )
    return make_feed_df(spark, CASE_UPDATES, [row])


def inject_record_write_failure(monkeypatch, path_fragment: str) -> None:
    original_write_record = filesystem.write_record

    def failing_write_record(spark, path, record):
        if path_fragment in path:
            raise InterruptedError
        original_write_record(spark, path, record)

    monkeypatch.setattr(filesystem, "write_record", failing_write_record)


def test_withdrawal_supersedes_older_update_without_rewriting_other_months(
    spark, cases, tmp_path
):
    table = IncrementalCasesTable(str(tmp_path), cases)
    april_files = {file for file in table.read().inputFiles() if "202104" in file}
    table.apply("newer", update(spark, 2, withdrawn=True))
    table.apply("older", update(spark, 1, daily_count=9))
    assert_same_rows(table.read().select("reported_date", "deaths"), [(APRIL, 1)])
    assert april_files and april_files <= set(table.read().inputFiles())


def test_interrupted_batch_completes_on_retry(spark, cases, tmp_path, monkeypatch):
    table = IncrementalCasesTable(str(tmp_path), cases)
    inject_record_write_failure(monkeypatch, "wide/versions")
    with pytest.raises(InterruptedError):
        table.apply("first", update(spark, 1, daily_count=5))
    assert_same_rows(
        table.read().select("reported_date", "deaths"), [(MARCH, 2), (APRIL, 1)]
    )

    monkeypatch.undo()
    reopened_table = IncrementalCasesTable(str(tmp_path), cases)
    reopened_table.apply("first", update(spark, 1, daily_count=5))
    assert_same_rows(
        reopened_table.read().select("reported_date", "deaths"),
        [(MARCH, 5), (APRIL, 1)],
    )


def test_partially_committed_batch_can_be_retried_after_next_batch(
    spark, cases, tmp_path, monkeypatch
):
    first_batch = update(spark, 1, daily_count=5)
    second_batch = update(spark, 2, indicator="confirmed cases", daily_count=8)
    table = IncrementalCasesTable(str(tmp_path), cases)
    inject_record_write_failure(monkeypatch, "reports/versions")
    with pytest.raises(InterruptedError):
        table.apply("first", first_batch)

    monkeypatch.undo()
    table.apply("second", second_batch)
    table.apply("first", first_batch)
    result_df = table.read().select("reported_date", "confirmed_cases", "deaths")
    assert_same_rows(result_df, [(MARCH, 8, 5), (APRIL, None, 1)])


def test_replaying_committed_batches_writes_nothing(spark, small_dir, lake):
    cases_incremental_refresh(spark, small_dir, lake)
    original_files = read_data_files(lake.preprocessed)
    cases_incremental_refresh(spark, small_dir, lake)
    assert read_data_files(lake.preprocessed) == original_files


def test_write_record_does_not_overwrite_existing_record(spark, tmp_path):
    path = str(tmp_path / "record.json")
    filesystem.write_record(spark, path, {"writer": "first"})
    with pytest.raises(FileExistsError):
        filesystem.write_record(spark, path, {"writer": "second"})
    assert filesystem.read_json_record(spark, path) == {"writer": "first"}
