"""Tests for streaming jobs with incremental input and mid-batch failures."""

import os
import sys

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from epilake import schemas
from epilake.jobs import load_expected_sql, discover_jobs
from epilake.session import session_settings
from epilake.streaming import hospital
from epilake.streaming.progress import catch_up
from epilake.streaming.summaries import stream_cases_deaths
from tests.support import (
    assert_matches_sql,
    read_feed_rows,
    make_feed_table,
    write_feed,
)

STREAMED_FEEDS = {
    "stream_cases_deaths": schemas.CASES_DEATHS,
    "stream_hospital_split": schemas.HOSPITAL_ADMISSIONS,
    "stream_latest_updates": schemas.CASE_UPDATES,
    "stream_update_delays": schemas.CASE_UPDATES,
    "stream_testing_positivity": schemas.TESTING,
}


@pytest.fixture
def inbox(spark, awkward_dir, tmp_path):
    for feed in (schemas.COUNTRY_LOOKUP, schemas.DIM_DATE):
        write_feed(tmp_path / "inbox", feed, read_feed_rows(awkward_dir, feed))
    with session_settings(spark, {"spark.epilake.files_per_batch": "1"}):
        yield tmp_path / "inbox"


def deliver(
    input_dir, feed, rows, file_stem: str, modified_at: float | None = None
) -> None:
    path = input_dir / f"{feed.name}.parquet" / f"{file_stem}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(make_feed_table(feed, rows), path)
    if modified_at:
        os.utime(path, (modified_at, modified_at))


def stopping_after_the_write(stream, folder, write_batch, *settings):
    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise InterruptedError("stopped before progress was stored")

    catch_up(stream, folder, write_then_fail, *settings)


@pytest.mark.parametrize("name", STREAMED_FEEDS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, inbox, lake, monkeypatch, name
):
    job = discover_jobs("streaming")[name]
    feed = STREAMED_FEEDS[name]
    rows = read_feed_rows(awkward_dir, feed)
    deliver(inbox, feed, rows[0::3], "first")
    assert_matches_sql(job(spark, str(inbox), lake), load_expected_sql(job), str(inbox))

    deliver(inbox, feed, rows[1::3], "second")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before progress"
    ):
        patch.setattr(sys.modules[job.__module__], "catch_up", stopping_after_the_write)
        job(spark, str(inbox), lake)

    deliver(inbox, feed, rows[2::3], "years-old", modified_at=1_500_000_000)
    assert_matches_sql(
        job(spark, str(inbox), lake), load_expected_sql(job), awkward_dir
    )


def test_hospital_stream_recovers_from_failure_between_table_writes(
    spark, awkward_dir, lake, monkeypatch
):
    original_append_batch = hospital.append_batch

    def fail_on_weekly_append(routed_df, folder, target, batch_id):
        if target == "weekly":
            raise InterruptedError("stopped between the writes")
        original_append_batch(routed_df, folder, target, batch_id)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="between the writes"
    ):
        patch.setattr(hospital, "append_batch", fail_on_weekly_append)
        hospital.stream_hospital_split(spark, awkward_dir, lake)
    result_df = hospital.stream_hospital_split(spark, awkward_dir, lake)
    assert_matches_sql(
        result_df, load_expected_sql(hospital.stream_hospital_split), awkward_dir
    )
