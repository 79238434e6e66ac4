"""Process the stream of case updates, which arrive out of order and may contain duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff

from epilake.config import Lake
from epilake.operators.skew import deduplicate_within_batches
from epilake.operators.stacking import empty_dataframe
from epilake.revisions.upsert import CaseReports
from epilake.schemas import CASE_UPDATES, CASES_DEATHS, SERIES_KEY
from epilake.sinks.versioned import VersionedTable
from epilake.sources.feeds import stream_feed
from epilake.streaming.progress import LARGE_STATE_SETTINGS, catch_up, upsert_summary

LATEST_TABLE = "live_latest_updates"

DELAYS_TABLE = "live_update_delays"
DELAYS_SCHEMA = (
    "received_date date, country string, update_count bigint, withdrawals bigint, late_updates bigint, "
    "mean_delay double, max_delay int"
)
LATE_AFTER_DAYS = 7


def compute_delay_statistics(updates_df: DataFrame) -> DataFrame:
    """Aggregate distinct update counts and delays since the report date, per received date and country."""
    received_date = col("received_at").cast("date")
    delays_df = updates_df.select(
        "update_id",
        received_date.alias("received_date"),
        "country",
        "withdrawn",
        datediff(received_date, "date").alias("delay"),
    )
    return (
        deduplicate_within_batches(delays_df)
        .dropDuplicates(["update_id"])
        .groupBy("received_date", "country")
        .agg(
            count("*").alias("update_count"),
            count_if("withdrawn").alias("withdrawals"),
            count_if(col("delay") > LATE_AFTER_DAYS).alias("late_updates"),
            avg("delay").alias("mean_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def stream_latest_updates(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert new updates, keeping the latest version of each corrected report, and return the active reports.

    The table is the only state. Withdrawals are kept as tombstones, so a stale update cannot restore a report.
    """
    folder = (lake or Lake.from_session(spark)).table_path(LATEST_TABLE)
    reports = CaseReports(folder, initial=empty_dataframe(spark, CASES_DEATHS.ddl))
    catch_up(
        stream_feed(spark, data_dir, CASE_UPDATES),
        folder,
        lambda batch_df, _: reports.merge(batch_df),
    )
    return reports.read("received_at").select(
        *SERIES_KEY,
        col("date").alias("reported_date"),
        "update_id",
        "received_at",
        col("daily_count").cast("bigint"),
    )


def stream_update_delays(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Incrementally update and return the table of update counts and delay statistics.

    One row per received date and country. Redelivered updates are deduplicated regardless of when they arrive. An
    update is late if it was received more than a week after the date it corrects.
    """
    folder = (lake or Lake.from_session(spark)).table_path(DELAYS_TABLE)
    table = VersionedTable(spark, folder, DELAYS_SCHEMA)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert_summary(table, batch_df, ["received_date", "country"])

    catch_up(
        compute_delay_statistics(stream_feed(spark, data_dir, CASE_UPDATES)),
        folder,
        upsert_batch,
        LARGE_STATE_SETTINGS,
    )
    return table.read()
