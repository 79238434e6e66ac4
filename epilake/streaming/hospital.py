"""Route incoming hospital reports to a daily and a weekly table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epilake import filesystem
from epilake.config import Lake
from epilake.plans.hospital import route_reports, with_country_details
from epilake.schemas import COUNTRY_LOOKUP, HOSPITAL_ADMISSIONS
from epilake.sources.feeds import read_feed, stream_feed
from epilake.streaming.progress import catch_up

ROUTED_FOLDER = "live_hospital_reports"
TARGETS = ["daily", "weekly"]
ROUTED_SCHEMA = (
    "target string, country string, country_code_2_digit string, country_code_3_digit string, population bigint, "
    "indicator string, reported_date date, reported_year_week string, value double, source string"
)


def append_batch(routed: DataFrame, folder: str, target: str, batch: int) -> None:
    """Append a micro-batch to one target table. Each batch overwrites its own partition, so replays are idempotent."""
    routed.filter(col("target") == target).write.parquet(
        f"{folder}/{target}/batch={batch}", mode="overwrite"
    )


def stream_hospital_split(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Append new hospital reports, enriched with country codes, to the daily or weekly table; return their union.

    Reports stay in long format, one row each, and other indicators are dropped. Each report is written exactly once,
    even if the stream stops between the two table writes.
    """
    folder = (lake or Lake.from_session(spark)).table_path(ROUTED_FOLDER)
    lookup_df = read_feed(spark, data_dir, COUNTRY_LOOKUP)

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        routed = with_country_details(
            route_reports(batch_df).dropna(subset="target"), lookup_df
        ).persist()
        try:
            for target in TARGETS:
                append_batch(routed, folder, target, batch)
        finally:
            routed.unpersist()

    catch_up(stream_feed(spark, data_dir, HOSPITAL_ADMISSIONS), folder, write_batch)
    table_paths = [
        path
        for target in TARGETS
        if filesystem.exists(spark, path := f"{folder}/{target}")
    ]
    return spark.read.schema(ROUTED_SCHEMA).parquet(
        *table_paths, recursiveFileLookup=True
    )
