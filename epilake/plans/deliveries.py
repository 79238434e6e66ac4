"""Load and compact the lake table of all case deliveries, which accumulates small files from daily loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from epilake.config import Lake
from epilake.functions.weeks import month_start
from epilake.operators.joins import join_lookup
from epilake.schemas import CASE_DELIVERIES
from epilake.settings import get_setting
from epilake.sinks.compaction import CompactableTable
from epilake.sources.feeds import read_feed

DEFAULT_FILE_BYTES = str(128 << 20)


def deliveries_table(spark: SparkSession, lake: Lake) -> CompactableTable:
    return CompactableTable(
        spark, lake.table_path(CASE_DELIVERIES.name), CASE_DELIVERIES.ddl, "date"
    )


def compact_lake_table(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the case deliveries by received date, compact them by report month, and summarize the result.

    Rows are unchanged. The target file size is `spark.epilake.file_bytes`; file counts and sizes are logged before
    and after compaction. Returns one row per month and country, with control counts and the month's file count.
    """
    table = deliveries_table(spark, lake or Lake.from_session(spark))
    table.load(read_feed(spark, data_dir, CASE_DELIVERIES), "received_at")
    table.compact(int(get_setting(spark, "file_bytes", DEFAULT_FILE_BYTES)))

    deliveries = table.read().withColumn("month_start", month_start("date"))
    summary = deliveries.groupBy("month_start", "country").agg(
        count("*").alias("row_count"),
        count_distinct("delivery_id").alias("delivery_count"),
        count_distinct("source").alias("source_count"),
        count_distinct(col("received_at").cast("date")).alias("load_days"),
        F.sum("daily_count").alias("count_total"),
    )
    file_counts = deliveries.groupBy("month_start").agg(
        count_distinct("file").alias("month_files")
    )
    return join_lookup(summary, file_counts, ["month_start"], nulls_match=True)
