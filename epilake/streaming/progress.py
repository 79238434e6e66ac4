"""Run a streaming query over all available input, storing its checkpoint alongside its output table."""

import threading
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from epilake.session import session_settings
from epilake.sinks.versioned import VersionedTable
from epilake.workspace import temporary_stages

# State that grows with the input is stored off-heap in RocksDB, and only its changelog is checkpointed.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config at startup, so streams that share a session must start one at a time.
_STARTING = threading.Lock()


def small_state_settings(spark: SparkSession) -> dict[str, str]:
    """Limit shuffle partitions for small state (one row per country and period), since each partition adds files."""
    return {
        "spark.sql.shuffle.partitions": str(
            min(max(spark.sparkContext.defaultParallelism, 8), 200)
        )
    }


def catch_up(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    settings: Mapping[str, str] | None = None,
) -> None:
    """Pass new and updated rows to `write_batch`, blocking until all available input is processed.

    On restart an unfinished micro-batch is replayed with the same batch ID, so `write_batch` must be idempotent.
    Each micro-batch's staging data is deleted when it ends.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(stream_df.sparkSession):
            write_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch_with_cleanup)
        .trigger(availableNow=True)
    )
    with _STARTING, session_settings(stream_df.sparkSession, settings or {}):
        query = writer.start(checkpointLocation=f"{folder}/_progress")
    query.awaitTermination()


def upsert_summary(
    table: VersionedTable, updates_df: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert `updates_df` into `table` on `keys`. The rows hold running totals, so replays are idempotent."""
    combined_df = updates_df.withColumn("_is_new", lit(True)).unionByName(
        table.read().withColumn("_is_new", lit(False))
    )
    latest_values = max_by(struct(*updates_df.drop(*keys).columns), "_is_new").alias(
        "newest"
    )
    table.replace(
        combined_df.groupBy(*keys).agg(latest_values).select(*keys, "newest.*")
    )
