"""Partition sizing based on row counts.

Spark sizes partitions by compressed bytes. Reports repeat their long keys and compress very well, so a task that
sorts them uncompressed would need many times the memory that its input size suggests.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from epilake.session import session_settings
from epilake.settings import get_byte_setting, get_setting

DEFAULT_ROWS_PER_TASK = 1_000_000

# The narrowest row worth shuffling is a 64-bit hash, which does not compress.
MIN_ROW_BYTES = 8

MIN_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
INITIAL_SHUFFLE_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def compute_partition_count(df: DataFrame) -> int:
    """Enough tasks to busy every core and to keep their average to `spark.epilake.rows_per_task`. Counts the rows."""
    spark = df.sparkSession
    rows_per_task = int(get_setting(spark, "rows_per_task", str(DEFAULT_ROWS_PER_TASK)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task)
    )


def tune_partitions_for(df: DataFrame) -> AbstractContextManager[None]:
    """A block whose actions scan and shuffle `rows` in tasks of about `spark.epilake.rows_per_task`. Counts the rows.

    Unlike a `repartition`, this lets a grouping combine the rows of a hot key before it shuffles them. Where the
    session already asks for smaller tasks, it gets them.
    """
    spark = df.sparkSession
    num_partitions = compute_partition_count(df)
    partition_bytes = MIN_ROW_BYTES * int(
        get_setting(spark, "rows_per_task", str(DEFAULT_ROWS_PER_TASK))
    )
    overrides = {
        MIN_SCAN_PARTITIONS_SETTING: max(
            num_partitions, int(spark.conf.get(MIN_SCAN_PARTITIONS_SETTING, "1"))
        ),
        INITIAL_SHUFFLE_PARTITIONS_SETTING: max(
            num_partitions,
            int(
                spark.conf.get(
                    INITIAL_SHUFFLE_PARTITIONS_SETTING,
                    spark.conf.get("spark.sql.shuffle.partitions"),
                )
            ),
        ),
        ADVISORY_PARTITION_SIZE_SETTING: min(
            partition_bytes, get_byte_setting(spark, ADVISORY_PARTITION_SIZE_SETTING)
        ),
    }
    return session_settings(
        spark, {name: str(value) for name, value in overrides.items()}
    )
