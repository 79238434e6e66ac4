"""Skew detection and map-side deduplication, both without shuffling the input rows.

Keys are hashed into a fixed number of buckets and the rows are counted per bucket. Regardless of key cardinality,
each task emits at most `NUM_BUCKETS` counts, and a skewed key shows up as an oversized bucket.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from epilake.settings import get_setting

NUM_BUCKETS = 4096
DEFAULT_HOT_KEY_ROWS = 10_000


def key_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(NUM_BUCKETS)).cast("int")


def find_skewed_buckets(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each skewed bucket to the number of splits needed to bring it within the skew threshold.

    A bucket is skewed if its row count exceeds both twice the average and `spark.epilake.hot_key_rows`.
    """
    counts = dict(df.groupBy(key_bucket(keys)).count().collect())
    min_threshold = int(
        get_setting(df.sparkSession, "hot_key_rows", str(DEFAULT_HOT_KEY_ROWS))
    )
    threshold = max(min_threshold, 2 * sum(counts.values()) / NUM_BUCKETS)
    return {
        bucket: math.ceil(count / threshold)
        for bucket, count in counts.items()
        if count > threshold
    }


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows within each Arrow batch.

    Streaming `dropDuplicates` has no map-side step, so without this every duplicate would be shuffled to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
