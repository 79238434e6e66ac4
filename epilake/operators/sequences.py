"""Row numbers and lag/lead values within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from epilake.operators.skew import find_skewed_buckets, key_bucket
from epilake.workspace import materialize


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add each row's `position` in its group, and the given `columns` of the adjacent rows.

    The lag and lead values are the structs `previous` and `following`, null at group boundaries. Exact duplicates
    are removed; `order_by` must uniquely order the remaining rows of a group, and keys must not be null. Unskewed
    groups need a single shuffle. Skewed groups are deduplicated on the map side, then range-partitioned, numbered
    in parallel and reconciled at the partition boundaries.
    """
    neighbour = struct(*columns)
    bucket_splits = find_skewed_buckets(df, keys)
    is_skewed = key_bucket(keys).isin(*bucket_splits)
    unskewed = _apply_window(
        df.filter(~is_skewed).repartition(*keys).distinct(), keys, order_by, neighbour
    )
    if not bucket_splits:
        return unskewed
    skewed = (
        df.filter(is_skewed)
        .distinct()
        .repartitionByRange(sum(bucket_splits.values()), *keys, *order_by)
    )
    return unskewed.unionByName(
        _apply_range_partitioned_window(skewed, keys, order_by, neighbour)
    )


def _apply_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], neighbour: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            "position": row_number().over(window).cast("bigint"),
            "previous": lag(neighbour).over(window),
            "following": lead(neighbour).over(window),
        }
    )


def _apply_range_partitioned_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], neighbour: Column
) -> DataFrame:
    # Range bounds are sampled, so materialize the result to give both branches below the same partitioning.
    partitioned = materialize(df.withColumn("_range", spark_partition_id()))
    range_keys = [*keys, "_range"]
    window = Window.partitionBy(*keys).orderBy("_range")
    boundaries = (
        partitioned.groupBy(*range_keys)
        .agg(
            count("*").alias("_size"),
            min_by(neighbour, struct(*order_by)).alias("_first"),
            max_by(neighbour, struct(*order_by)).alias("_last"),
        )
        .select(
            *range_keys,
            (F.sum("_size").over(window) - col("_size")).alias("_offset"),
            lag("_last").over(window).alias("_before"),
            lead("_first").over(window).alias("_after"),
        )
    )
    return (
        _apply_window(partitioned, range_keys, order_by, neighbour)
        .join(boundaries, range_keys)
        .select(
            *df.columns,
            (col("position") + col("_offset")).alias("position"),
            coalesce("previous", "_before").alias("previous"),
            coalesce("following", "_after").alias("following"),
        )
    )
