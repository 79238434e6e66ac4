"""A skew-resistant as-of join that spreads hot keys on either side across tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from epilake.llm.frames import join_lookup
from epilake.workspace import materialize


def as_of_join(
    df: DataFrame, changes: DataFrame, key: str, time_col: str, valid_from_col: str
) -> DataFrame:
    """Join each row to the latest change for its key with `valid_from_col` at or before the row's `time_col`.

    Unmatched rows are dropped. Timestamps must not be null, and changes must be unique per key and timestamp.

    Both sides are unioned into one timeline and range-partitioned evenly. A window forward-fills changes within each
    partition, starting from the last change in the preceding partitions. This avoids pairwise comparisons.
    """
    payload = struct(*(name for name in changes.columns if name != key))
    timeline = changes.select(
        col(key).alias("key"),
        col(valid_from_col).alias("time"),
        payload.alias("change"),
    ).unionByName(
        df.select(
            col(key).alias("key"),
            col(time_col).alias("time"),
            struct(*df.columns).alias("row"),
        ),
        allowMissingColumns=True,
    )
    # Nulls sort first, so a change precedes rows with the same timestamp. The hash lets those rows span partitions.
    timeline = timeline.withColumn(
        "turn", when(col("change").isNull(), xxhash64("row"))
    )
    sort_cols = ["time", "turn"]
    partitioned = materialize(
        timeline.repartitionByRange("key", *sort_cols).withColumn(
            "range", spark_partition_id()
        )
    )

    preceding_partitions = (
        Window.partitionBy("key")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_changes = (
        partitioned.groupBy("key", "range")
        .agg(max_by("change", col("change")[valid_from_col]).alias("closing"))
        .select(
            "key",
            "range",
            last("closing", ignorenulls=True)
            .over(preceding_partitions)
            .alias("opening"),
        )
        .dropna(subset="opening")
    )
    fill_window = (
        Window.partitionBy("key", "range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = join_lookup(
        partitioned,
        materialize(initial_changes),
        {"key": col("key"), "range": col("range")},
    )
    latest_change = coalesce(
        last("change", ignorenulls=True).over(fill_window), "opening"
    )
    return (
        joined.select("row", latest_change.alias("change"))
        .dropna()
        .select("row.*", "change.*")
    )
