"""DataFrame helpers shared by multiple operators."""

import operator
from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id

from epilake.llm.arrays import to_list_array, to_matrix
from epilake.operators.joins import measure_for_broadcast
from epilake.workspace import materialize


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid4().hex[:12]}"


def column(name: str) -> Column:
    """Reference a top-level column by name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def join_lookup(
    df: DataFrame,
    materialized_lookup: DataFrame,
    on: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join `df` to a materialized lookup table, adding the lookup's non-key columns.

    `on` maps each lookup key to an expression over `df`; the comparison is null-safe. The lookup is broadcast only if
    its uncompressed size allows. Otherwise both sides feed a sort-merge join directly from a shuffle, the plan shape
    that adaptive query execution (AQE) needs to split skewed partitions.
    """
    lookup, can_broadcast = measure_for_broadcast(materialized_lookup, is_stored=True)
    key_aliases = {key: temp_column_name(key) for key in on}
    lookup = lookup.withColumnsRenamed(key_aliases)
    condition = reduce(
        operator.and_,
        (expr.eqNullSafe(col(key_aliases[key])) for key, expr in on.items()),
    )
    joined = df.drop(*lookup.columns).join(
        broadcast(lookup) if can_broadcast else lookup.hint("merge"), condition, how
    )
    return joined.drop(*key_aliases.values())


def add_row_index(df: DataFrame, order_by: Column) -> DataFrame:
    """Add a zero-based `position` column ordered by `order_by`, without moving all rows to a single partition."""
    partition_col = temp_column_name("range")
    partitioned = materialize(
        df.repartitionByRange(order_by).withColumn(partition_col, spark_partition_id())
    )
    row_counts = dict(partitioned.groupBy(partition_col).count().collect())
    offsets = np.cumsum(
        [
            0,
            *(
                row_counts.get(partition_id, 0)
                for partition_id in range(max(row_counts, default=0))
            ),
        ]
    )
    row_number = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(order_by)
    )
    return partitioned.withColumn(
        "position", lit(offsets)[col(partition_col)] + row_number - 1
    ).drop(partition_col)


def sum_matrices(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the matrices returned by `batch_fn(batch)` over all batches of `df`.

    Each partition computes a partial sum, and a shuffle by matrix row combines them. Only the final matrix is
    collected to the driver, regardless of the number of partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(batch)
        yield _nonzero_rows_to_batch(total)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            np.add.at(
                total, batch["line"].to_numpy(), to_matrix(batch["cells"], shape[1])
            )
        yield _nonzero_rows_to_batch(total)

    schema = "line bigint, cells array<double>"
    matrix_rows = (
        df.mapInArrow(sum_partition, schema)
        .repartition("line")
        .mapInArrow(merge_partial_sums, schema)
    )
    total = np.zeros(shape)
    for row_index, values in matrix_rows.collect():
        total[row_index] = values
    return total


def _nonzero_rows_to_batch(matrix: np.ndarray) -> pa.RecordBatch:
    nonzero_rows = np.flatnonzero(matrix.any(axis=1))
    return pa.record_batch(
        {"line": nonzero_rows, "cells": to_list_array(matrix[nonzero_rows])}
    )
