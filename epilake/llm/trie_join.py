"""Find all pairs of 64-bit fingerprints within a Hamming distance using a binary trie self-join.

Each trie node is a prefix. Node pairs are expanded level by level, accumulating their Hamming distance, and are
pruned once they exceed the maximum. Spark traverses the upper levels with joins until both nodes of a pair fit in
one task, which traverses the rest locally. Skewed prefixes are expanded to a greater depth.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    shiftrightunsigned,
)

from epilake.llm.arrays import lengths_to_offsets
from epilake.llm.components import STAR_SCHEMA, merge_labels, labels_to_star_edges
from epilake.llm.frames import join_lookup
from epilake.workspace import materialize

BITS = 64
LEVELS_PER_JOIN = 4
SUBTREE_CAPACITY = 1 << 16
PAIRS_PER_BATCH = 1 << 15


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, capacity: int = SUBTREE_CAPACITY
) -> DataFrame:
    """Return materialized edges with the same connected components as the graph of all pairs within `max_distance`.

    `fingerprints` must be materialized, with distinct values in the `fingerprint` column. Each task holds at most two
    subtrees of `capacity` fingerprints and emits star edges instead of all matching pairs.
    """
    if max_distance < 0 or capacity < 1:
        raise ValueError(
            "The distance must not be negative, and a subtree must hold a fingerprint"
        )

    spark = fingerprints.sparkSession
    root = col("id")
    oversized_pairs = spark.range(1).select(
        root.alias("left"), root.alias("right"), lit(0).alias("errors")
    )
    subtree_pairs = []
    for depth in range(LEVELS_PER_JOIN, BITS + 1, LEVELS_PER_JOIN):
        nodes = materialize(
            fingerprints.groupBy(_prefix(depth).alias("prefix")).agg(
                count("*").alias("size")
            )
        )
        pairs = materialize(_expand_node_pairs(oversized_pairs, nodes, max_distance))
        subtree_pairs.append(
            _with_subtrees(pairs.filter(col("size") <= capacity), fingerprints, depth)
        )
        oversized_pairs = pairs.filter(col("size") > capacity).drop("size")
        if oversized_pairs.isEmpty():
            break

    def join_subtrees(pair: pa.Table) -> pa.Table:
        subtrees = [
            leaves.values.to_numpy() for leaves in pair.sort_by("prefix")["leaves"]
        ]
        return pa.table(_link_subtrees(subtrees[0], subtrees[-1], max_distance))

    # Pairs are compute-heavy for their size, so set the partition count explicitly to avoid size-based coalescing.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pair_key = ["depth", "left", "right"]
    repartitioned = reduce(DataFrame.unionByName, subtree_pairs).repartition(
        num_partitions, *pair_key
    )
    return materialize(
        repartitioned.groupBy(*pair_key).applyInArrow(join_subtrees, STAR_SCHEMA)
    )


def _prefix(depth: int) -> Column:
    return shiftrightunsigned("fingerprint", BITS - depth)


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, max_distance: int
) -> DataFrame:
    """Expand `pairs` into pairs of descendant `nodes` within `max_distance`, with the `size` of the larger node."""
    for side in ("left", "right"):
        children = nodes.select(
            shiftrightunsigned("prefix", LEVELS_PER_JOIN).alias(side),
            col("prefix").alias(f"{side}_child"),
            col("size").alias(f"{side}_size"),
        )
        pairs = pairs.join(children, side)
    differing_bits = (
        col("left_child")
        .bitwiseXOR(col("right_child"))
        .bitwiseAND((1 << LEVELS_PER_JOIN) - 1)
    )
    return (
        pairs.filter(
            (col("left") != col("right")) | (col("left_child") <= col("right_child"))
        )
        .select(
            col("left_child").alias("left"),
            col("right_child").alias("right"),
            (col("errors") + bit_count(differing_bits)).alias("errors"),
            greatest("left_size", "right_size").alias("size"),
        )
        .filter(col("errors") <= max_distance)
    )


def _with_subtrees(pairs: DataFrame, fingerprints: DataFrame, depth: int) -> DataFrame:
    """Explode each pair of small nodes into one row per node, with its `prefix` and its subtree's `leaves`."""
    pair_nodes = pairs.select(
        "left", "right", explode(array_distinct(array("left", "right"))).alias("prefix")
    )
    prefixes = materialize(pair_nodes.select("prefix").distinct())
    matched = join_lookup(
        fingerprints, prefixes, {"prefix": _prefix(depth)}, "left_semi"
    )
    subtrees = matched.groupBy(_prefix(depth).alias("prefix")).agg(
        collect_list("fingerprint").alias("leaves")
    )
    return pair_nodes.join(subtrees.hint("merge"), "prefix").withColumn(
        "depth", lit(depth)
    )


def _link_subtrees(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return star edges for the matches between two subtrees. If they differ, `left` must have the lower prefix."""
    leaves = np.unique(np.concatenate([left, right]).view(np.uint64))
    labels = np.arange(len(leaves))
    for matches in find_close_pairs(
        leaves, (0, len(left), len(leaves) - len(right), len(leaves)), max_distance
    ):
        labels = merge_labels(labels, *matches)
    return labels_to_star_edges(leaves.view(np.int64), labels)


def find_close_pairs(
    leaves: np.ndarray, root_pair: tuple[int, int, int, int], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of leaf pairs within `max_distance` under `root_pair`. `leaves` must be distinct and sorted.

    The trie is implicit: a node is the range of leaves sharing its prefix, and it splits where the next bit changes
    from 0 to 1. Each pair is an array column holding two such ranges and their accumulated distance. Pairs are
    traversed depth-first in bounded batches.
    """
    cumulative_zeros = [
        lengths_to_offsets((leaves >> np.uint64(bit)) & np.uint64(1) == 0).astype(
            np.int32
        )
        for bit in range(BITS)
    ]
    stack = [(BITS - 1, np.array([*root_pair, 0], np.int32)[:, None])]
    while stack:
        bit, pairs = stack.pop()
        left, left_end, right, right_end, _ = pairs

        # When both nodes hold a single leaf, skip the remaining levels and compute the Hamming distance directly.
        is_leaf_pair = (left_end - left == 1) & (right_end - right == 1)
        left = left[is_leaf_pair]
        right = right[is_leaf_pair]
        is_match = (np.bitwise_count(leaves[left] ^ leaves[right]) <= max_distance) & (
            left != right
        )
        if is_match.any():
            yield left[is_match], right[is_match]

        children = _child_pairs(
            np.compress(~is_leaf_pair, pairs, axis=1),
            cumulative_zeros[bit],
            max_distance,
        )
        batch_starts = range(0, children.shape[1], PAIRS_PER_BATCH)
        stack.extend(
            (bit - 1, children[:, start : start + PAIRS_PER_BATCH])
            for start in batch_starts
        )


def _child_pairs(
    pairs: np.ndarray, cumulative_zeros: np.ndarray, max_distance: int
) -> np.ndarray:
    left, left_end, right, right_end, distances = pairs
    left_split = left + cumulative_zeros.take(left_end) - cumulative_zeros.take(left)
    right_split = (
        right + cumulative_zeros.take(right_end) - cumulative_zeros.take(right)
    )
    may_differ = distances < max_distance
    candidates = [
        ((left, left_split, right, right_split, distances), True),
        ((left_split, left_end, right_split, right_end, distances), True),
        ((left, left_split, right_split, right_end, distances + 1), may_differ),
        (
            (left_split, left_end, right, right_split, distances + 1),
            may_differ & (left != right),
        ),
    ]
    valid_pairs = []
    for child, allowed in candidates:
        valid_indices = np.flatnonzero(
            (child[0] < child[1]) & (child[2] < child[3]) & allowed
        )
        valid_pairs.append(np.stack([field.take(valid_indices) for field in child]))
    return np.concatenate(valid_pairs, axis=1)
