"""Connected components for similarity graphs, which have very large cliques and few long chains.

Each task contracts its edges into star graphs, so cliques are never materialized. Shuffles then co-locate stars
that share a node, and pointer jumping links each leaf to its grandparent, until each component is a single star.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, inline, lit, struct

from epilake.llm.frames import join_lookup
from epilake.workspace import materialize

STAR_SCHEMA = "node bigint, root bigint"
MAX_EDGES_IN_MEMORY = 1 << 20


def find_connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return a materialized mapping from each non-root `node` to `root`, the smallest node in its component.

    `edges` must be materialized, with `node` > `root` in every row. The number of iterations is logarithmic in
    component size, and each task buffers at most roughly `edges_in_memory` edges.
    """
    while True:
        nodes = materialize(_summarise_neighbours(edges))
        parents = nodes.select("node", col("least").alias("root"))
        if nodes.filter(col("is_centre") | (col("least") != col("greatest"))).isEmpty():
            return parents
        with_grandparents = join_lookup(
            edges, nodes.select("node", "least"), {"node": col("root")}
        )
        by_node = with_grandparents.select(
            "node", coalesce("least", "root").alias("root")
        ).repartition("node")
        edges = materialize(
            by_node.sortWithinPartitions("node").mapInArrow(
                lambda batches: _contract_edges(batches, edges_in_memory), STAR_SCHEMA
            )
        )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components of `left[i]` and `right[i]`. Input and output labels are each component's smallest index."""
    labels = labels.copy()
    while True:
        left, right = labels[left], labels[right]
        needs_merge = left != right
        if not needs_merge.any():
            return labels
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed


def labels_to_star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Return an edge between each node and the node its label points to, excluding self-loops."""
    is_leaf = labels != np.arange(len(labels))
    endpoints = nodes[is_leaf], nodes[labels[is_leaf]]
    return pa.record_batch(
        {"node": np.maximum(*endpoints), "root": np.minimum(*endpoints)}
    )


def _summarise_neighbours(edges: DataFrame) -> DataFrame:
    """For each node with smaller neighbours, return their min and max and whether it also has larger neighbours."""
    endpoints = array(
        struct(col("node").alias("end"), col("root").alias("below")),
        struct(col("root").alias("end"), lit(None).cast("bigint").alias("below")),
    )
    return (
        edges.select(inline(endpoints))
        .groupBy(col("end").alias("node"))
        .agg(
            F.min("below").alias("least"),
            F.max("below").alias("greatest"),
            bool_or(col("below").isNull()).alias("is_centre"),
        )
        .filter(col("least").isNotNull())
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges sorted by node into stars in bounded chunks, keeping each node's edges in the same chunk."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        edges = np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        buffer = np.concatenate([buffer, edges], axis=1)
        if buffer.shape[1] >= max_edges:
            last_node_start = np.searchsorted(buffer[0], buffer[0, -1])
            yield _to_star_edges(buffer[:, :last_node_start])
            buffer = np.unique(buffer[:, last_node_start:], axis=1)
    yield _to_star_edges(buffer)


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, indices = np.unique(edges.ravel(), return_inverse=True)
    return labels_to_star_edges(
        nodes, merge_labels(np.arange(len(nodes)), *indices.reshape(edges.shape))
    )
