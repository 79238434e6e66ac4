"""Find near-duplicate embeddings by comparing them within spherical k-means cells (based on Abbas et al., 2023).

Comparing only within a cell would miss pairs that cross a cell boundary. Matching vectors are within a maximum chord
distance of each other, so at least one of them is within half that distance of the boundary between their cells. Each
vector is therefore also replicated to the cells whose boundary is within that margin, and no match is missed.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    md5,
    pmod,
    sequence,
    unhex,
    xxhash64,
)

from epilake.functions.arithmetic import coalesce_zero
from epilake.llm.arrays import to_matrix, to_ragged_list_array, normalize_rows
from epilake.llm.components import find_connected_components, merge_labels
from epilake.llm.frames import join_lookup
from epilake.llm.vectors import Vectors, sample_directions, filter_valid_vectors
from epilake.workspace import materialize

MIN_COSINE = 0.95
SAMPLE_PER_CELL = 32
KMEANS_ITERATIONS = 10
ROWS_PER_BATCH = 256
ROUNDING_TOLERANCE = 1e-7


def find_semantic_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_size: int = 1024,
    block_size: int = 8192,
    max_cells: int = 2048,
    margin_factor: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least `min_cosine`, and mark one per connected component as kept.

    Returns one row per input row, with `vec_id`, `n_links` (the number of other vectors linked to it), `component_id`
    (the smallest id in its component) and `kept` (whether that id is its own). Rows rejected by
    `filter_valid_vectors` have no links and are kept; rows with the same id get the same result.

    Cells hold about `cell_size` vectors until `max_cells` is reached; centroids are fitted on a sample of
    `SAMPLE_PER_CELL` vectors per cell. Identical vectors are deduplicated before comparison. Cells of any size are
    compared exhaustively, in tiles of about `block_size` by `block_size` that emit link counts and node-to-root edges
    instead of all pairs. A `margin_factor` below 1 narrows the boundary margin, which is cheaper but may miss links.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1")

    valid_vectors = filter_valid_vectors(embeddings)
    hashed_df = valid_vectors.rows.withColumn(
        "content", unhex(md5(col("embedding").cast("string")))
    )
    content_hashes = materialize(hashed_df.select("vec_id", "content"))
    by_content = content_hashes.groupBy("content")
    canonical_ids = materialize(
        by_content.agg(F.min("vec_id").alias("original"), count("*").alias("weight"))
    )
    distinct_df = join_lookup(
        valid_vectors.rows,
        canonical_ids.drop("content"),
        {"original": col("vec_id")},
        "inner",
    )

    num_cells = min(max_cells, math.ceil(canonical_ids.count() / cell_size))
    sample = sample_directions(
        Vectors(distinct_df, valid_vectors.dimension), SAMPLE_PER_CELL * num_cells, seed
    )
    margin = margin_factor * math.sqrt(2 - 2 * min_cosine) / 2
    cell_assignment = _place(
        col("embedding"), spherical_kmeans(sample, num_cells), margin
    )
    assigned_df = materialize(distinct_df.withColumn("place", cell_assignment))

    tile_results = materialize(
        _compare_within_cells(
            assigned_df, valid_vectors.dimension, min_cosine, block_size
        )
    )
    link_counts = materialize(
        tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    )
    roots = find_connected_components(
        tile_results.select("node", "root").filter(col("node") != col("root"))
    )

    df = join_lookup(
        embeddings.select("vec_id"), content_hashes, {"vec_id": col("vec_id")}
    )
    df = join_lookup(df, canonical_ids, {"content": col("content")})
    df = join_lookup(
        join_lookup(df, link_counts, {"node": col("original")}),
        roots,
        {"node": col("original")},
    )
    component = coalesce("root", "original", "vec_id").cast("bigint")
    return df.select(
        "vec_id",
        (coalesce_zero("links") + coalesce_zero(col("weight") - 1)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def spherical_kmeans(directions: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit unit-norm centroids to unit vectors given in random order. An empty cell keeps its previous centroid."""
    centroids = directions[:num_cells].copy()
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for start in range(0, len(directions), ROWS_PER_BATCH):
            batch = directions[start : start + ROWS_PER_BATCH]
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        non_empty = sums.any(axis=1)
        centroids[non_empty] = normalize_rows(sums[non_empty])
    return centroids


def _place(embedding: Column, centroids: np.ndarray, margin: float) -> Column:
    """Assign each vector its nearest cell (`home`) and all `cells` with a boundary within `margin`, `home` included."""

    @arrow_udf("struct<home: int, cells: array<int>>")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        directions = normalize_rows(to_matrix(embeddings, centroids.shape[1]))
        home_cells, counts, cells = [], [], []
        for start in range(0, len(directions), ROWS_PER_BATCH):
            similarity = directions[start : start + ROWS_PER_BATCH] @ centroids.T
            nearest_cell = similarity.argmax(axis=1)
            distances = np.sqrt(
                np.maximum(2 - 2 * centroids[nearest_cell] @ centroids.T, 0)
            )
            in_margin = (
                similarity.max(axis=1, keepdims=True) - similarity
                <= margin * distances + ROUNDING_TOLERANCE
            )
            home_cells.append(nearest_cell)
            counts.append(in_margin.sum(axis=1))
            cells.append(in_margin.nonzero()[1])
        home_cells, counts, cells = (
            np.concatenate(chunks).astype(np.int32)
            for chunks in (home_cells, counts, cells)
        )
        return pa.StructArray.from_arrays(
            [home_cells, to_ragged_list_array(counts, cells)], ["home", "cells"]
        )

    return assign_cells(embedding)


def _compare_within_cells(
    assigned_df: DataFrame, dimension: int, min_cosine: float, block_size: int
) -> DataFrame:
    """Return one row per tile and linked `node`, with its link count (`links`) and component `root` in that tile."""
    members = assigned_df.select(
        "vec_id", "weight", "embedding", "place.*", explode("place.cells").alias("cell")
    )
    is_home = col("cell") == col("home")
    sizes = members.groupBy("cell").agg(
        ceil(count_if(is_home) / block_size).alias("resident_blocks"),
        ceil(count("*") / block_size).alias("visitor_blocks"),
    )
    members = join_lookup(
        members,
        materialize(sizes.filter(col("resident_blocks") > 0)),
        {"cell": col("cell")},
        "inner",
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Hash each row into one block of `side`, and replicate it across all blocks of `other_side`."""
        df = df.withColumn(
            f"{side}_block", pmod(xxhash64("vec_id"), col(f"{side}_blocks"))
        )
        df = df.withColumn(
            f"{other_side}_block",
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
        )
        return df.withColumn("side", lit(side)).drop(
            "resident_blocks", "visitor_blocks"
        )

    def compare_sides(tile: pa.Table) -> pa.Table:
        base_block, probe_block = (
            tile.filter(pc.equal(tile["side"], side))
            for side in ("resident", "visitor")
        )
        return _compare_tile(base_block, probe_block, dimension, min_cosine)

    sides = assign_tiles(members.filter(is_home), "resident", "visitor"), assign_tiles(
        members.drop("cells"), "visitor", "resident"
    )
    tiles = (
        sides[0]
        .unionByName(sides[1], allowMissingColumns=True)
        .groupBy("cell", "resident_block", "visitor_block")
    )
    return tiles.applyInArrow(compare_sides, "node bigint, root bigint, links bigint")


def _compare_tile(
    base_block: pa.Table, probe_block: pa.Table, dimension: int, min_cosine: float
) -> pa.Table:
    """Compare a block of a cell's home vectors (base) with a block of its home and replicated vectors (probe)."""
    combined = pa.concat_tables(
        [
            side.select(["vec_id", "weight", "home"])
            for side in (base_block, probe_block)
        ]
    )
    nodes, indices, inverse = np.unique(
        combined["vec_id"].to_numpy(), return_index=True, return_inverse=True
    )
    weights = combined["weight"].to_numpy()[indices]
    home_cells = combined["home"].to_numpy()[indices].astype(np.int64)
    base_idx, probe_idx = np.split(inverse, [len(base_block)])
    assigned_cells = pc.list_flatten(base_block["cells"]).to_numpy().astype(np.int64)
    cell_node_keys = (
        assigned_cells * len(nodes)
        + base_idx[pc.list_parent_indices(base_block["cells"]).to_numpy()]
    )

    base_vectors = normalize_rows(to_matrix(base_block["embedding"], dimension))
    probe_vectors = normalize_rows(to_matrix(probe_block["embedding"], dimension))
    labels = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for start in range(0, len(probe_idx), ROWS_PER_BATCH):
        matches = np.flatnonzero(
            probe_vectors[start : start + ROWS_PER_BATCH] @ base_vectors.T >= min_cosine
        )
        probe = probe_idx[start + matches // max(len(base_idx), 1)]
        base = base_idx[matches % max(len(base_idx), 1)]

        # A pair can appear twice: in both orders within a shared home cell, or once in each vector's home cell.
        # To avoid double counting, keep only one order and only the lower-numbered cell.
        is_duplicate = (home_cells[probe] == home_cells[base]) & (probe >= base)
        from_lower = np.flatnonzero(home_cells[probe] < home_cells[base])
        is_duplicate[from_lower] = np.isin(
            home_cells[probe[from_lower]] * len(nodes) + base[from_lower],
            cell_node_keys,
        )
        probe = probe[~is_duplicate]
        base = base[~is_duplicate]
        np.add.at(link_counts, probe, weights[base])
        np.add.at(link_counts, base, weights[probe])
        labels = merge_labels(labels, probe, base)
    return pa.table(
        {"node": nodes, "root": nodes[labels], "links": link_counts}
    ).filter(link_counts > 0)
