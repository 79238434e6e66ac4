"""Approximate nearest neighbours by inner product, with a permutation index (Amato and Savino, InfoScale 2008).

Each vector is represented by the ordered list of its nearest pivots; similar vectors have similar permutations. The
index is split into shards of bounded size, each with an inverted file from pivots to vectors. Each query block is
run against every shard: candidates are ranked by Spearman's footrule, and only the top ones are scored exactly.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    create_map,
    desc,
    explode,
    hypot,
    inline,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    try_divide,
    xxhash64,
)

from epilake.llm.arrays import (
    to_list_array,
    to_matrix,
    to_ragged_list_array,
    normalize_rows,
)
from epilake.llm.vectors import Vectors, sample_directions, filter_valid_vectors
from epilake.workspace import materialize

# Pivots only capture direction. Shards hold vectors of similar norm, so direction dominates the score within a shard.
LENGTH_RATIO_PER_BAND = 1.15
# A sampled vector above this cosine similarity to an existing pivot is redundant as a pivot.
REDUNDANT_COSINE = 0.9
QUERIES_PER_BLOCK = 4096
ROWS_PER_BATCH = 512

# Takes a query block and a shard, and yields the shard positions and scores of each query's top matches.
ShardSearch = Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class PermutationIndex:
    """`entries` is a materialized table of `vec_id`, `embedding`, `permutation` and `shard` (0 to `shards` - 1)."""

    pivots: np.ndarray
    prefix: int
    entries: DataFrame
    shards: int


def build_index(
    embeddings: DataFrame,
    pivots: int = 2048,
    prefix: int = 96,
    shard_size: int = 8192,
    sample_size: int = 8192,
    seed: int = 0,
) -> PermutationIndex:
    """Index every vector that passes `filter_valid_vectors` by its `prefix` nearest pivots.

    Only pivot selection uses a sample, of at most `sample_size` vectors. Shards are assigned by hashing the id,
    so clusters of similar vectors do not cause skew.
    """
    if not 0 < prefix <= pivots <= np.iinfo(np.int16).max:
        raise ValueError(
            "The prefix must be positive and at most the number of pivots, which must fit 15 bits"
        )

    vectors = filter_valid_vectors(embeddings)
    pivot_vectors = _select_pivots(
        sample_directions(vectors, sample_size, seed), pivots, seed
    )
    permutation = _permutation(col("embedding"), pivot_vectors, prefix)
    band = _length_band(col("embedding"))
    entries = materialize(
        vectors.rows.withColumns({"permutation": permutation, "band": band})
    )

    shard, num_shards = _assign_shards(entries, shard_size)
    return PermutationIndex(
        pivot_vectors,
        prefix,
        entries.withColumn("shard", shard).drop("band"),
        num_shards,
    )


def search(
    index: PermutationIndex, queries: DataFrame, k: int = 20, min_candidates: int = 256
) -> DataFrame:
    """Return each query's top `k` vectors by inner product, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Queries also go through `filter_valid_vectors`, and never match their own id. Scores are exact, in double
    precision, and ties go to the smaller id. The number of candidates is not capped: each shard's ranking is scored
    in batches of growing size, starting at `min_candidates`, until a whole batch fails to improve the top `k`.
    """
    if k < 1 or min_candidates < 1:
        raise ValueError(
            "A search must want at least one neighbour and look at least at one"
        )
    num_pivots = len(index.pivots)
    dimension = index.pivots.shape[1]
    prefix = index.prefix

    def search_by_footrule(
        block: pa.Table, shard: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids = shard["vec_id"].to_numpy()
        vectors = to_matrix(shard["embedding"], dimension)
        postings = InvertedFile(to_matrix(shard["permutation"], prefix), num_pivots)
        for batch in block.combine_chunks().to_batches(ROWS_PER_BATCH):
            distances = postings.footrule(
                InvertedFile(to_matrix(batch["permutation"], prefix), num_pivots)
            )
            rows = zip(
                batch["vec_id"].to_numpy(),
                to_matrix(batch["embedding"], dimension),
                distances,
                strict=True,
            )
            for query_id, query, distance in rows:
                ranking = distance.argsort(kind="stable")
                yield _rerank(
                    query, vectors, ranking[ids[ranking] != query_id], k, min_candidates
                )

    valid_df = filter_valid_vectors(queries, dimension).rows
    query_df = materialize(
        valid_df.withColumn(
            "permutation", _permutation(col("embedding"), index.pivots, prefix)
        )
    )
    return _top_k_across_shards(
        index, Vectors(query_df, dimension), search_by_footrule, k
    )


def exact_search(index: PermutationIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """Run a brute-force version of `search` that scores every vector. Used as ground truth for measuring recall."""
    dimension = index.pivots.shape[1]

    def search_brute_force(
        block: pa.Table, shard: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids = shard["vec_id"].to_numpy()
        vectors = to_matrix(shard["embedding"], dimension)
        for query_id, query in zip(
            block["vec_id"].to_numpy(),
            to_matrix(block["embedding"], dimension),
            strict=True,
        ):
            yield _rerank(query, vectors, np.flatnonzero(ids != query_id), k, len(ids))

    return _top_k_across_shards(
        index, filter_valid_vectors(queries, dimension), search_brute_force, k
    )


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are no exact neighbours."""
    hits = approx_df.select("query_id", "vec_id", lit(1).alias("hit"))
    rate = (
        exact_df.join(hits, ["query_id", "vec_id"], "left")
        .agg(try_divide(F.count("hit"), F.count("*")))
        .first()[0]
    )
    return 1.0 if rate is None else rate


class InvertedFile:
    """Maps each pivot to the rows whose permutation contains it, and to its position in each permutation."""

    def __init__(self, permutations: np.ndarray, pivots: int) -> None:
        self.size, self.prefix = permutations.shape
        pivot_ids = permutations.astype(np.int16).ravel()
        order = pivot_ids.argsort(kind="stable")
        split_points = pivot_ids[order].searchsorted(np.arange(1, pivots))
        self.largest = self.prefix * (self.prefix + 1)
        self.rows = np.split(order // self.prefix, split_points)
        self.positions = np.split(
            (order % self.prefix).astype(np.min_scalar_type(self.largest)), split_points
        )

    def footrule(self, queries: "InvertedFile") -> np.ndarray:
        """Compute Spearman's footrule distance between each query and each row, ranking missing pivots last.

        Disjoint permutations have the maximum distance, `largest`. Each shared pivot subtracts twice the smaller of
        its two `prefix - position` values, so only the posting lists of the queries' pivots need to be read.
        """
        distances = np.full(
            queries.size * self.size, self.largest, np.min_scalar_type(self.largest)
        )
        by_pivot = zip(
            queries.rows, queries.positions, self.rows, self.positions, strict=True
        )
        for query_rows, query_positions, rows, positions in by_pivot:
            reductions = np.minimum.outer(
                2 * (self.prefix - query_positions), 2 * (self.prefix - positions)
            )
            np.subtract.at(
                distances,
                np.add.outer(query_rows * self.size, rows).ravel(),
                reductions.ravel(),
            )
        return distances.reshape(queries.size, self.size)


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    ranking: np.ndarray,
    k: int,
    min_candidates: int,
) -> tuple[np.ndarray, np.ndarray]:
    top_rows = np.empty(0, np.int64)
    top_scores = np.empty(0)
    num_scored = 0
    while num_scored < len(ranking):
        batch = ranking[num_scored : num_scored + max(num_scored, min_candidates)]
        num_scored += len(batch)
        # Unlike a matrix product, this sums every row in the same order, so identical vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors[batch], query)
        meets_cutoff = (
            ~(scores < top_scores[-1])
            if len(top_rows) == k
            else np.ones(len(batch), bool)
        )
        if not meets_cutoff.any():
            break
        top_rows = np.append(top_rows, batch[meets_cutoff])
        top_scores = np.append(top_scores, scores[meets_cutoff])
        order = np.lexsort((top_rows, -top_scores))[:k]
        top_rows = top_rows[order]
        top_scores = top_scores[order]
    return top_rows, top_scores


def _top_k_across_shards(
    index: PermutationIndex, queries: Vectors, search_shard: ShardSearch, k: int
) -> DataFrame:
    """Cogroup every query block with every shard, then merge the per-shard results into each query's top `k`."""

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        results = list(search_shard(block, shard))
        positions = np.concatenate(
            [np.empty(0, np.int64), *(rows for rows, _ in results)]
        )
        scores = np.concatenate([np.empty(0), *(scores for _, scores in results)])
        hits = pa.StructArray.from_arrays(
            [shard["vec_id"].to_numpy()[positions], scores], ["vec_id", "score"]
        )
        return pa.table(
            {
                "query_id": block["vec_id"],
                "hits": to_ragged_list_array([len(rows) for rows, _ in results], hits),
            }
        )

    num_blocks = max(1, math.ceil(queries.rows.count() / QUERIES_PER_BLOCK))
    query_df = queries.rows.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    )
    query_df = query_df.withColumn(
        "shard", explode(sequence(lit(0), lit(index.shards - 1)))
    )
    index_df = index.entries.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    cogrouped = query_df.groupBy("shard", "block").cogroup(
        index_df.groupBy("shard", "block")
    )
    hits = cogrouped.applyInArrow(
        search_cogroup,
        "query_id bigint, hits array<struct<vec_id: bigint, score: double>>",
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", inline("hits")).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _assign_shards(entries: DataFrame, shard_size: int) -> tuple[Column, int]:
    """Return the shard id column and the number of shards.

    Each band gets a contiguous range of shards. The range of a double bounds the number of bands to collect.
    """
    num_shards, map_args = 0, []
    for band, count in sorted(entries.groupBy("band").count().collect()) or [(0, 1)]:
        map_args += [
            lit(band),
            array(lit(num_shards), lit(math.ceil(count / shard_size))),
        ]
        num_shards += math.ceil(count / shard_size)
    shard_range = create_map(*map_args)[col("band")]
    return (shard_range[0] + pmod(xxhash64("vec_id"), shard_range[1])).cast(
        "int"
    ), num_shards


def _select_pivots(sample: np.ndarray, num_pivots: int, seed: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, using random directions once the rest of the sample is redundant."""
    pivots = normalize_rows(
        np.random.default_rng(seed).normal(size=(num_pivots, sample.shape[1]))
    )
    max_similarity = np.full(len(sample), -1.0)
    for i in range(num_pivots):
        if not len(sample) or max_similarity.min() > REDUNDANT_COSINE:
            break
        pivots[i] = sample[max_similarity.argmin()]
        max_similarity = np.maximum(
            max_similarity, np.einsum("ij,j->i", sample, pivots[i])
        )
    return pivots


def _permutation(embedding: Column, pivots: np.ndarray, prefix: int) -> Column:
    @arrow_udf("array<smallint>")
    def find_nearest_pivots(embeddings: pa.Array) -> pa.Array:
        directions = normalize_rows(to_matrix(embeddings, pivots.shape[1]))
        permutations = np.empty((len(directions), prefix), np.int16)
        for start in range(0, len(directions), ROWS_PER_BATCH):
            neg_similarity = -directions[start : start + ROWS_PER_BATCH] @ pivots.T
            nearest = neg_similarity.argpartition(prefix - 1, axis=1)[:, :prefix]
            order = np.take_along_axis(neg_similarity, nearest, axis=1).argsort(axis=1)
            permutations[start : start + ROWS_PER_BATCH] = np.take_along_axis(
                nearest, order, axis=1
            )
        return to_list_array(permutations)

    return find_nearest_pivots(embedding)


def _length_band(embedding: Column) -> Column:
    norm = aggregate(embedding, lit(0.0), lambda acc, x: hypot(acc, x))
    return F.round(
        log(LENGTH_RATIO_PER_BAND, least(norm, lit(np.finfo(float).max)))
    ).cast("int")
