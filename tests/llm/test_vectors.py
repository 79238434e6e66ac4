import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from epilake.llm.neighbours import (
    InvertedFile,
    build_index,
    exact_search,
    recall,
    search,
)
from epilake.llm.semantic_duplicates import find_semantic_duplicates
from tests.llm.corpus import reference_connected_components, make_vectors_df

INVALID_VECTORS = [
    (90, None),
    (91, [0, 0]),
    (92, [1, None]),
    (93, [math.nan, 1]),
    (94, [math.inf, 1]),
    (95, []),
    (96, [1]),
]


def test_inverted_file_computes_spearman_footrule_distance():
    rng = np.random.default_rng(9)
    indexed, queries = (
        np.array([rng.permutation(12)[:5] for _ in range(count)]) for count in (30, 4)
    )

    def get_pivot_ranks(permutations):
        return np.array(
            [
                [[*row, pivot].index(pivot) for pivot in range(12)]
                for row in permutations
            ]
        )

    expected = np.abs(get_pivot_ranks(queries)[:, None] - get_pivot_ranks(indexed)).sum(
        axis=2
    )
    assert np.array_equal(
        InvertedFile(indexed, 12).footrule(InvertedFile(queries, 12)), expected
    )


@pytest.mark.parametrize("spread_of_lengths", [0, 0.5])
def test_recall_against_brute_force(spark, spread_of_lengths):
    rng = np.random.default_rng(10)
    matrix = rng.normal(size=(9000, 64))
    matrix *= rng.lognormal(0, spread_of_lengths, (9000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    matrix = matrix.astype(np.float32).astype(np.float64)
    vectors_df = make_vectors_df(spark, enumerate(matrix))
    actual = (
        search(build_index(vectors_df), vectors_df.filter(col("vec_id") % 100 == 0))
        .orderBy("query_id", "rank")
        .collect()
    )

    scores = matrix[::100] @ matrix.T
    scores[np.arange(90), np.arange(0, 9000, 100)] = -np.inf
    exact_pairs = {
        (100 * i, vec_id)
        for i, row in enumerate(scores)
        for vec_id in np.argsort(-row)[:20]
    }
    assert [row.rank for row in actual] == list(range(1, 21)) * 90
    assert all(
        math.isclose(row.score, scores[row.query_id // 100, row.vec_id], rel_tol=1e-12)
        for row in actual
    )
    assert len(
        exact_pairs & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.95 * len(exact_pairs)


def test_search_handles_ties_and_edge_case_rows(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 1]),
        (2, [2, 1]),
        (1, [-1, 5]),
        (4, [50, 0]),
        (None, [9, 9]),
        *INVALID_VECTORS,
    ]
    vectors_df = make_vectors_df(spark, rows).withColumns(
        {"shard": lit("mine"), "score": lit(0)}
    )
    index = build_index(vectors_df, pivots=8, prefix=3, shard_size=2)
    queries_df = vectors_df.filter(col("vec_id").isin(0, 91))
    approximate_df = search(index, queries_df)
    exact_df = exact_search(index, queries_df)
    assert sorted(approximate_df.collect()) == [
        (0, 1, 4, 50.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
        (0, 4, 1, -1.0),
    ]
    assert recall(approximate_df.filter(col("rank") > 1), exact_df) == 0.75


def test_each_edge_is_counted_once_across_cells_and_blocks(spark, as_if_huge):
    rng = np.random.default_rng(11)
    base_vectors = rng.normal(size=(400, 6))
    dense_cluster = base_vectors[0] + 0.05 * rng.normal(size=(200, 6))
    matrix = rng.permutation(
        np.vstack(
            [base_vectors, dense_cluster, base_vectors[:20], 3 * base_vectors[20:30]]
        )
    ).astype(np.float32)
    unit_vectors = matrix / np.linalg.norm(
        matrix.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = reference_connected_components(
        range(len(matrix)), zip(*adjacency.nonzero(), strict=True)
    )

    actual = find_semantic_duplicates(
        make_vectors_df(spark, enumerate(matrix)), cell_size=40, block_size=64
    ).collect()
    assert sorted(actual) == [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(matrix))
    ]


def test_semantic_deduplication_handles_edge_case_rows(spark):
    rows = [
        (2, [1, 0]),
        (2, [1, 0]),
        (1, [1e30, 1e28]),
        (3, [-1, 0]),
        (None, [1, 0]),
        *INVALID_VECTORS,
    ]
    actual = (
        find_semantic_duplicates(
            make_vectors_df(spark, rows).withColumn("kept", lit("mine"))
        )
        .orderBy("vec_id")
        .collect()
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (3, *dict(INVALID_VECTORS))]
    assert actual == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (2, 1, 1, False),
        *singletons,
    ]


def test_handles_empty_input(spark):
    empty_df = make_vectors_df(spark, [])
    assert (
        search(build_index(empty_df), empty_df).collect()
        == find_semantic_duplicates(empty_df).collect()
        == []
    )


def test_search_returns_no_rows_without_queries_or_candidates(spark):
    single_vector_df = make_vectors_df(spark, [(1, [1, 0])])
    empty_df = make_vectors_df(spark, [])
    index = build_index(single_vector_df)
    assert (
        search(index, empty_df).collect()
        == search(index, single_vector_df).collect()
        == []
    )
    assert (
        search(build_index(empty_df), make_vectors_df(spark, [(1, [1])])).collect()
        == []
    )
