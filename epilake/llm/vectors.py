"""Validation and bounded sampling of embedding tables."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, lit, mode, xxhash64

from epilake.functions.arithmetic import is_finite
from epilake.llm.arrays import to_matrix, normalize_rows
from epilake.workspace import materialize


class Vectors(NamedTuple):
    """Materialized rows with a unique `vec_id` and a nonzero `embedding` of `dimension` finite values."""

    rows: DataFrame
    dimension: int


def filter_valid_vectors(
    embeddings: DataFrame, dimension: int | None = None
) -> Vectors:
    """Return the vectors that are valid for comparison, deduplicated by id.

    Drops rows with a null id and vectors that are null, are all zero, contain a null or non-finite value, or do not
    have length `dimension`, which defaults to the most common length. For duplicate ids, the lexicographically
    greatest valid vector is kept.
    """
    embedding = col("embedding")
    valid = embeddings.select("vec_id", "embedding").filter(
        col("vec_id").isNotNull()
        & forall(embedding, is_finite)
        & exists(embedding, lambda value: value != 0)
    )
    if dimension is None:
        dimension = (
            valid.agg(mode(F.size(embedding), deterministic=True)).first()[0] or 1
        )
    same_dimension = valid.filter(F.size(embedding) == dimension)
    deduplicated = same_dimension.groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    ).agg(F.max(embedding).alias("embedding"))
    return Vectors(materialize(deduplicated), dimension)


def sample_directions(vectors: Vectors, size: int, seed: int) -> np.ndarray:
    """Sample up to `size` vectors by a hash of their id and normalize them to unit length."""
    sample_hash = xxhash64(lit(seed), "vec_id")
    # Prefilter to about twice the sample size so the cost of the final sort does not grow with the table.
    fraction = min(1.0, 2 * size / max(vectors.rows.count(), 1))
    sample = (
        vectors.rows.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash, "vec_id")
        .limit(size)
    )
    return normalize_rows(to_matrix(sample.toArrow()["embedding"], vectors.dimension))
