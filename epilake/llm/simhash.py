"""Find near-duplicate documents with SimHash (Charikar, STOC 2002), using a self-join on a binary trie."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    min_by,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from epilake.llm.arrays import to_binary_array
from epilake.llm.components import find_connected_components
from epilake.llm.frames import join_lookup, column
from epilake.llm.trie_join import SUBTREE_CAPACITY, find_hamming_edges
from epilake.workspace import materialize

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHINGLES_PER_BATCH = 65_535


def group_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    subtree_capacity: int = SUBTREE_CAPACITY,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row, duplicates included, with `doc_id`, `text_hash` (to distinguish rows with the same
    id), `fingerprint`, `group` (the group's smallest fingerprint; both are signed 64-bit integers) and `component_id`
    (the group's smallest id). Texts with no words, including nulls, have fingerprint zero and are linked like any
    other. Rows with a null id are included, and `component_id` is null only if every id in the group is null.

    Texts are read once and never shuffled. The join runs on distinct fingerprints, so exact duplicates add nothing
    to its cost, and it finds every link.
    """
    hashed_df = materialize(
        documents.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            simhash(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    roots = find_connected_components(
        find_hamming_edges(
            distinct_df.select("fingerprint"), max_distance, subtree_capacity
        )
    )

    with_roots = join_lookup(hashed_df, roots, {"node": col("fingerprint")})
    grouped = materialize(
        with_roots.select(
            *hashed_df.columns, coalesce("root", "fingerprint").alias("group")
        )
    )
    component_ids = materialize(
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return join_lookup(grouped, component_ids, {"group": col("group")})


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `group_by_simhash` group, with all its columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a content hash, so the result
    is deterministic.
    """
    groups = group_by_simhash(documents, shingle_words, max_distance)
    candidates = groups.filter(col("doc_id").eqNullSafe(col("component_id"))).groupBy(
        "group", "doc_id"
    )
    kept_keys = candidates.agg(F.min("text_hash").alias("text_hash")).select(
        "doc_id", "text_hash", lit(True).alias("kept")
    )

    metadata_hash = xxhash64(
        *(column(name).cast("string") for name in documents.columns if name != "text")
    )
    row_struct = struct(*map(column, documents.columns))
    keyed_df = documents.select("doc_id", xxhash64("text"), metadata_hash, row_struct)
    # A single aggregation both selects the rows to keep and deduplicates them, so the texts are shuffled only once.
    return (
        keyed_df.toDF("doc_id", "text_hash", "details", "document")
        .unionByName(kept_keys, allowMissingColumns=True)
        .groupBy("doc_id", "text_hash")
        .agg(
            min_by("document", "details").alias("document"),
            bool_or("kept").alias("kept"),
        )
        .filter("kept")
        .select("document.*")
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint, setting each bit that is set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A to Z are lowercased. A text with fewer than `shingle_words`
    words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _majority_bits(_shingles(text.as_py(), shingle_words))
            for text in to_binary_array(texts)
        )
        return pa.array(np.fromiter(fingerprints, np.int64, len(texts)))

    return compute_fingerprints(text)


def to_hex(fingerprint: Column) -> Column:
    return lpad(lower(F.hex(fingerprint)), 16, "0")


def _shingles(text: bytes, length: int) -> Iterator[bytes]:
    words = text.lower().split()
    return map(
        b" ".join,
        zip(
            *(islice(words, start, None) for start in range(min(length, len(words)))),
            strict=False,
        ),
    )


def _majority_bits(shingles: Iterator[bytes]) -> np.int64:
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0]
