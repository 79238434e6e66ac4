"""Helpers for building small synthetic corpora and vector tables."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "vé", "dor", "in", "es", "ño", "ab"]


def make_df(
    spark: SparkSession,
    schema: pa.Schema,
    rows: Iterable[Sequence],
    partitions: int = 2,
) -> DataFrame:
    """Create a DataFrame with `schema`, filling missing trailing columns with nulls."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return spark.createDataFrame(table).coalesce(partitions)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 2
) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows, partitions)


def make_vectors_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, VECTOR_SCHEMA, rows)


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(random_words(rng, rng.randint(4, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
