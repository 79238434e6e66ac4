"""Split labelled documents into training and holdout sets."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from epilake.llm.frames import join_lookup
from epilake.workspace import materialize

NUM_FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Return whether the id is in the 20% holdout set, never used for training. False for null ids (unlabelled)."""
    return coalesce(crc32(doc_id.cast("string")) % NUM_FOLDS == 0, lit(False))


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Materialize `doc_id` and `label` for documents outside the holdout set with 0 or 1 in `label_col`.

    Multiple labels for a document are resolved by majority vote, and tied documents are dropped.
    """
    vote = col(label_col).cast("int")
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & ~is_held_out(col("doc_id")) & vote.isin(0, 1)
    )
    votes = (
        valid_labels.groupBy("doc_id")
        .agg(avg(vote).alias("share"))
        .filter(col("share") != 0.5)
    )
    return materialize(
        votes.select("doc_id", (col("share") > 0.5).cast("int").alias("label"))
    )


def join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join `df` to the output of `get_training_labels` on `doc_id`."""
    return join_lookup(df, labels, {"doc_id": col("doc_id")}, "inner")


def sample_texts(
    documents: DataFrame,
    labels: DataFrame,
    quotas: dict[int, int],
    max_bytes: int,
    seed: int,
) -> DataFrame:
    """Return a stratified sample of distinct, untruncated texts with their `label` and seeded sampling hash (`draw`).

    Each label gets at most `quotas[label]` texts and a share of the `max_bytes` budget proportional to its quota.
    Sampling uses only hashes and sizes, so only the selected texts are shuffled.
    """
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    texts = texts.withColumn("draw", xxhash64(lit(seed), "text"))
    sizes = join_labels(
        texts.select("doc_id", "draw", octet_length("text").alias("bytes")), labels
    )
    sizes = materialize(
        sizes.groupBy("draw").agg(
            F.max("bytes").alias("bytes"), F.max("label").alias("label")
        )
    )

    selected = []
    for label, quota in quotas.items():
        remaining_bytes = max_bytes * quota // sum(quotas.values())
        for candidate in (
            sizes.filter(col("label") == label).orderBy("draw").limit(quota).collect()
        ):
            if candidate.bytes <= remaining_bytes:
                remaining_bytes -= candidate.bytes
                selected.append({"draw": candidate.draw, "label": label})

    schema = pa.schema({"draw": pa.int64(), "label": pa.int32()})
    selected_df = documents.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected, schema)
    )
    return (
        texts.join(broadcast(selected_df), "draw")
        .select("draw", "text", "label")
        .distinct()
    )
