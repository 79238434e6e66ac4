"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Every stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All stages except
the last preserve their input columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from epilake.llm import bpe, mixing, quality
from epilake.llm.labels import get_training_labels
from epilake.llm.queries import (
    RANK_FILE,
    SOURCE_WEIGHTS,
    read_table,
    round_trip_digests,
)
from epilake.llm.secrets import redact_secrets
from epilake.llm.simhash import drop_near_duplicates
from epilake.session import build_session
from epilake.workspace import allocate_staging_folder, temporary_stages


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the quality labels in `sf_dir` and drop the documents it rejects."""
    labels = get_training_labels(read_table(spark, sf_dir, "labels"), "quality")
    return quality.filter_by_quality(
        docs,
        quality.fit_quality_model(quality.compute_document_statistics(docs), labels),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars`."""
    return redact_secrets(docs).withColumn(
        "n_chars", coalesce(length("text"), "n_chars").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Repeated documents keep their `doc_id`."""
    doc_stats = mixing.measure_documents(docs)
    return mixing.apply_mix(
        docs,
        mixing.plan_mix(
            doc_stats, mixing.assign_cyclic_weights(doc_stats, SOURCE_WEIGHTS)
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests for verifying that they decode to the original text."""
    vocabulary = bpe.Vocabulary.read(RANK_FILE)
    digests = round_trip_digests(col("token_ids"), vocabulary)
    return bpe.materialize_tokenized(
        bpe.encode(docs, vocabulary).select(
            "doc_id", *digests, "lang", "source", "token_ids"
        )
    )


STAGES = [
    ("quality", keep_good),
    ("simhash_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        staging_folder = allocate_staging_folder(spark)
        with temporary_stages(spark):
            stage(spark, docs, sf_dir).write.parquet(staging_folder)
        docs = spark.read.parquet(staging_folder)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids as Parquet")
    arguments = parser.parse_args(argv)
    spark = build_session()
    with temporary_stages(spark):
        run(spark, arguments.data_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
