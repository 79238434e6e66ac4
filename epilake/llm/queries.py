"""Queries that run each operator on the full tables in a data directory, with production settings.

The directory holds `documents`, `labels` and `embeddings` as Parquet. Results are summaries, small enough to compare
between runs; call the operators directly for texts, spans and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, sha2, size

from epilake.llm import bpe, mixing, neighbours, quality, secrets, simhash, toxicity
from epilake.llm.labels import is_held_out, get_training_labels
from epilake.llm.semantic_duplicates import find_semantic_duplicates
from epilake.llm.substrings import remove_repeated_spans
from epilake.workspace import materialize

SOURCE_WEIGHTS = (1, 2, 3)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with predictions at 0.5 and at the threshold for its language."""
    documents = read_table(spark, data_dir, "documents")
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    model = toxicity.fit_toxicity_model(documents, labels)
    scored = materialize(
        toxicity.score_toxicity(documents, model).select("doc_id", "lang", "score")
    )
    flagged = toxicity.flag_toxic(scored, toxicity.calibrate_thresholds(scored, labels))
    return flagged.select(
        *_prediction_columns(toxicity.DEFAULT_THRESHOLD), "threshold", "flagged"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, with source weights cycling 1, 2, 3."""
    sizes = mixing.measure_documents(read_table(spark, data_dir, "documents"))
    allocations = mixing.allocate_copies(
        sizes,
        mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)),
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets: counts and a digest for the three generic rules, and the spans of all rules."""
    generic_kinds = [rule.kind for rule in secrets.GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return secrets.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(secrets.format_spans(filter_by_kind(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        secrets.format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated quality score and whether it meets the filter threshold."""
    stats_df = quality.compute_document_statistics(
        read_table(spark, data_dir, "documents")
    )
    model = quality.fit_quality_model(
        stats_df, get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    )
    return quality.score_quality(stats_df, model).select(
        *_prediction_columns(quality.MIN_QUALITY_SCORE)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen passages removed, along with the removed spans."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated.select(
        "doc_id",
        "text",
        "removed_sentences",
        removed.alias("removed_chars"),
        "removed_spans",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product, among all vectors, for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search(
        neighbours.build_index(embeddings), queries, NUM_NEIGHBOURS
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count at cosine similarity >= 0.95, its component id and whether it is kept."""
    return find_semantic_duplicates(read_table(spark, data_dir, "embeddings"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    vocabulary = bpe.Vocabulary.read(RANK_FILE)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.materialize_tokenized(
        encoded.select("doc_id", *round_trip_digests(col("token_ids"), vocabulary))
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component at Hamming distance <= 2."""
    groups = simhash.group_by_simhash(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        simhash.to_hex(col("fingerprint")).alias("fingerprint"),
        "component_id",
    )


def round_trip_digests(token_ids: Column, vocabulary: bpe.Vocabulary) -> list[Column]:
    """Build `n_tokens`, `ids_sha256` and `decoded_sha256`, which matches the text's digest if encoding is lossless."""
    return [
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(bpe.pack_ids(token_ids, vocabulary), 256).alias("ids_sha256"),
        sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    ]


def _prediction_columns(threshold: float) -> list[Column]:
    doc_id, score = col("doc_id"), col("score")
    return [
        doc_id,
        is_held_out(doc_id).alias("held_out"),
        score,
        (score >= threshold).cast("int").alias("predicted"),
    ]
