"""Score documents for toxicity with a convolutional network and flag them using per-language thresholds."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    floor,
    lead,
    least,
    lit,
    lower,
    max_by,
    struct,
)

from epilake.llm.frames import join_lookup
from epilake.llm.labels import join_labels, sample_texts
from epilake.llm.text_cnn import NetworkSettings, TextCnn, train_network
from epilake.workspace import materialize

DEFAULT_THRESHOLD = 0.5
SCORE_BINS = 1000


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic: int = 2_500,
    max_clean: int = 7_500,
    max_bytes: int = 32 << 20,
    settings: NetworkSettings = NetworkSettings(),
) -> TextCnn:
    """Train the network on a sample of labeled documents (see `get_training_labels`), with text as the only feature.

    The sample is capped at `max_toxic` and `max_clean` distinct, untruncated texts and `max_bytes` in total, which also
    bounds the model size. With only one class, the model always predicts it; with no labels, it predicts non-toxic.
    """
    sample = sample_texts(
        documents, labels, {0: max_clean, 1: max_toxic}, max_bytes, settings.seed
    )
    examples = sample.withColumn("text", lower("text")).toArrow().sort_by("draw")
    return train_network(
        examples["text"].combine_chunks(), examples["label"].to_numpy(), settings
    )


def score_toxicity(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Add `score`, the toxicity probability of the row's full text. Texts with no words all get the same score."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.probabilities(texts))

    return documents.withColumn("score", toxicity_udf(lower("text")))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, least_examples: int = 10
) -> DataFrame:
    """Materialize the `threshold` per `lang` that maximizes F1 over all its labeled rows (see `get_training_labels`).

    Scores are binned first, so each language reduces to at most `SCORE_BINS` rows. Each threshold is the midpoint of
    the scores it separates, and ties go to the threshold closest to 0.5. A null `lang` is treated as its own
    language. Languages with fewer than `least_examples` examples of either class are omitted.
    """
    bins = (
        join_labels(scored.select("doc_id", "lang", "score"), labels)
        .groupBy(
            "lang",
            least(floor(col("score") * SCORE_BINS), lit(SCORE_BINS - 1)).alias("bin"),
        )
        .agg(F.sum("label").alias("toxic"), count("*").alias("rows"))
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(desc("bin"))
    total_toxic = F.sum("toxic").over(lang_window)
    candidates = bins.select(
        "lang",
        (
            (col("bin") + lead("bin", 1, -1).over(desc_window) + 1) / (2 * SCORE_BINS)
        ).alias("threshold"),
        (
            2
            * F.sum("toxic").over(desc_window)
            / (F.sum("rows").over(desc_window) + total_toxic)
        ).alias("f1"),
        least(total_toxic, F.sum("rows").over(lang_window) - total_toxic).alias(
            "examples"
        ),
    )
    ranking_key = struct(
        "f1", -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    eligible = candidates.filter(col("examples") >= least_examples)
    return materialize(
        eligible.groupBy("lang").agg(
            max_by("threshold", ranking_key).alias("threshold")
        )
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language `threshold` (default 0.5) and `flagged`, which is true if the score is at or above it."""
    return (
        join_lookup(scored, thresholds, {"lang": col("lang")})
        .withColumn("threshold", coalesce("threshold", lit(DEFAULT_THRESHOLD)))
        .withColumn("flagged", col("score") >= col("threshold"))
    )
