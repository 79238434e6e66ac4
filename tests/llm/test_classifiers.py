"""Tests for the toxicity and quality classifiers. All insults and low-quality texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from epilake.llm import quality, toxicity
from epilake.llm.arrays import to_binary_array
from epilake.llm.labels import sample_texts, get_training_labels
from epilake.llm.text_cnn import (
    NetworkSettings,
    compute_gradients,
    hash_words,
    train_network,
)
from epilake.llm.text_statistics import STATISTICS, describe
from tests.llm.corpus import LABEL_SCHEMA, documents, make_df, random_text, random_words

INSULTS = ["grubnik", "grubniks", "wazzock", "zorfling"]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def labelled_texts(count: int) -> list[tuple[str, int, int]]:
    """Generate (text, quality label, toxicity label) tuples."""
    rng, rows = random.Random(13), []
    for _ in range(count):
        text = random_text(rng, rng.randint(2, 20))
        kind = rng.randrange(10)
        if kind < 2:
            rows.append(
                (f"{text} You {rng.choice(INSULTS)}! {random_text(rng, 2)}", 1, 1)
            )
        elif kind < 4:
            low_quality = [
                text.upper().replace(" ", "!! "),
                text.replace(" ", " | "),
                " ".join(random_words(rng, 1) * 60),
            ]
            rows.append((rng.choice(low_quality), 0, 0))
        else:
            rows.append((text, 1, 0))
    return rows


@pytest.fixture(scope="module")
def corpus(spark):
    """Return the labelled texts, a documents DataFrame, and a labels DataFrame with held-out labels flipped."""
    rows = labelled_texts(600)
    labels = [
        (i, is_good ^ is_held_out(i), is_toxic ^ is_held_out(i))
        for i, (_, is_good, is_toxic) in enumerate(rows)
    ]
    return (
        rows,
        documents(spark, [(i, row[0]) for i, row in enumerate(rows)]),
        make_df(spark, LABEL_SCHEMA, labels),
    )


def held_out_accuracy(scored_df, true_labels, threshold) -> float:
    rows = [row for row in scored_df.collect() if is_held_out(row.doc_id)]
    return np.mean(
        [(row.score >= threshold) == true_labels[row.doc_id] for row in rows]
    )


def test_training_labels_exclude_tied_invalid_and_held_out_votes(spark):
    a, b, c, d = [doc_id for doc_id in range(20) if not is_held_out(doc_id)][:4]
    held_out_id = next(filter(is_held_out, range(100)))
    votes = [
        (a, 1),
        (a, 1),
        (a, 0),
        (b, 1),
        (b, 0),
        (c, None),
        (c, 7),
        (d, 0),
        (held_out_id, 1),
        (None, 1),
    ]
    assert sorted(
        get_training_labels(make_df(spark, LABEL_SCHEMA, votes), "quality").collect()
    ) == [(a, 1), (d, 0)]


def test_training_sample_respects_row_and_byte_limits(corpus):
    _, docs_df, labels_df = corpus
    sample = sample_texts(
        docs_df.union(docs_df),
        get_training_labels(labels_df, "toxic"),
        {0: 30, 1: 10},
        8000,
        0,
    ).collect()
    assert len({row.text for row in sample}) == len(sample) <= 40
    assert 4000 < sum(len(row.text.encode()) for row in sample) <= 8000


def test_toxicity_model_generalizes_and_detects_insults_at_any_position(spark, corpus):
    rows, docs_df, labels_df = corpus
    model = toxicity.fit_toxicity_model(
        docs_df, get_training_labels(labels_df, "toxic")
    )
    assert (
        held_out_accuracy(
            toxicity.score_toxicity(docs_df, model), [row[2] for row in rows], 0.5
        )
        >= 0.98
    )

    long_text = random_text(random.Random(14), 30_000)
    edge_cases = [
        (None, f"{long_text} WAZZOCK"),
        (1, long_text),
        (2, None),
        (3, "", "fr"),
        (3, "", "fr"),
        (4, "grubbery"),
    ]
    scored_df = toxicity.score_toxicity(
        documents(spark, edge_cases).withColumn("score", lit("mine")), model
    )
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert [score >= 0.5 for score in scores] == [
        True,
        False,
        False,
        False,
        False,
        True,
    ]
    assert scores[2] == scores[3] == scores[4] > 0


def test_wide_filters_learn_word_order():
    rng = random.Random(15)
    phrases = ["never kind", "kind never"]
    texts = [
        " ".join([*random_words(rng, 3), phrases[i % 2], *random_words(rng, 3)])
        for i in range(600)
    ]
    settings = NetworkSettings(least_steps=1500, embedding_rate=1.0, word_dropout=0)
    network = train_network(pa.array(texts[:500]), np.arange(500) % 2, settings)
    assert (
        np.mean(
            (network.probabilities(pa.array(texts[500:])) >= 0.5) == np.arange(100) % 2
        )
        >= 0.95
    )


def test_gradients_match_finite_differences():
    texts, _, labels = map(list, zip(*labelled_texts(40), strict=True))
    texts, labels = pa.array(texts), np.array(labels)
    network = train_network(texts, labels, NetworkSettings(epochs=0, least_steps=5))
    network.kernels = [kernel.astype(np.float64) for kernel in network.kernels]
    hashes, counts = hash_words(to_binary_array(texts))
    dense_gradients, _, _ = compute_gradients(
        network, network.batch(network.rows_of(hashes), counts), labels
    )

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for kernel, gradient in zip(network.kernels, dense_gradients, strict=False):
        baseline_loss = compute_loss()
        kernel[-1, 0, 0] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient[-1, 0, 0], rel=1e-2
        )


def test_thresholds_are_calibrated_per_language(spark):
    rows = [
        ("en", 0.1, 0),
        ("en", 0.3, 1),
        ("de", 0.6, 0),
        ("de", 0.8, 1),
        (None, 0.0, 0),
        (None, 0.2, 1),
    ] * 2
    rows = [
        (i, *row) for i, row in enumerate([*rows, ("rare", 0.45, 1), ("rare", 0.5, 0)])
    ]
    scored_df = spark.createDataFrame(
        rows, "doc_id bigint, lang string, score double, label int"
    ).coalesce(1)
    thresholds = toxicity.calibrate_thresholds(
        scored_df, scored_df.select("doc_id", "label"), least_examples=2
    )
    actual = toxicity.flag_toxic(
        scored_df.withColumn("threshold", lit("mine")), thresholds
    ).collect()
    expected = {"en": 0.2, "de": 0.7, None: 0.1, "rare": 0.5}
    assert {row.lang: row.threshold for row in actual} == pytest.approx(
        expected, abs=0.001
    )
    assert all(row.flagged == (row.label ^ (row.lang == "rare")) for row in actual)


def test_text_statistics_match_known_values():
    first_stats, null_stats, last_stats = describe(
        to_binary_array(pa.array(["Go go go.\nGo go go.\nab ab", None, "ab"]))
    )
    expected = {
        "repeated_word_share": 4 / 8,
        "stutter_share": 1 / 8,
        "repeated_line_share": 1 / 3,
    }
    expected |= {"space_share": 7 / 25, "unfinished_line_share": 1 / 3}
    assert {
        name: first_stats[STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not null_stats.any()
    assert last_stats[STATISTICS.index("stutter_share")] == 0


def test_quality_model_generalizes_and_matches_single_node_ridge_fit(spark, corpus):
    rows, docs_df, labels_df = corpus
    stats_df = quality.compute_document_statistics(docs_df)
    model = quality.fit_quality_model(
        stats_df, get_training_labels(labels_df, "quality"), penalty=0.1
    )
    assert (
        held_out_accuracy(
            quality.score_quality(stats_df, model), [row[1] for row in rows], 0.3
        )
        >= 0.98
    )

    texts, quality_labels, _ = zip(
        *(row for i, row in enumerate(rows) if not is_held_out(i)), strict=True
    )
    design_matrix = model.features(describe(to_binary_array(pa.array(texts))))
    residuals = (
        np.array(quality_labels) - model.base_rate - design_matrix @ model.weights
    )
    assert design_matrix.T @ residuals == pytest.approx(0.1 * model.weights, abs=1e-8)

    long_text = random_text(random.Random(16), 20_000)
    edge_cases_df = documents(
        spark, [(None, long_text), (1, "buy " * 70), (1, "buy " * 70)]
    ).withColumn("statistics", lit("mine"))
    assert quality.filter_by_quality(edge_cases_df, model).select(
        "doc_id", "statistics"
    ).collect() == [(None, "mine")]
    blank_rows = quality.score_quality(
        quality.compute_document_statistics(documents(spark, [(1, None), (2, "")])),
        model,
    ).collect()
    assert blank_rows[0].score == blank_rows[1].score == 0


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(17).normal(size=(20, 4))
    features = quality.FourierFeatures.draw(np.zeros(4), np.full(4, 2.0), 8192, 0)(
        points
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert features @ features.T == pytest.approx(kernel, abs=0.05)


def test_isotonic_fit_pools_adjacent_violators():
    knots, levels = quality.isotonic_fit(
        np.arange(4.0), np.array([0, 0.8, 0.2, 1]), np.array([1, 1, 3, 1])
    )
    assert np.interp(np.arange(4), knots, levels) == pytest.approx([0, 0.35, 0.35, 1])


def test_models_trained_without_labels_accept_all_documents(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "Some text.")])
    labels_df = get_training_labels(make_df(spark, LABEL_SCHEMA, []), "toxic")
    toxicity_model = toxicity.fit_toxicity_model(empty_df, labels_df)
    quality_model = quality.fit_quality_model(
        quality.compute_document_statistics(empty_df), labels_df
    )
    assert toxicity.score_toxicity(single_doc_df, toxicity_model).first().score < 0.01
    assert quality.filter_by_quality(single_doc_df, quality_model).count() == 1
    assert toxicity.score_toxicity(empty_df, toxicity_model).collect() == []
    assert quality.filter_by_quality(empty_df, quality_model).collect() == []
