"""End-to-end tests for the queries and the corpus pipeline on the sample tables."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from epilake.jobs import load_expected_sql
from epilake.llm import queries
from epilake.workspace import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    documents,
    make_df,
    reference_connected_components,
    random_text,
)
from tests.llm.test_secrets import reference_secret_spans
from tests.llm.test_simhash import plain_fingerprint
from tests.support import assert_matches_sql, assert_same_rows


def column_by_id(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table[column_name].to_pylist(), strict=True)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_predict_held_out_labels(spark, data_root, query, label):
    true_labels = column_by_id(data_root / "sf0.1", "labels", label)
    rows = query(spark, str(data_root / "sf0.1")).collect()
    assert len(rows) == 10_000 and all(0 <= row.score <= 1 for row in rows)
    for expected_label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == expected_label
        ]
        assert (
            np.mean([row.predicted == expected_label for row in held_out_rows]) > 0.85
        )


def test_secret_findings_match_reference(spark, medium_dir):
    texts = column_by_id(medium_dir, "documents", "text")
    rows = queries.secret_findings(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_secret_spans(texts[row.doc_id])
        counts = Counter(kind for kind, _, _ in spans)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row[1:] == (
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(serialized),
            serialized,
        )


def test_nearest_neighbours_are_exact_on_small_table(spark, medium_dir):
    query = queries.nearest_neighbours
    assert_matches_sql(query(spark, medium_dir), load_expected_sql(query), medium_dir)


def test_each_pipeline_stage_produces_expected_output(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == DOCUMENT_SCHEMA.names
        docs_df = materialize(stage(spark, docs_df, medium_dir))
        outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, encoded = outputs

    labels = column_by_id(medium_dir, "labels", "quality")
    retained_ids = {row.doc_id for row in filtered}
    assert (
        np.mean([(doc_id in retained_ids) == label for doc_id, label in labels.items()])
        >= 0.99
    )
    fingerprints = {row.doc_id: plain_fingerprint(row.text) for row in filtered}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert edges and sorted(row.doc_id for row in deduplicated) == sorted(
        set(reference_connected_components(fingerprints, edges).values())
    )

    ids_with_secrets = {
        row.doc_id for row in deduplicated if reference_secret_spans(row.text)
    }
    assert (
        ids_with_secrets
        and {row.doc_id for row in set(redacted) ^ set(deduplicated)}
        == ids_with_secrets
    )
    assert all(
        row.n_chars == len(row.text) and not reference_secret_spans(row.text)
        for row in redacted
    )

    def count_words(rows) -> int:
        return sum(len(re.findall(r"[^\x20\x09-\x0D]+", row.text)) for row in rows)

    assert set(mixed) < set(redacted) and 1 < max(Counter(mixed).values()) <= 3
    assert count_words(mixed) == pytest.approx(count_words(redacted), rel=0.02)
    assert sorted((row.doc_id, row.decoded_sha256) for row in encoded) == sorted(
        (row.doc_id, sha256(row.text)) for row in mixed
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    for name, schema in {"documents": DOCUMENT_SCHEMA, "labels": LABEL_SCHEMA}.items():
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "tokens")])
    assert (
        spark.read.parquet(str(tmp_path / "tokens")).select("token_ids").collect() == []
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rng = random.Random(18)
    text = random_text(rng, 5)
    long_text = random_text(rng, 10_000)
    rows = [
        (None, text),
        (None, text),
        (1, None),
        (2, ""),
        (3, long_text, None, None, -1),
        (3, "Other text, same id."),
    ]
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(["score", "size", "kept", "token_ids"], lit("mine"))
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, LABEL_SCHEMA, [(None, 0), (3, None)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "decoded_sha256"
    )
    assert_same_rows(
        encoded_df,
        [(doc_id, sha256(text)) for doc_id, text, *_ in (rows[0], *rows[4:])],
    )
