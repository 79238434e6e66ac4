import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from epilake.llm.mixing import (
    allocate_copies,
    apply_mix,
    assign_cyclic_weights,
    measure_documents,
    plan_mix,
)
from tests.llm.corpus import documents


def make_skewed_corpus() -> list[tuple]:
    rng = random.Random(8)
    sources = ["Z"] * 900 + ["a"] * 300 + ["b"] * 20 + ["é"] * 100 + [None] * 110
    return [
        (doc_id, "w " * rng.randint(0, 40), "en", source)
        for doc_id, source in enumerate(sources)
    ]


def test_excess_is_redistributed_until_no_source_exceeds_epoch_cap(spark):
    sizes = {"a": 890, "b": 100, "c": 10, "unweighted": 0}
    measured_df = measure_documents(
        documents(
            spark, [(1, "w " * size, "en", source) for source, size in sizes.items()]
        )
    )
    weights_df = spark.createDataFrame(
        [("a", 1), ("b", 1), ("c", 2), ("absent", 9)], "source string, weight int"
    )
    # c's 500-word target is capped at 30. Redistributing the excess raises b from 250 to 485, so b is capped at 300.
    targets = (
        plan_mix(measured_df, weights_df).select("source", "target", "epochs").collect()
    )
    assert sorted(targets) == [
        ("a", 670, 0),
        ("b", 300, 3),
        ("c", 30, 3),
        ("unweighted", 0, 0),
    ]
    capped_targets = (
        plan_mix(measured_df, weights_df, share=5, max_epochs=2)
        .select("source", "target")
        .collect()
    )
    assert dict(capped_targets) == {source: 2 * size for source, size in sizes.items()}


def test_source_sizes_are_within_half_a_document_of_targets(spark, as_if_huge):
    docs_df = documents(spark, make_skewed_corpus())
    measured_df = measure_documents(docs_df)
    plan_df = plan_mix(measured_df, assign_cyclic_weights(measured_df, (1, 2, 3)))
    assert dict(plan_df.select("source", "weight").collect()) == {
        "Z": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }

    rows = allocate_copies(measured_df, plan_df).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 20
        assert {row.copies for row in source_rows} <= {
            source_rows[0].epochs,
            min(source_rows[0].epochs + 1, 3),
        }

    repartitioned_df = documents(spark, make_skewed_corpus()[::-1], partitions=1)
    assert Counter(
        row.doc_id for row in apply_mix(repartitioned_df, plan_df).collect()
    ) == +Counter({row.doc_id: row.copies for row in rows})


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (None, "a\x0bb c"),
        (2, "x y"),
        (2, "x y"),
        (3, "w " * 200_000),
        (4, "", "en", "empty"),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"size": lit("mine"), "epochs": lit(-1)}
    )
    measured_df = measure_documents(docs_df)
    plan_df = plan_mix(measured_df, assign_cyclic_weights(measured_df, (1, 2, 3)))
    allocations = (
        allocate_copies(measured_df, plan_df)
        .orderBy("doc_id")
        .select("size", "copies")
        .collect()
    )
    assert allocations == [(2, 1), (0, 1), (2, 1), (2, 1), (200_000, 1), (0, 0)]
    mixed_df = apply_mix(docs_df, plan_df)
    assert (
        mixed_df.orderBy("doc_id").collect()
        == docs_df.filter(col("source").isNull()).orderBy("doc_id").collect()
    )


def test_handles_empty_input(spark):
    measured_df = measure_documents(documents(spark, []))
    assert (
        allocate_copies(
            measured_df, plan_mix(measured_df, assign_cyclic_weights(measured_df, (1,)))
        ).collect()
        == []
    )
