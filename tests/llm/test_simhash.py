import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit, lower

from epilake.llm.components import find_connected_components
from epilake.llm.simhash import to_hex, drop_near_duplicates, group_by_simhash
from epilake.llm.trie_join import find_close_pairs, find_hamming_edges
from tests.llm.corpus import documents, reference_connected_components, random_text


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def clustered_fingerprints(count: int) -> list[int]:
    rng = random.Random(3)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 10))]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 4))})
        )
    return sorted(set(values))


def brute_force_hamming_pairs(values, max_distance=2):
    return [
        (left, right)
        for left, right in combinations(values, 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("budget", [0, 1, 2, 3])
def test_trie_finds_each_pair_within_hamming_distance_once(budget):
    values = clustered_fingerprints(1200)
    batches = find_close_pairs(
        np.array(values, np.uint64), (0, len(values), 0, len(values)), budget
    )
    actual = [
        (values[left], values[right])
        for batch in batches
        for left, right in zip(*batch, strict=True)
    ]
    assert sorted(actual) == brute_force_hamming_pairs(values, budget)


def test_splitting_skewed_prefixes_preserves_connectivity(spark, as_if_huge):
    values = np.array(clustered_fingerprints(800), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    ).coalesce(2)
    edges = find_hamming_edges(fingerprints_df, 2, capacity=50).collect()
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, brute_force_hamming_pairs(values))


def test_connected_components_of_chain_and_star_graphs(spark, as_if_huge):
    chain = random.Random(4).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(100, 160)),
        (70, 71),
        (71, 70),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node bigint, root bigint"
    ).coalesce(2)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = find_connected_components(edges_df, edges_in_memory=16).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(5)
    originals = [random_text(rng, 60) for _ in range(6)]
    edited = [
        text.replace(rng.choice(text.split()), "changed", 1)
        for text in originals
        for _ in range(8)
    ]
    texts = [
        *edited,
        *originals,
        None,
        "",
        " \n",
        "one",
        "ONE",
        "É b",
        "é\x0bB",
        "a b c",
        random_text(rng, 8000),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)

    groups_df = group_by_simhash(
        documents(spark, enumerate(texts)).withColumn("fingerprint", lit("mine"))
    )
    actual = groups_df.select(
        "doc_id", to_hex(col("fingerprint")), "component_id"
    ).collect()
    assert sorted(actual) == [
        (i, f"{fingerprints[i]:016x}", component_ids[i]) for i in range(len(texts))
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (2, "A b c"),
        (2, "A b c"),
        (None, "a b c"),
        (None, "x y z"),
        (None, "X y z"),
        (5, "p q r"),
    ]
    docs_df = documents(spark, [*rows, (7, None), (8, "")]).withColumns(
        {"text_hash": lit(1), "document": lit(2)}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = (
        deduplicated_df.select("doc_id", lower("text"), "text_hash")
        .orderBy("doc_id")
        .collect()
    )
    assert actual == [
        (None, "x y z", 1),
        (2, "a b c", 1),
        (5, "p q r", 1),
        (7, None, 1),
    ]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
