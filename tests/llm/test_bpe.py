import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from epilake.llm.bpe import (
    MAX_FOLD_BYTES,
    SPLIT_PATTERN,
    Vocabulary,
    _WordCache,
    decode,
    encode,
    pack_ids,
)
from epilake.llm.queries import RANK_FILE
from tests.llm.corpus import documents, random_text

TINY_VOCABULARY = Vocabulary(
    (
        *(bytes([byte]) for byte in range(256)),
        b"aa",
        b"bc",
        None,
        b"ab",
        b"aaaa",
        b"xyz",
    )
)


def edge_case_texts() -> list[str | None]:
    rng = random.Random(2)
    alphabet = "aeiost  \t\r\n'.,-019éßжあ語😀́  \u0085\x00\x1c﻿"
    noise = ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(200)]
    long_words = ["a" * size for size in (MAX_FOLD_BYTES, MAX_FOLD_BYTES + 1, 50_000)]
    long_random_word = "".join(rng.choices("etaoinshr", k=20_000))
    fixed_cases = [
        None,
        "",
        " ",
        "it's <|endoftext|> they'LL\n\n  x ",
        "=" * 1000 + " " * 700 + "x",
        long_random_word,
    ]
    return [*fixed_cases, *long_words, *noise, random_text(rng, 3000)]


def test_encoding_matches_tiktoken_and_round_trips(spark):
    vocabulary = Vocabulary.read(RANK_FILE)
    reference = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )
    ids_col = col("token_ids")
    texts = edge_case_texts()
    encoded_df = encode(
        documents(spark, enumerate(texts)), vocabulary, common_words=300
    )
    rows = encoded_df.select(
        "text", ids_col, decode(ids_col, vocabulary), pack_ids(ids_col, vocabulary)
    ).collect()

    assert len(rows) == len(texts)
    for text, token_ids, decoded, packed in rows:
        assert token_ids == reference.encode_ordinary(text or "")
        assert decoded == (text or "").encode()
        assert packed == struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.mark.parametrize("common_words", [0, 100])
def test_merges_apply_by_rank_then_left_to_right(spark, common_words):
    rows = [(1, "aaa"), (1, "aaa"), (None, "abc"), (2, "aaaaa"), (3, "xyz"), (3, "xyz")]
    encoded_df = encode(
        documents(spark, rows).withColumn("token_ids", lit("mine")),
        TINY_VOCABULARY,
        common_words,
    )
    actual = sorted(row.token_ids for row in encoded_df.collect())
    assert actual == [[97, 257], [256, 97], [256, 97], [260, 97], [261], [261]]


def test_handles_empty_input_and_unknown_token_ids(spark):
    assert encode(documents(spark, []), TINY_VOCABULARY).collect() == []
    ids_df = spark.createDataFrame(
        [([97, None, 258, 999, -1, 257],), (None,)], "ids array<int>"
    )
    assert [
        row[0] for row in ids_df.select(decode(col("ids"), TINY_VOCABULARY)).collect()
    ] == [b"abc", None]


def test_vocabulary_supports_custom_split_pattern(spark):
    encoded_df = encode(
        documents(spark, [(1, "aaaaa, bc aaaaa"), (2, "?")]),
        Vocabulary(TINY_VOCABULARY.pieces, r"\p{L}{1,3}"),
    )
    assert sorted(row.token_ids for row in encoded_df.collect()) == [
        [],
        [256, 97, 256, 257, 256, 97, 256],
    ]


def test_repeated_word_is_looked_up_once_per_batch():
    lookups = []

    class SpyDict(dict):
        def get(self, word, default=None):
            lookups.append(word)
            return super().get(word, default)

    cache = _WordCache(
        TINY_VOCABULARY,
        pa.table(
            {"word": [b" ab"], "ids": pa.array([[32, 259]], pa.list_(pa.int32()))}
        ),
    )
    cache.table = SpyDict(cache.table[0]), cache.table[1]
    parts = cache.split(
        pa.array([b"xyz" + b" ab" * 100] * 50, pa.large_binary())
    ).to_pylist()

    assert [[token for part in text for token in part["ids"]] for text in parts] == [
        [261, *[32, 259] * 100]
    ] * 50
    assert len(lookups) == 2
