"""Byte-level byte-pair encoding (BPE) and decoding from a rank file, using Spark's higher-order functions.

Each text is split into words, and each word's bytes are merged into tokens using a literal map of merge ranks.
Frequent words are encoded once and cached; rare words are encoded inline. As a result, neither texts nor
individual word occurrences are ever shuffled.
"""

import base64
import heapq
import json
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    flatten,
    from_json,
    get,
    length,
    lit,
    nvl,
    shiftleft,
    shiftright,
    transform,
    when,
)

from epilake.llm.arrays import to_ragged_list_array, iter_text_slices
from epilake.llm.frames import temp_column_name
from epilake.llm.splitting import SPLIT_PATTERN, split_words
from epilake.session import session_settings
from epilake.workspace import materialize

MERGES_PER_MAP = 3
# The fold in `encode_word` is quadratic in word length. Longer words, such as separator lines and blobs, use a heap.
POSITION_BITS = 8
MAX_FOLD_BYTES = 1 << POSITION_BITS
MAX_TOKENS = (1 << 18) - 1
MAX_COMMON_WORDS = 500_000
MAX_COMMON_WORD_BYTES = 32
WORD_COUNT_BATCH_SIZE = 500_000

# Spark retains the plan description of every executed query, which would otherwise include megabytes of literals.
COMPACT_PLAN_CONF = {
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.debug.maxToStringFields": "1",
}


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. `pieces[i]` holds the bytes of token `i`, whose id is also its merge rank."""

    pieces: tuple[bytes | None, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not {bytes([byte]) for byte in range(256)} <= set(self.pieces):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        if len(self.pieces) > MAX_TOKENS:
            raise ValueError(f"A vocabulary may have at most {MAX_TOKENS} tokens")

    @classmethod
    def read(
        cls, filename: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64 piece and its rank per line. `directory` defaults to `$TOKENIZER_DIR`."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
        ) as lines:
            by_rank = {
                int(rank): base64.b64decode(piece)
                for piece, rank in filter(None, map(bytes.split, lines))
            }
        return cls(
            tuple(by_rank.get(rank) for rank in range(max(by_rank) + 1)), pattern
        )

    def ranks(self) -> dict[bytes, int]:
        return {piece: rank for rank, piece in enumerate(self.pieces) if piece}

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """Map each mergeable pair of token ids to its rank.

        If a token is produced, no earlier merge crossed its boundaries, so its bytes merge as they would in isolation.
        Of all the ways to split the token into a pair, only the one reached that way can ever occur.
        """
        ranks, merges = self.ranks(), {}
        for piece in [piece for piece in ranks if len(piece) > 1]:
            rank = ranks.pop(piece)
            if len(ids := _merge_with_heap(piece, ranks)) == 2:
                merges[ids[0], ids[1]] = rank
            ranks[piece] = rank
        return merges


def encode(
    documents: DataFrame, vocabulary: Vocabulary, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Tokenize each row's full text into a `token_ids` column. Null or empty text yields an empty array.

    A word that is itself a token gets that id. Otherwise, the adjacent pair with the lowest rank is merged repeatedly,
    leftmost first, until no mergeable pair remains. There are no special tokens. Every row is encoded regardless of
    its id, and invalid UTF-8 is treated as U+FFFD. `common_words` limits the size of the broadcast word cache and
    does not affect the result.
    """
    common_df = _find_common_words(documents, vocabulary.pattern, common_words)
    with session_settings(documents.sparkSession, COMPACT_PLAN_CONF):
        encoded_words = common_df.select(
            "word", encode_word(col("word"), vocabulary).alias("ids")
        ).toArrow()

    parts_col = temp_column_name("parts")
    part_ids = transform(
        parts_col,
        lambda part: coalesce(part["ids"], encode_word(part["rare_word"], vocabulary)),
    )
    parts = _split_at_rare_words(
        documents.sparkSession, col("text"), vocabulary, encoded_words
    )
    return (
        documents.withColumn(parts_col, parts)
        .withColumn("token_ids", flatten(part_ids))
        .drop(parts_col)
    )


def materialize_tokenized(df: DataFrame) -> DataFrame:
    """Materialize encoded or decoded rows to keep the vocabulary literals out of downstream query plans."""
    with session_settings(df.sparkSession, COMPACT_PLAN_CONF):
        return materialize(df)


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, skipping null and out-of-vocabulary ids. A null array yields null."""
    return _concat_token_bytes(token_ids, vocabulary.pieces)


def pack_ids(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Pack token ids as little-endian uint32 values, the format that training jobs memory-map."""
    return _concat_token_bytes(
        token_ids,
        [rank.to_bytes(4, "little") for rank in range(len(vocabulary.pieces))],
    )


def encode_word(word: Column, vocabulary: Vocabulary) -> Column:
    """Apply BPE merges to a binary word of 1 to `MAX_FOLD_BYTES` bytes and return its token ids.

    The accumulator holds one integer per current token, packing the rank of its merge with the next token, its
    position, its id and the next token's id. The minimum value is therefore the next merge to apply, and only its
    two neighbours need to be reranked.
    """
    ranks = vocabulary.ranks()
    layout = _PairLayout(len(vocabulary.pieces).bit_length())
    byte_merges = {
        ids: rank
        for ids, rank in vocabulary.merges.items()
        if len(vocabulary.pieces[rank]) == 2
    }
    get_rank = _build_merge_lookup(vocabulary.merges, layout)
    get_byte_pair_rank = _build_merge_lookup(byte_merges, layout)
    byte_ids = _large_literal(
        [ranks[bytes([byte])] for byte in range(256)], "array<bigint>"
    )

    def apply_merge(pairs: Column, best: Column, merge_pos: Column) -> Column:
        def update_pair(pair: Column, pos: Column) -> Column:
            ids = when(
                pos == merge_pos, layout.ids(layout.rank(best), layout.right(pair))
            ).otherwise(layout.ids(layout.left(pair), layout.rank(best)))
            reranked = _let(ids, lambda ids: layout.pack(get_rank(ids), pos, ids))
            return (
                when(pos > merge_pos, pair - layout.one_place)
                .when(pos < merge_pos - 1, pair)
                .otherwise(reranked)
            )

        return transform(array_remove(pairs, best), update_pair)

    def merge_best_pair(pairs: Column, _: Column) -> Column:
        def merge_if_ranked(best: Column) -> Column:
            merged = _let(
                layout.place(best),
                lambda merge_pos: apply_merge(pairs, best, merge_pos),
            )
            return when(layout.rank(best) == layout.nothing, pairs).otherwise(merged)

        return _let(array_min(pairs), merge_if_ranked)

    def apply_all_merges(ids: Column) -> Column:
        id_pairs = transform(
            ids,
            lambda left, pos: layout.ids(left, nvl(get(ids, pos + 1), layout.nothing)),
        )
        pairs = transform(
            id_pairs, lambda ids, pos: layout.pack(get_byte_pair_rank(ids), pos, ids)
        )
        return transform(
            aggregate(ids, pairs, merge_best_pair),
            lambda pair: layout.left(pair).cast("int"),
        )

    chars = F.split(F.decode(word, "ISO-8859-1"), "")
    return _let(
        transform(chars, lambda char: byte_ids[F.ascii(char)]), apply_all_merges
    )


@dataclass(frozen=True)
class _PairLayout:
    """Pack a rank, a position and two token ids into 63 bits. An all-ones rank or id means no merge or no token."""

    id_bits: int

    @property
    def nothing(self) -> Column:
        return lit((1 << self.id_bits) - 1).cast("bigint")

    @property
    def one_place(self) -> int:
        return 1 << 2 * self.id_bits

    def ids(self, left: Column, right: Column) -> Column:
        return shiftleft(left, self.id_bits).bitwiseOR(right)

    def pack(self, rank: Column, pos: Column, ids: Column) -> Column:
        return shiftleft(
            shiftleft(rank, POSITION_BITS).bitwiseOR(pos), 2 * self.id_bits
        ).bitwiseOR(ids)

    def rank(self, pair: Column) -> Column:
        return shiftright(pair, POSITION_BITS + 2 * self.id_bits)

    def place(self, pair: Column) -> Column:
        return (
            shiftright(pair, 2 * self.id_bits)
            .bitwiseAND(MAX_FOLD_BYTES - 1)
            .cast("int")
        )

    def left(self, pair: Column) -> Column:
        return shiftright(pair, self.id_bits).bitwiseAND(self.nothing)

    def right(self, pair: Column) -> Column:
        return pair.bitwiseAND(self.nothing)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it on every reference."""
    return transform(array(value), body)[0]


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal by sending it to the JVM as one JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def _build_merge_lookup(
    merges: dict[tuple[int, int], int], layout: _PairLayout
) -> Callable[[Column], Column]:
    """Return a function that maps a packed id pair to its merge rank, or to `layout.nothing` if it has none.

    Spark map lookups are linear scans, so the literal is an array of small maps, indexed by key modulo bucket count.
    """
    buckets: list[dict[int, int]] = [
        {} for _ in range(len(merges) // MERGES_PER_MAP | 1)
    ]
    for (left, right), rank in merges.items():
        ids = left << layout.id_bits | right
        buckets[ids % len(buckets)][ids] = rank
    rank_map = _large_literal(buckets, "array<map<string, bigint>>").cast(
        "array<map<bigint, bigint>>"
    )
    return lambda ids: coalesce(rank_map[ids % len(buckets)][ids], layout.nothing)


def _concat_token_bytes(ids: Column, pieces: Sequence[bytes | None]) -> Column:
    """Concatenate the pieces for `ids`. `array_join` only accepts strings, but the cast preserves the raw bytes."""
    table = _large_literal(
        [base64.b64encode(piece or b"").decode() for piece in pieces], "array<binary>"
    )
    return array_join(
        transform(ids, lambda token: get(table, token)).cast("array<string>"), ""
    ).cast("binary")


def _find_common_words(documents: DataFrame, pattern: str, limit: int) -> DataFrame:
    """Return up to `limit` of the most frequently repeated short words, materialized as one file per task."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            texts for batch in batches for texts in iter_text_slices(batch["text"])
        )
        count_batches: list[pa.RecordBatch] = []
        for texts in slices:
            words, counts = split_words(texts, pattern).values.value_counts().flatten()
            count_batches.append(
                pa.record_batch({"word": words.cast(pa.binary()), "n": counts})
            )
            if sum(map(len, count_batches[1:])) >= WORD_COUNT_BATCH_SIZE:
                count_batches = [_merge_word_counts(count_batches)]
            if len(count_batches[0]) >= WORD_COUNT_BATCH_SIZE:
                yield count_batches.pop(0)
        if count_batches:
            yield _merge_word_counts(count_batches)

    partial_counts = documents.select("text").mapInArrow(
        count_words, "word binary, n bigint"
    )
    totals = (
        partial_counts.filter(length("word") <= MAX_COMMON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    repeated_words = materialize(totals.filter(col("n") > 1))

    # Find the lowest count threshold that keeps at most `limit` words. The histogram is small enough to collect.
    min_count, num_words = None, 0
    for count, words_with_count in sorted(
        repeated_words.groupBy("n").count().collect(), reverse=True
    ):
        if (num_words := num_words + words_with_count) <= limit:
            min_count = count
    num_partitions = documents.sparkSession.sparkContext.defaultParallelism
    return materialize(
        repeated_words.filter(col("n") >= lit(min_count))
        .select("word")
        .repartition(num_partitions)
    )


def _merge_word_counts(count_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge batches of partial counts into one, summing `n` per `word`."""
    combined = pa.Table.from_batches(count_batches)
    words = combined["word"].combine_chunks().dictionary_encode()
    totals = np.zeros(len(words.dictionary), np.int64)
    np.add.at(totals, words.indices.to_numpy(), combined["n"].to_numpy())
    return pa.record_batch({"word": words.dictionary, "n": totals})


def _split_at_rare_words(
    spark: SparkSession, text: Column, vocabulary: Vocabulary, encoded_words: pa.Table
) -> Column:
    """Split text into parts, each holding either the `ids` of consecutive cached words or a `rare_word` to encode."""
    broadcast_cache = spark.sparkContext.broadcast(
        _WordCache(vocabulary, encoded_words)
    )

    @arrow_udf("array<struct<ids: array<int>, rare_word: binary>>")
    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(broadcast_cache.value.split, iter_text_slices(texts))

    return split(text)


class _WordCache:
    """A cache of token ids for pre-encoded words and single-token words."""

    def __init__(self, vocabulary: Vocabulary, encoded_words: pa.Table) -> None:
        self.ranks = vocabulary.ranks()
        self.pattern = vocabulary.pattern
        pq.write_table(
            encoded_words, sink := pa.BufferOutputStream(), compression="zstd"
        )
        self.packed = sink.getvalue().to_pybytes()

    @cached_property
    def table(self) -> tuple[dict[bytes, int], pa.ListArray]:
        """Return the word-to-index map and token ids per index (empty at 0), deserialized lazily on each worker."""
        encoded_words = pq.ParquetFile(pa.BufferReader(self.packed)).read(
            use_threads=False
        )
        words = chain((word.as_py() for word in encoded_words["word"]), self.ranks)
        empty = [[]]
        tokens = [[rank] for rank in self.ranks.values()]
        ids = pa.chunked_array(
            [empty, *encoded_words["ids"].chunks, tokens], encoded_words["ids"].type
        ).combine_chunks()
        return {word: index for index, word in enumerate(words, 1)}, ids

    def split(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        word_to_index, cached_ids = self.table
        words_per_text = split_words(texts, self.pattern)
        words = words_per_text.values.dictionary_encode()
        text_offsets = words_per_text.offsets.to_numpy()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        codes = words.indices.to_numpy()
        cache_indices = np.fromiter(
            map(word_to_index.get, distinct, repeat(0)), np.int32, len(distinct)
        ).take(codes)
        miss_positions = np.flatnonzero(cache_indices == 0)
        word_ids = cached_ids.take(cache_indices)
        boundaries = np.unique(
            np.concatenate([text_offsets, miss_positions, miss_positions + 1])
        )
        runs = to_ragged_list_array(
            np.diff(word_ids.offsets.to_numpy()[boundaries]), word_ids.flatten()
        )

        rare_words = distinct[codes[miss_positions]].tolist()
        fallback_words = {
            word for word in rare_words if not 0 < len(word) <= MAX_FOLD_BYTES
        }
        fallback_ids = {
            word: _merge_with_heap(word, self.ranks) for word in fallback_words
        }
        ids = pa.concat_arrays(
            [runs, pa.array(map(fallback_ids.get, rare_words), runs.type)]
        )
        words_to_encode = pa.array([None] * len(runs) + rare_words, pa.binary())
        # Replace each rare word's empty placeholder run with the word itself.
        part_order = np.arange(len(runs))
        part_order[boundaries.searchsorted(miss_positions)] = len(runs) + np.arange(
            len(miss_positions)
        )
        parts = pa.StructArray.from_arrays(
            [ids, words_to_encode], ["ids", "rare_word"]
        ).take(part_order)
        return to_ragged_list_array(
            np.diff(boundaries.searchsorted(text_offsets)), parts
        )


def _merge_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode like `encode_word`, in O(n log n). Pieces are indexed by start offset; `ends` is 0 once merged away."""
    ends = list(range(1, len(word) + 2))
    prev_starts = list(range(-1, len(word)))
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int) -> None:
        if (
            start >= 0
            and ends[start] < len(word)
            and (pair := word[start : ends[ends[start]]]) in ranks
        ):
            heapq.heappush(heap, (ranks[pair], start, start + len(pair)))

    for start in range(len(word)):
        push_candidate(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        if (middle := ends[start]) and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends[:-1]) if end]
