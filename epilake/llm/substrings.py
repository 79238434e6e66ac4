"""Passage-level deduplication using sliding windows of sentences (based on Raffel et al., JMLR 2020)."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    rank,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_digest

from epilake.functions.arithmetic import coalesce_zero
from epilake.llm.arrays import to_binary_array, lengths_to_offsets
from epilake.llm.frames import join_lookup, temp_column_name
from epilake.workspace import materialize

# A sentence ends at a newline, a terminator before whitespace, or a full-width terminator, plus trailing whitespace.
SENTENCE_END = re.compile(r"""[.!?\n。！？](?:(?<=[\n。！？])|["'”’»)\]]*+(?=\s))\s*""")
SPAN_SCHEMA = "doc_id bigint, document bigint, hash bigint, first int, last int"
REMOVAL_RESULT_TYPE = (
    "struct<text: binary, removed: array<struct<start: int, end: int>>, sentences: int>"
)


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds at which a span of consecutive sentences is unlikely to repeat by chance.

    A span qualifies with at least `sentences` sentences and `min_chars` characters, which excludes "Yes. No. Maybe.",
    or at least `long_chars` characters in any number of sentences, which covers passages with little punctuation.
    """

    sentences: int = 3
    min_chars: int = 100
    long_chars: int = 120

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_chars, self.long_chars) < 1:
            raise ValueError("A span needs at least one sentence and one character")


def remove_repeated_spans(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove every sentence in a span that qualifies under `rule` and duplicates an earlier span.

    Spans are ordered by `doc_id`, then by position in the document. Null ids sort last, and different texts with
    the same id are ordered by hash. Rows with the same id and text are treated as one document and get the same
    result. Sentences are matched exactly using 64-bit hashes, ignoring leading and trailing whitespace.

    Returns every row with deduplicated `text` (nulls are preserved), `removed_sentences`, and `removed_spans`: the
    `start` and exclusive `end` of each removed range, in code points of the original. Texts are shuffled at most once.
    """
    document_key = xxhash64("doc_id", "text")
    texts = documents.select(
        col("doc_id").cast("bigint"), document_key.alias("document"), "text"
    )
    spans = materialize(
        texts.mapInArrow(partial(_extract_spans, rule=rule), SPAN_SCHEMA)
    )
    duplicate_spans = materialize(
        _find_duplicate_spans(spans)
        .groupBy("document")
        .agg(collect_set(struct("first", "last")).alias("runs"))
    )

    spans_col = temp_column_name("runs")
    result_col = temp_column_name("cut")
    joined = join_lookup(
        documents,
        duplicate_spans.withColumnRenamed("runs", spans_col),
        {"document": document_key},
    )
    affected_text = when(col(spans_col).isNotNull(), col("text"))
    return (
        joined.withColumn(result_col, _remove_spans(affected_text, col(spans_col)))
        .withColumns(
            {
                "text": coalesce(col(result_col)["text"].cast("string"), "text"),
                "removed_sentences": coalesce_zero(col(result_col)["sentences"]),
                "removed_spans": coalesce(col(result_col)["removed"], array()),
            }
        )
        .drop(spans_col, result_col)
    )


def split_sentences(text: str) -> tuple[list[int], list[str]]:
    """Return the sentence boundary offsets, from zero to the text length, and the whitespace-stripped sentences."""
    content_start = len(text) - len(text.lstrip())
    if content_start == len(text):
        return [0], []
    offsets = [
        0,
        *(match.end() for match in SENTENCE_END.finditer(text, content_start)),
    ]
    if offsets[-1] < len(text):
        offsets.append(len(text))
    return offsets, [
        text[start:end].strip()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return spans that duplicate an earlier span, either within their batch (null hash) or across batches.

    A single shuffle on the hash groups occurrences across the corpus. Each batch contributes only its first
    occurrence, which limits skew: even a passage shared by a third of all documents shuffles one row per batch.
    """
    hash_window = Window.partitionBy("hash").orderBy(
        asc_nulls_last("doc_id"), "document", "first"
    )
    ranked = spans.where(col("hash").isNotNull()).withColumn(
        "rank", rank().over(hash_window)
    )
    return spans.where(col("hash").isNull()).union(
        ranked.where(col("rank") > 1).drop("rank")
    )


def _extract_spans(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of each text. Duplicates of an earlier span in the same batch are marked with a null `hash`."""
    for batch in batches:
        sorted_batch = batch.sort_by(
            [("doc_id", "ascending"), ("document", "ascending")]
        )
        texts = sorted_batch.take(
            np.sort(np.unique(sorted_batch["document"], return_index=True)[1])
        )
        doc_spans = [
            _hash_spans(split_sentences(_decode_utf8(text))[1], rule)
            for text in to_binary_array(texts["text"])
        ]
        hashes, first, last = (
            np.concatenate(field) for field in zip(*doc_spans, strict=True)
        )
        doc_keys = texts.drop_columns("text").take(
            np.repeat(np.arange(len(doc_spans)), [len(spans[0]) for spans in doc_spans])
        )
        masked_hashes = pa.array(hashes, mask=pd.Index(hashes).duplicated())
        yield doc_keys.append_column("hash", masked_hashes).append_column(
            "first", first
        ).append_column("last", last)


def _hash_spans(
    sentences: list[str], rule: SpanRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the shortest qualifying span starting at each sentence and the shortest ending at each sentence.

    Returns each span's hash and its first and last sentence indices. Together these spans cover every longer
    qualifying span, so a duplicate passage is removed in full.
    """
    count = len(sentences)
    char_offsets = lengths_to_offsets(np.fromiter(map(len, sentences), np.int64, count))
    boundaries = np.arange(count + 1)
    ends = np.minimum(
        np.maximum(
            boundaries + rule.sentences,
            char_offsets.searchsorted(char_offsets + rule.min_chars),
        ),
        char_offsets.searchsorted(char_offsets + rule.long_chars),
    )
    starts = ends.searchsorted(boundaries, "right") - 1
    forward_keys = (boundaries * (count + 1) + ends)[ends <= count]
    backward_keys = (starts * (count + 1) + boundaries)[starts >= 0]
    starts, ends = np.divmod(np.union1d(forward_keys, backward_keys), count + 1)

    digests = b"".join(
        [xxh3_64_digest(_encode_utf8(sentence)) for sentence in sentences]
    )
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    hashes = b"".join(
        [xxh3_64_digest(digests[8 * start : 8 * end]) for start, end in spans]
    )
    return (
        np.frombuffer(hashes, np.int64),
        starts.astype(np.int32),
        (ends - 1).astype(np.int32),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    @arrow_udf(REMOVAL_RESULT_TYPE)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        removed_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        results = (
            (
                _remove_spans_from_text(_decode_utf8(text), text_spans.as_py())
                if text_spans.is_valid
                else None
            )
            for text, text_spans in zip(to_binary_array(texts), spans, strict=True)
        )
        return pa.array(
            results,
            pa.struct(
                {"text": pa.binary(), "removed": removed_type, "sentences": pa.int32()}
            ),
        )

    return remove_spans_udf(text, spans)


def _remove_spans_from_text(text: str, spans: list[dict[str, int]]) -> dict:
    offsets, _ = split_sentences(text)
    is_removed = np.zeros(len(offsets) + 1, bool)
    for span in spans:
        is_removed[span["first"] + 1 : span["last"] + 2] = True
    boundaries = [
        offsets[index] for index in np.flatnonzero(is_removed[1:] != is_removed[:-1])
    ]
    retained_ranges = zip(
        [0, *boundaries[1::2]], [*boundaries[::2], len(text)], strict=True
    )
    return {
        "text": _encode_utf8(
            "".join(text[start:end] for start, end in retained_ranges)
        ),
        "removed": list(zip(boundaries[::2], boundaries[1::2], strict=True)),
        "sentences": int(is_removed.sum()),
    }


def _decode_utf8(text: pa.BinaryScalar) -> str:
    """Decode UTF-8 losslessly, since Spark strings may contain invalid bytes that must round-trip unchanged."""
    return text.as_py().decode("utf-8", "surrogateescape")


def _encode_utf8(text: str) -> bytes:
    return text.encode("utf-8", "surrogateescape")
