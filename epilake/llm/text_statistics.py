"""Language-agnostic document statistics that distinguish prose from menus, all-caps text, noise and repetition."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from epilake.llm.arrays import (
    to_list_array,
    get_buffer_and_offsets,
    segment_sums,
    iter_text_slices,
)
from epilake.llm.words import (
    WordSpans,
    byte_membership_table,
    chain,
    find_words,
    hash_ranges,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "control_share",
    "space_share",
    "non_ascii_share",
    "short_word_share",
    "long_word_share",
    "capitalised_word_share",
    "sentence_end_share",
    "unfinished_line_share",
    "repeated_word_share",
    "stutter_share",
    "repeated_pair_share",
    "repeated_line_share",
)

PUNCTUATION = ".,;:?'\"()-"
SYMBOLS = "".join(
    character for character in string.punctuation if character not in PUNCTUATION
)
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "punctuation": PUNCTUATION.encode(),
    "symbol": SYMBOLS.encode(),
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "space": string.whitespace.encode(),
    "non_ascii": bytes(range(0x80, 0x100)),
}
BYTE_CLASS_TABLE = sum(
    class_id * byte_membership_table(members)
    for class_id, members in enumerate(BYTE_CLASSES.values(), 1)
).astype(np.uint8)
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 25


def text_statistics(text: Column) -> Column:
    """Return the `STATISTICS` of a text as an array column. Null and empty texts yield all zeros."""

    @arrow_udf("array<float>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.concatenate([describe(chunk) for chunk in iter_text_slices(texts)])
        )

    return statistics_udf(text)


def describe(texts: pa.LargeBinaryArray) -> np.ndarray:
    """Compute a matrix with one row of `STATISTICS` per text."""
    data, offsets = get_buffer_and_offsets(texts)
    byte_classes = BYTE_CLASS_TABLE.take(data)
    class_masks = {
        name: byte_classes == class_id for class_id, name in enumerate(BYTE_CLASSES, 1)
    }
    stats = {
        f"{name}_share": _segment_means(mask, offsets)
        for name, mask in class_masks.items()
    }

    words = find_words(~class_masks["space"], offsets)
    lines = find_words((data != 0x0A) & (data != 0x0D), offsets)
    word_lengths = words.ends - words.starts
    hashes = hash_ranges(data, words.starts, words.ends)
    previous_hashes = np.concatenate([np.zeros(1, np.uint64), hashes])
    previous_hashes[words.offsets] = 0
    is_terminator = byte_membership_table(b".!?")
    stats |= {
        "log_words": np.log1p(np.diff(words.offsets)),
        "log_word_length": np.log1p(_segment_means(word_lengths, words.offsets)),
        "log_line_length": np.log1p(
            _segment_means(lines.ends - lines.starts, lines.offsets)
        ),
        "short_word_share": _segment_means(
            word_lengths <= SHORT_WORD_BYTES, words.offsets
        ),
        "long_word_share": _segment_means(
            word_lengths >= LONG_WORD_BYTES, words.offsets
        ),
        "capitalised_word_share": _segment_means(
            class_masks["upper_case"][words.starts], words.offsets
        ),
        "sentence_end_share": _segment_means(
            is_terminator[data[words.ends - 1]], words.offsets
        ),
        "unfinished_line_share": _segment_means(
            ~is_terminator[data[lines.ends - 1]], lines.offsets
        ),
        "repeated_word_share": _duplicate_ratio(hashes, words),
        "stutter_share": _segment_means(hashes == previous_hashes[:-1], words.offsets),
        "repeated_pair_share": _duplicate_ratio(
            chain(previous_hashes[:-1], hashes), words
        ),
        "repeated_line_share": _duplicate_ratio(
            hash_ranges(data, lines.starts, lines.ends), lines
        ),
    }
    return np.column_stack([stats[name] for name in STATISTICS]).astype(np.float32)


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(values, offsets, np.int32) / np.maximum(np.diff(offsets), 1)


def _duplicate_ratio(hashes: np.ndarray, spans: WordSpans) -> np.ndarray:
    """Return the fraction of each text's spans that duplicate an earlier span in the same text."""
    sorted_hashes = hashes.copy()
    for start, end in zip(
        spans.offsets.tolist(), spans.offsets[1:].tolist(), strict=False
    ):
        sorted_hashes[start:end].sort()
    is_duplicate = np.zeros(len(sorted_hashes) + 1, bool)
    is_duplicate[1:-1] = sorted_hashes[1:] == sorted_hashes[:-1]
    is_duplicate[spans.offsets] = False
    return _segment_means(is_duplicate[:-1], spans.offsets)
