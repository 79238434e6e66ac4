"""Pre-tokenization: split texts into words that a byte-level tokenizer encodes independently."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from epilake.llm.arrays import get_buffer_and_offsets, to_ragged_list_array

# The pre-tokenization pattern used to build the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
OTHER, LETTER, NUMBER, BLANK = range(4)


def split_words(texts: pa.LargeBinaryArray, pattern: str) -> pa.ListArray:
    """Return the matches of `pattern` in each text as UTF-8 bytes. Invalid UTF-8 is replaced with U+FFFD.

    `SPLIT_PATTERN` uses a vectorized fast path that avoids creating a Python object per word: its matches cover the
    whole text, and adjacent characters determine their boundaries. Other patterns are matched one text at a time.
    """
    texts = _to_valid_utf8(texts)
    if pattern != SPLIT_PATTERN:
        splitter = regex.compile(pattern)
        matches = [
            splitter.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        return pa.array(matches, pa.list_(pa.large_binary()))
    data, text_offsets = get_buffer_and_offsets(texts.cast(pa.large_binary()))
    word_offsets = _word_offsets(data, text_offsets)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return to_ragged_list_array(np.diff(word_offsets.searchsorted(text_offsets)), words)


def _to_valid_utf8(texts: pa.LargeBinaryArray) -> pa.LargeStringArray:
    try:
        return texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()],
            pa.large_string(),
        )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each `SPLIT_PATTERN` match in the concatenated texts, plus the final end offset."""
    char_classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_word_start = is_text_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word: a space prefixes the word, any other is its own match.
    whitespace_indices = np.flatnonzero(
        (char_classes == BLANK) & is_word_start[1:] & ~is_text_boundary[1:]
    )
    is_word_start[whitespace_indices + 1] = data[whitespace_indices] != ord(" ")
    while (is_continuation := _is_continuation_byte(data[whitespace_indices])).any():
        whitespace_indices -= is_continuation
    is_word_start[whitespace_indices] = True

    # Merge a word-initial apostrophe with a following contraction suffix, and start a new word after the suffix.
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        ends = apostrophes + 1
        for letter in suffix:
            ends = ends[~is_text_boundary[ends]]
            ends = ends[data[ends] == letter] + 1
        is_word_start[ends - len(suffix)], is_word_start[ends] = False, True
    return np.flatnonzero(is_word_start)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the class of the character it belongs to."""
    class_table = _build_char_class_table()
    char_classes = class_table.take(data)
    is_multibyte = data >= 0x80
    multibyte = data[is_multibyte]
    code_points = np.frombuffer(multibyte.tobytes().decode().encode("utf-32-le"), "<u4")
    char_classes[is_multibyte] = class_table.take(code_points).take(
        np.cumsum(~_is_continuation_byte(multibyte)) - 1
    )
    return char_classes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


@cache
def _build_char_class_table() -> np.ndarray:
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    class_table = np.full(len(characters), OTHER, np.uint8)
    for char_class, pattern in {
        LETTER: r"\p{L}+",
        NUMBER: r"\p{N}+",
        BLANK: r"\s+",
    }.items():
        for match in regex.finditer(pattern, characters):
            class_table[match.start() : match.end()] = char_class
    return class_table
