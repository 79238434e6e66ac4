"""Vectorized tokenization and word hashing for batches of texts, without a Python object per word."""

from typing import NamedTuple

import numpy as np

# The two multipliers of the SplitMix64 finaliser, and the 64-bit golden ratio.
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """The byte range of every word in a text buffer, and each text's offsets into the word arrays."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def byte_membership_table(members: bytes) -> np.ndarray:
    """Return a boolean lookup table marking which byte values are in `members`."""
    return np.isin(np.arange(256), list(members))


def find_words(word_mask: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    """Return the maximal runs of true values in `word_mask`, split at text boundaries."""
    padded_mask = np.concatenate([[False], word_mask, [False]])
    is_continuation = padded_mask[:-1] & padded_mask[1:]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(padded_mask[1:] ^ is_continuation)
    return WordSpans(
        starts,
        np.flatnonzero(padded_mask[:-1] ^ is_continuation),
        np.searchsorted(starts, text_offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(left * GOLDEN_RATIO + right)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of all bytes in each non-empty range, read in eight-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_indices] - 1) >> 3
    first_chunk_indices = np.cumsum(extra_chunk_counts) - extra_chunk_counts
    range_ids = np.repeat(long_indices, extra_chunk_counts)
    offsets = 8 * (
        np.arange(len(range_ids))
        - np.repeat(first_chunk_indices, extra_chunk_counts)
        + 1
    )
    chunks = (
        uint64_view[starts[range_ids] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
    )
    hashes[long_indices] += np.add.reduceat(
        chain(offsets.astype(np.uint64), chunks), first_chunk_indices
    )
    return hashes
