"""Moving between Arrow columns and NumPy arrays inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix of doubles."""
    return np.asarray(pc.list_flatten(lists), dtype=np.float64).reshape(
        len(lists), width
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_ragged_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def to_ragged_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """`values` cut into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_binary_array(texts: pa.Array) -> pa.LargeBinaryArray:
    """The texts' UTF-8 bytes, with nulls as empty."""
    data = texts.cast(pa.large_binary())
    return data.fill_null(b"") if data.null_count else data


def get_buffer_and_offsets(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts as one array, not copied, and each text's offsets in it."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[pa.LargeBinaryArray]:
    """Consecutive runs of whole texts of about `limit` bytes, which keep a kernel's working arrays small."""
    texts = to_binary_array(texts)
    _, offsets = get_buffer_and_offsets(texts)
    cuts = [0, *(np.flatnonzero(np.diff(offsets[:-1] // limit)) + 1), len(texts)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        yield texts[start:end]


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of `values` between each two consecutive offsets, the last of which is their end."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Non-zero rows scaled to length one. Dividing by the largest entry first keeps the squares in range."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
