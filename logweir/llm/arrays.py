"""NumPy views of Arrow columns for vectorized batch processing.

Variable-length lists are stored flattened: segment `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def distinct_per_item(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each segment's distinct values in ascending order, with their offsets and counts."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return (
        sorted_values[boundaries[:-1]],
        np.searchsorted(boundaries, offsets),
        np.diff(boundaries),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def as_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_strings(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string column, treating nulls as empty strings."""
    _, offsets, data = (
        binary := as_contiguous_array(texts).cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    bounds = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list column, treating nulls as empty lists."""
    lists = as_contiguous_array(lists)
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    values = as_contiguous_array(vectors).flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return build_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def slice_by_size(lengths: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices of items whose lengths sum to about `chunk_size`, never splitting an item."""
    chunk_ids = lengths_to_offsets(lengths)[:-1] // chunk_size
    return (slice(*bounds) for bounds in pairwise(run_offsets(chunk_ids).tolist()))


def chunk_slices(items: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Yield slices of about `chunk_size` bytes (for strings) or elements (for lists)."""
    length_func = (
        pc.list_value_length if pa.types.is_list(items.type) else pc.binary_length
    )
    return slice_by_size(length_func(items).fill_null(0).to_numpy(), chunk_size)


def map_chunks(
    func: Callable[[pa.Array], pa.Array], items: pa.Array, chunk_size: int
) -> pa.Array:
    """Apply `func` in chunks so its memory usage is independent of Spark's batch size."""
    results = [func(items[chunk]) for chunk in chunk_slices(items, chunk_size)]
    # Workers are reused, and Arrow's pool would otherwise retain memory that later tasks need.
    pa.default_memory_pool().release_unused()
    return pa.concat_arrays(results) if results else func(items)
