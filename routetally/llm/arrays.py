"""Utilities for ragged arrays within a task, stored as a flat values array plus list offsets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def take_lists(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the lists at ``indices``. Arrow copies each list in bulk, not per element."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    _, offsets_buffer, data_buffer = (
        pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        .take(indices)
        .buffers()
    )
    offsets = (
        np.frombuffer(offsets_buffer, np.int64, len(indices) + 1) // values.itemsize
    )
    return np.frombuffer(data_buffer, values.dtype, offsets[-1]), offsets


def reduce_lists(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each list along the first axis with ``ufunc``. Empty lists reduce to zero."""
    non_empty = np.diff(offsets) > 0
    result = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. For integers, sorting is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices whose total size, excluding each slice's last row, is below ``limit``."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective 64-bit SplitMix64 finalizer, using its published constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each list to raw bytes, which Spark transfers much faster than an array column."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`to_binary_array` into values and offsets."""
    lists = column.to_pylist()
    values = np.frombuffer(b"".join(lists), dtype)
    return values, lengths_to_offsets([len(item) for item in lists]) // values.itemsize
