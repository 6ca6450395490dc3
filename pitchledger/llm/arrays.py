"""Shared NumPy and Arrow helpers that run on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

Batches = Iterator[pa.RecordBatch]
SPACE = ord(" ")


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive items into slices totalling about `target_size`. Items are never split."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def slice_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Split batches by the byte size of `column` to limit how much a task unpacks at once."""
    for batch in batches:
        for row_slice in chunk_slices(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]
            # Arrow's memory pool would otherwise retain memory allocated for the previous slice.
            pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def unpack(
    values: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow binary array without nulls to a flat NumPy array and per-value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    flat_values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def pack(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and offsets (the inverse of `unpack`)."""
    byte_offsets = (offsets * flat_values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(flat_values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with `starts[i] <= j < ends[i]`, in ascending order."""
    range_idx = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        range_idx,
        np.arange(len(range_idx))
        + (starts - sizes_to_offsets(ends - starts)[:-1])[range_idx],
    )


def find_matching_indices(
    sorted_keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with `probe_keys[i] == sorted_keys[j]`, using binary search."""
    return expand_ranges(
        sorted_keys.searchsorted(probe_keys, "left"),
        sorted_keys.searchsorted(probe_keys, "right"),
    )
