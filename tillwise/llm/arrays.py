"""Ragged array utilities and vectorized hashing for numpy.

A ragged array (a list of lists) is stored as flat ``values`` plus the offsets in ``bounds``:
list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

# The odd integer nearest to 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to bounds (cumulative offsets starting at 0)."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``lengths[i]`` consecutive integers starting at ``starts[i]``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def list_sums(values: np.ndarray, bounds: np.ndarray, dtype=None) -> np.ndarray:
    """Sum each list along the last axis. Empty lists sum to 0."""
    non_empty = bounds[:-1] < bounds[1:]
    non_empty_sums = np.add.reduceat(
        values, bounds[:-1][non_empty], axis=-1, dtype=dtype
    )
    sums = np.zeros((*values.shape[:-1], len(non_empty)), non_empty_sums.dtype)
    sums[..., non_empty] = non_empty_sums
    return sums


def run_start_mask(values: np.ndarray, bounds: np.ndarray | None = None) -> np.ndarray:
    """Return a mask of the values that differ from the previous value or start a list."""
    is_start = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:-1])
    if bounds is not None:
        is_start[bounds] = True
    return is_start[:-1]


def sorted_unique_per_list(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and bounds."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    unique_indices = np.flatnonzero(run_start_mask(values, bounds))
    return values[unique_indices], np.searchsorted(unique_indices, bounds)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-based code for each value and the index of each code's first occurrence."""
    codes = pd.factorize(values)[0]
    return codes, np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))


def first_occurrence_mask(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each hash within its list."""
    return ~pd.Index(
        hashes + parent_indices(bounds).view(np.uint64) * GOLDEN_GAMMA
    ).duplicated()


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_block(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return blocks[positions] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")

    lengths = ends - starts
    hashes = mix64(read_block(starts, lengths))
    hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
    long_ranges = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_ranges] - 1) // 8
    offsets = 8 * ranges(1, tail_block_counts)
    idx = np.repeat(long_ranges, tail_block_counts)
    tail_hashes = mix64(
        read_block(starts[idx] + offsets, lengths[idx] - offsets) ^ mix64(offsets)
    )
    hashes[long_ranges] += list_sums(tail_hashes, lengths_to_bounds(tail_block_counts))
    return hashes


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each list into a binary value to avoid per-element serialization in Spark."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and bounds. Nulls become empty lists."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def null_where_not(keep_mask: np.ndarray | pa.Array, values: pa.Array) -> pa.Array:
    """Replace values with null where ``keep_mask`` is false."""
    return values.take(pa.array(np.arange(len(values)), mask=~np.asarray(keep_mask)))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
