"""NumPy and Arrow helpers for processing data within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_ITEMS = 3 * 2**20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run of rows, returning zero for empty runs."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty]
    )
    return sums


def count_in_runs(indices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the row indices that fall in each run. ``indices`` must be sorted ascending."""
    return np.diff(np.searchsorted(indices, lengths_to_offsets(lengths)))


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each list or the byte length of each string, with zero for nulls."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return lengths.fill_null(0).to_numpy().astype(np.int64)


def flatten_string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and byte lengths of ``strings``, which must have no nulls."""
    if not len(strings):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from ``data``, split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_lists(
    values: np.ndarray | pa.Array,
    lengths: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values, mask=null_mask
    )


def split_into_slices(values: pa.Array, items: int = SLICE_ITEMS) -> Iterator[slice]:
    """Yield row slices of at most ``items`` bytes or list items; an oversized row gets its own."""
    offsets = lengths_to_offsets(get_lengths(values))
    start = 0
    while start < len(values):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + items, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def apply_in_slices(
    func: Callable[..., pa.Array], *columns: pa.Array, items: int = SLICE_ITEMS
) -> pa.Array:
    """Apply ``func`` slice by slice to keep its memory use independent of Spark's batch size."""
    slices = list(split_into_slices(columns[0], items)) or [slice(0, 0)]
    return pa.concat_arrays(
        [func(*(column[rows] for column in columns)) for rows in slices]
    )
