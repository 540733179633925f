"""NumPy helpers for ragged arrays, stored as a flat values array plus segment offsets.

Segment i is ``values[offsets[i]:offsets[i + 1]]``, matching Arrow's memory layout.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: an odd number whose multiples spread evenly over all 64 bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the ``lengths`` of consecutive segments to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each segment; empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative ``keys`` in ascending order."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    # Sorting packed (key, index) values is several times faster than argsort.
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1


def range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:end]`` for each range; 0 for empty ranges."""
    minima = np.zeros(len(starts), values.dtype)
    sizes, width = ends - starts, 1
    pending = np.flatnonzero(sizes > 0)
    while len(pending):
        covered = sizes[pending] <= 2 * width
        ready = pending[covered]
        pending = pending[~covered]
        minima[ready] = np.minimum(values[starts[ready]], values[ends[ready] - width])
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return minima


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded uint64 at each byte offset, up to eight offsets past the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 9, "<u8", padded, strides=1)


def batch_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Batch whole segments, up to ``max_size`` values each; a larger segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so any of the output bits serve as a hash."""
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def unpack(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and offsets of a string or binary column with no nulls."""
    if len(column) == 0:
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the bytes of one segment per row."""
    values = np.ascontiguousarray(values)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one segment per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
