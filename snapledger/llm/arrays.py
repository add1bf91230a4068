"""NumPy helpers for vectorized operations on ragged arrays (many short lists) within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges `start .. start + size - 1` into (range indices, values)."""
    offsets = sizes_to_offsets(sizes)
    range_idx = parent_indices(offsets)
    return range_idx, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_idx]


def bounded_slices(sizes: np.ndarray, max_total: int) -> Iterator[slice]:
    """Split `sizes` into consecutive slices that sum to at most `max_total` or hold one element."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_total, side="right")) - 1
        )
        stop = max(max_stop, start + 1)
        yield slice(start, stop)
        start = stop


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each Arrow list, or 0 for a null list."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def to_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array, **options
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, **options)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def compress_int64(values: np.ndarray) -> bytes:
    """Compress 64-bit integers with zstd, byte-shuffling first so small values compress well."""
    byte_planes = values.ravel().view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def decompress_int64(compressed: bytes) -> np.ndarray:
    byte_planes = pa.decompress(
        compressed[8:], int.from_bytes(compressed[:8], "little"), "zstd"
    )
    return np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.ravel().view(np.int64)


def encode_varints(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Encode int64 lists as little-endian base-128 varints. The high bit marks the last byte."""
    values = values.astype(np.uint64)
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    starts = sizes_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        data[positions] = values & 127
        pending = np.flatnonzero(values > 127)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    data[starts[1:] - 1] |= 128
    buffers = [None, pa.py_buffer(starts[offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def decode_varints(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` back into (offsets, values)."""
    chunks = encoded.to_pylist()
    data = np.frombuffer(b"".join(chunks), np.uint8)
    ends = np.flatnonzero(data > 127)
    values = (data[ends] & 127).astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] <= 127)
    lookback = 1
    while len(pending):
        positions = ends[pending] - lookback
        values[pending] = values[pending] << 7 | data[positions]
        pending = pending[data[positions - 1] <= 127]
        lookback = lookback + 1
    return (
        np.searchsorted(ends, sizes_to_offsets([len(chunk) for chunk in chunks])),
        values,
    )
