"""NumPy array hashing and packing helpers for use in executor tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
CHUNK_BYTES = 2**18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.astype(np.uint64) + GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of ``data[start:end]`` for each span of a byte array."""
    words = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        mix64(lengths) ^ (words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_tail_words = (lengths[long_spans] - 1) // 8
        span = np.repeat(long_spans, n_tail_words)
        offset = 8 * (positions_in_run(n_tail_words) + 1)
        tail = (
            words[starts[span] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail ^ mix64(-offset)), run_offsets(n_tail_words)[:-1]
        )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, indexed by its start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[offset : offset + n_windows]
    return mix64(windows)


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_run(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given consecutive run lengths."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run containing each element, given consecutive run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def look_up(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: int
) -> np.ndarray:
    """Return the value for each query key, or ``default`` if absent. ``keys`` must be sorted."""
    if not len(keys):
        return np.full(len(queries), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the slices of ``values`` between consecutive ``offsets`` into an Arrow binary array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a non-null binary column into a flat array of values and per-row value counts."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return (
        values,
        pc.binary_length(column).to_numpy().astype(np.int64) // values.itemsize,
    )


def iter_chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start_row, chunk)`` slices of a text column, sized to fit in the CPU cache."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        run_start_mask(run_offsets(sizes)[:-1] // CHUNK_BYTES)
    ).tolist() or [0]
    for start, end in zip(starts, [*starts[1:], len(column)], strict=True):
        yield start, column[start:end]
