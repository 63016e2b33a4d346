"""NumPy views of Arrow batches and vectorized hashing utilities."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

BATCH_BYTES = 1 << 20

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array and the offsets of its values."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    is_large_type = strings.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets,
        np.int64 if is_large_type else np.int32,
        strings.offset + len(strings) + 1,
    )
    offsets = offsets[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(strings: pa.Array) -> np.ndarray:
    """Return the concatenated Unicode code points of a string array."""
    return np.frombuffer(
        str(to_byte_buffer(strings)[0].data, "utf-8").encode("utf-32-le"), "<u4"
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per ``offsets`` range, without copying ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def column_to_numpy(batch: pa.RecordBatch, col_name: str) -> np.ndarray:
    return batch[col_name].to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def split_batches(
    batches: Iterable[pa.RecordBatch], col_name: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``col_name``, excluding each slice's last value."""
    for batch in batches:
        starts = find_run_starts(to_byte_buffer(batch[col_name])[1][:-1] // max_bytes)
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding past the end of ``data``."""
    return np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string. All strings must be non-empty."""
    data, offsets = to_byte_buffer(strings)
    n_words = (np.diff(offsets) + 7) >> 3
    word_starts = np.repeat(offsets[:-1], n_words) + 8 * concat_ranges(0, n_words)
    remaining_bytes = np.repeat(offsets[1:], n_words) - word_starts
    words = (
        sliding_uint64(data)[word_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return np.add.reduceat(
        mix64(words + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(n_words)[:-1],
    )
