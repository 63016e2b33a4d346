"""Executor-side search over tiles of long lines: prune candidate pairs with sketches, then verify the rest.

The sketches give lower bounds on edit distance, so pruning has no false negatives. Each line stops at its first
match, and tiles return lines rather than pairs. Lines with the same ``home`` group are compared only in that group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from zonepulse.llm.arrays import (
    as_binary,
    to_byte_buffer,
    to_code_points,
    column_to_numpy,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_batches,
)
from zonepulse.llm.edit_distance import pairs_within_edit_distance

_NGRAM_SIZE = 3
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MIN_SKETCH_BITS = 128
_HISTOGRAM_BINS = 32
_SKETCH_BATCH_BYTES = 1 << 16
_SEARCH_BATCH_BYTES = 1 << 22
_PAIRS_PER_BATCH = 1 << 17
_WORDS_PER_BATCH = 1 << 16

MaxEditsFunction = Callable[[int], int]


def sketch_lines(batch: pa.RecordBatch) -> dict:
    """Compute each line's parity ``sketch``, sized at one to two bits per character. Each n-gram flips one bit."""
    sketches = [
        _ngram_parity_sketches(chunk)
        for chunk in split_batches([batch], "line", _SKETCH_BATCH_BYTES)
    ]
    return {
        "id": batch["id"],
        "chars": batch["chars"],
        "sketch": pa.concat_arrays(sketches),
    }


def _ngram_parity_sketches(batch: pa.RecordBatch) -> pa.Array:
    code_points = to_code_points(batch["line"])
    lengths = column_to_numpy(batch, "chars")
    n_bits = np.maximum(np.int64(1) << np.frexp(lengths)[1], _MIN_SKETCH_BITS)
    bit_offsets = lengths_to_offsets(n_bits)
    ngram_hashes = code_points * _NGRAM_HASH_MULTIPLIER
    for shift in range(1, _NGRAM_SIZE):
        ngram_hashes[:-shift] += code_points[shift:]
        ngram_hashes *= _NGRAM_HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> 16
    bit_indices = (ngram_hashes & np.repeat(n_bits - 1, lengths)) + np.repeat(
        bit_offsets[:-1], lengths
    )
    for offset_from_end in range(1, _NGRAM_SIZE):
        bit_indices[np.cumsum(lengths) - offset_from_end] = bit_offsets[-1]
    flip_counts = np.bincount(bit_indices)[:-1].astype(np.uint8)
    return as_binary(np.packbits(flip_counts & 1), bit_offsets // 8)


def _char_histograms(batch: pa.RecordBatch) -> np.ndarray:
    """Return each line's binned character counts, modulo 256. One edit changes the counts by at most 2 in total."""
    bin_offsets = np.arange(batch.num_rows + 1) * _HISTOGRAM_BINS
    bin_indices = np.repeat(bin_offsets[:-1], column_to_numpy(batch, "chars")) + (
        to_code_points(batch["line"]) & _HISTOGRAM_BINS - 1
    )
    return (
        np.bincount(bin_indices, minlength=bin_offsets[-1])
        .astype(np.int8)
        .reshape(-1, _HISTOGRAM_BINS)
    )


class _Sketches:
    """Sketches and row metadata for a batch of tiles, used to prune candidate pairs without reading their text."""

    def __init__(
        self, batch: pa.RecordBatch, sketches: pa.Array, edits: MaxEditsFunction
    ):
        self._active, self._block, self._partner = (
            column_to_numpy(batch, name) for name in ("active", "block", "partner")
        )
        self._chars = column_to_numpy(batch, "chars")
        unique_lengths, length_indices = np.unique(self._chars, return_inverse=True)
        self._edits = np.array([edits(length) for length in unique_lengths.tolist()])[
            length_indices
        ]
        data, offsets = to_byte_buffer(sketches)
        self._words = data.view(np.uint64)
        self._starts = offsets // 8
        self._sizes = np.diff(offsets) // 8

    def limits(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's maximum edit distance and length difference (the required insertions or deletions)."""
        return np.maximum(self._edits[left], self._edits[right]), np.abs(
            self._chars[left] - self._chars[right]
        )

    def likely(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that their tile must compare and that pass the length and sketch filters."""
        max_edits, length_diff = self.limits(left, right)
        eligible = (
            (left != right)
            & (self._partner[left] == self._block[right])
            & (self._active[left] | self._active[right])
        )
        eligible = np.flatnonzero(eligible & (length_diff <= max_edits))
        eligible = eligible[
            self._flipped(left[eligible], right[eligible])
            <= 2 * _NGRAM_SIZE * max_edits[eligible] - length_diff[eligible]
        ]
        return left[eligible], right[eligible]

    def _flipped(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's Hamming distance after XOR-folding the larger sketch to the size of the smaller."""
        larger, smaller = np.where(
            self._sizes[left] >= self._sizes[right], (left, right), (right, left)
        )
        size_keys = self._sizes[larger] << 32 | self._sizes[smaller]
        distances = np.zeros(len(left), np.int64)
        for size_key in np.unique(size_keys).tolist():
            (large_size, small_size), pairs = divmod(size_key, 1 << 32), np.flatnonzero(
                size_keys == size_key
            )
            for chunk in np.array_split(
                pairs, len(pairs) * large_size // _WORDS_PER_BATCH + 1
            ):
                windows = sliding_window_view(self._words, small_size)
                words = windows[self._starts[smaller[chunk]]]
                for fold_offset in range(0, large_size, small_size):
                    words ^= windows[self._starts[larger[chunk]] + fold_offset]
                distances[chunk] = np.bitwise_count(words).sum(axis=1)
        return distances


def _search_tiles(
    batch: pa.RecordBatch,
    home_search_ends: np.ndarray | None,
    find_matches: Callable[..., np.ndarray],
) -> np.ndarray:
    """Return a mask of rows that match another row in their tile, trying one candidate and then growing batches.

    Rows must be sorted by ``_order_by_home_group``. Outside its home group, a row skips candidates with the same
    ``home``. In its home group it checks those too, up to ``home_search_ends`` if given.
    """
    group, tile, home = (
        column_to_numpy(batch, name) for name in ("group", "tile", "home")
    )
    (tile_starts, tile_ends), (skip_starts, skip_ends) = _run_bounds(
        group, tile
    ), _run_bounds(group, tile, home)
    skip_starts = np.where(
        home == group,
        skip_ends if home_search_ends is None else home_search_ends,
        skip_starts,
    )
    n_skipped = skip_ends - skip_starts
    n_candidates = tile_ends - tile_starts - n_skipped
    matched = np.zeros(len(tile_starts), bool)
    rows = np.arange(len(tile_starts))
    n_checked = 0
    while len(rows := rows[~matched[rows] & (n_checked < n_candidates[rows])]):
        step = max(min(3 * n_checked, _PAIRS_PER_BATCH // len(rows)), 1)
        n_to_check = np.minimum(n_candidates[rows] - n_checked, step)
        left = np.repeat(rows, n_to_check)
        right = concat_ranges(tile_starts[rows] + n_checked, n_to_check)
        matched[
            find_matches(left, right + n_skipped[left] * (right >= skip_starts[left]))
        ] = True
        n_checked += step
    return matched


def _run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each row's run of equal values."""
    offsets = np.append(find_run_starts(*columns), len(columns[0]))
    return np.repeat(offsets[:-1], np.diff(offsets)), np.repeat(
        offsets[1:], np.diff(offsets)
    )


def _order_by_home_group(
    batch: pa.RecordBatch, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return indices that sort each tile's rows by ``home``, with the tile's own group first, and then by ``ranks``."""
    return np.lexsort(
        [
            ranks,
            -column_to_numpy(batch, "home"),
            np.repeat(offsets[:-1], np.diff(offsets)),
        ]
    )


def resembling_members(
    batch: pa.RecordBatch, offsets: np.ndarray, edits: MaxEditsFunction
) -> dict:
    """Return the rows that may be near duplicates of another row in their tile, based on their ``sketch``."""
    batch = batch.take(
        _order_by_home_group(batch, offsets, column_to_numpy(batch, "id"))
    )
    sketches = _Sketches(batch, batch["sketch"], edits)
    is_candidate = _search_tiles(
        batch, None, lambda left, right: np.concatenate(sketches.likely(left, right))
    )
    return {
        name: batch[name].filter(is_candidate)
        for name in ("group", "id", "active", "scale", "home")
    }


def later_of_near_lines(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    place: Sequence[str],
    edits: MaxEditsFunction,
) -> dict:
    """Return the position columns (``place``) of each line that is a near duplicate of an earlier line in its tile."""
    ranks = np.argsort(
        np.lexsort([column_to_numpy(batch, name) for name in reversed(place)])
    )
    order = _order_by_home_group(batch, offsets, ranks)
    tile_starts = np.repeat(offsets[:-1], np.diff(offsets))
    batch, ranks = batch.take(order), ranks[order]
    chunk_offsets = [
        *find_run_starts(
            to_byte_buffer(batch["line"])[1][tile_starts] // _SEARCH_BATCH_BYTES
        ),
        len(tile_starts),
    ]
    duplicate_masks = [
        _has_earlier_near_duplicate(batch[start:end], ranks[start:end], edits)
        for start, end in pairwise(chunk_offsets)
    ]
    return {name: batch[name].filter(np.concatenate(duplicate_masks)) for name in place}


def _has_earlier_near_duplicate(
    batch: pa.RecordBatch, ranks: np.ndarray, edits: MaxEditsFunction
) -> np.ndarray:
    sketches = _Sketches(batch, sketch_lines(batch)["sketch"], edits)
    histograms = np.concatenate(
        [
            _char_histograms(chunk)
            for chunk in split_batches([batch], "line", _SKETCH_BATCH_BYTES)
        ]
    )
    code_points = to_code_points(batch["line"])
    offsets = lengths_to_offsets(column_to_numpy(batch, "chars"))

    def find_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_earlier = ranks[right] < ranks[left]
        left, right = sketches.likely(left[is_earlier], right[is_earlier])
        max_edits, length_diff = sketches.limits(left, right)
        eligible = (
            np.abs(histograms[left] - histograms[right]).view(np.uint8).sum(axis=1)
            <= 2 * max_edits - length_diff
        )
        return left[eligible][
            pairs_within_edit_distance(
                code_points,
                offsets,
                left[eligible],
                right[eligible],
                max_edits[eligible],
            )
        ]

    return _search_tiles(batch, np.arange(len(ranks)), find_matches)
