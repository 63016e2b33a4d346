"""Thresholded Levenshtein distance using the banded bit-parallel algorithm (Hyyrö, 2003)."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_ANCHOR_CHARS = 12
_INITIAL_STEP = 16
_MAX_LANE_BITS = 1 << 10
_WORD_BITS = 64
_MIN_PAIRS = 4
_MIN_WORDS = 128
_SYMBOLS_PER_BATCH = 1 << 18
_COLUMNS_PER_BATCH = 48


def within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Return True if at most ``max_edits`` code point insertions, deletions and substitutions turn ``a`` into ``b``."""
    if abs(len(a) - len(b)) > max_edits:
        return False
    for _ in ("prefix", "suffix"):
        prefix_len = _common_prefix_length(a, b)
        a, b = a[prefix_len:][::-1], b[prefix_len:][::-1]
    return (
        _banded_within_edits(a, b, max_edits)
        if len(a) >= len(b)
        else _banded_within_edits(b, a, max_edits)
    )


def pairs_within_edit_distance(
    symbols: np.ndarray,
    offsets: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Vectorized ``within_edit_distance`` for pairs of strings stored as code points at ``offsets`` in ``symbols``.

    Each pair's common prefix and suffix are trimmed first. Pairs with similar band widths are processed in batches.
    The last few pairs of a batch, and pairs with very wide bands, fall back to the scalar implementation.
    """

    def decode_text(side: int, pair: int) -> str:
        return str(
            symbols[starts[side, pair] :][: lengths[side, pair]].data, "utf-32-le"
        )

    string_ids = np.where(
        offsets[a + 1] - offsets[a] >= offsets[b + 1] - offsets[b], (a, b), (b, a)
    )
    starts, ends = offsets[string_ids], offsets[string_ids + 1]
    starts += _common_prefix_lengths(symbols, starts, ends[1] - starts[1])
    lengths = (
        ends
        - starts
        - _common_prefix_lengths(
            symbols[::-1], len(symbols) - ends, ends[1] - starts[1]
        )
    )
    is_match = lengths[0] <= max_edits
    is_pending = ~is_match & (lengths[0] - lengths[1] <= max_edits)
    widths = np.maximum(np.int64(1) << np.frexp(max_edits + 1)[1], _WORD_BITS // 2)
    for width in np.unique(widths[is_pending & (widths <= _MAX_LANE_BITS)]):
        pairs = np.flatnonzero(is_pending & (widths == width))
        n_batches = len(pairs) * (_COLUMNS_PER_BATCH + width) // _SYMBOLS_PER_BATCH + 1
        for batch in np.array_split(pairs[np.argsort(max_edits[pairs])], n_batches):
            is_match[batch], is_pending[batch] = _batch_banded_within_edits(
                symbols, starts[:, batch], lengths[:, batch], max_edits[batch], width
            )
    for pair in np.flatnonzero(is_pending):
        args = decode_text(0, pair), decode_text(1, pair), int(max_edits[pair])
        is_match[pair] = _upper_bound_within_edits(*args) or within_edit_distance(*args)
    return is_match


def _common_prefix_lengths(
    symbols: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length per pair of ``starts``, up to ``limits``. May undercount near the array's end."""
    lengths = np.zeros(len(limits), np.int64)
    pairs = np.arange(len(limits))
    step = _INITIAL_STEP
    available = len(symbols) - starts.max(axis=0)
    while len(
        pairs := pairs[
            (lengths[pairs] < limits[pairs])
            & (lengths[pairs] + step <= available[pairs])
        ]
    ):
        mismatches = np.not_equal(
            *sliding_window_view(symbols, step)[starts[:, pairs] + lengths[pairs]]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[pairs] += np.where(has_mismatch, mismatches.argmax(axis=1), step)
        pairs = pairs[~has_mismatch]
        step = max(min(2 * step, _SYMBOLS_PER_BATCH // (len(pairs) + 1)), _INITIAL_STEP)
    return np.minimum(lengths, limits)


def _upper_bound_within_edits(a: str, b: str, max_edits: int) -> bool:
    """Fast path for long strings: True if ``max_edits`` covers the gaps between common runs. False is inconclusive."""
    while True:
        prefix_len = _common_prefix_length(a, b)
        a, b = a[prefix_len:], b[prefix_len:]
        if max(len(a), len(b)) <= max_edits:
            return True
        for a_pos in range(min(max_edits, len(a) - 1) + 1):
            if (
                0
                <= (
                    b_pos := b.find(
                        a[a_pos : a_pos + _ANCHOR_CHARS], 0, max_edits + _ANCHOR_CHARS
                    )
                )
                <= max_edits
            ):
                a = a[a_pos:]
                b = b[b_pos:]
                max_edits = max_edits - max(a_pos, b_pos)
                break
        else:
            return False


def _batch_banded_within_edits(
    symbols: np.ndarray,
    starts: np.ndarray,
    chars: np.ndarray,
    max_edits: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``_banded_within_edits`` on many pairs in one bit vector. Return masks of the matched and unresolved pairs.

    ``starts`` and ``chars`` have one row for the longer strings and one for the shorter. Each pair gets a lane of at
    most ``width`` bits, holding the ``max_edits + 1`` diagonals that can reach the final cell, plus a carry bit.
    """
    (longer_starts, shorter_starts), n_columns, distance = (
        starts,
        chars[1],
        chars[0] - chars[1],
    )
    slack = (max_edits - distance) // 2
    n_diagonals = int(max_edits.max()) + 1
    last_byte = (slack + distance) // 8
    last_bit = (1 << (slack + distance) % 8).astype(np.uint8)
    lane_bits = np.tile(
        np.arange(width if width <= _WORD_BITS else n_diagonals + 1),
        (len(longer_starts), 1),
    )
    in_band = lane_bits < n_diagonals
    above_diagonal = lane_bits < slack[:, None]
    state = np.packbits(
        [in_band, in_band & ~above_diagonal, above_diagonal], axis=2, bitorder="little"
    )
    pairs = np.arange(len(longer_starts))
    column_offset = 0
    lane_bytes = state.shape[2]

    while len(pairs) >= _MIN_PAIRS:
        positions = np.arange(
            column_offset, column_offset + _COLUMNS_PER_BATCH + 8 * lane_bytes - 1
        )[:, None]
        rows = symbols.take(
            longer_starts[pairs] - slack[pairs] + positions, mode="clip"
        )
        columns = symbols.take(
            shorter_starts[pairs] + positions[:_COLUMNS_PER_BATCH], mode="clip"
        )
        # See _banded_within_edits for the vp/vn/hp/d0 notation.
        (band_mask, vp, vn), d0_vectors = _to_bit_vectors(state), []
        for match_mask in _to_bit_vectors(_match_bitmasks(rows, columns)):
            d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
            hp = vn | ((d0 | vp) ^ band_mask)
            d0_shifted = d0 >> 1 & band_mask
            vp = (d0 & vp) | ((d0_shifted | hp) ^ band_mask)
            vn = d0_shifted & hp
            d0_vectors.append(d0)
        d0_vectors = _to_lanes(d0_vectors, state[0].shape).reshape(
            _COLUMNS_PER_BATCH, -1
        )
        is_edit = (
            d0_vectors.take(
                np.arange(len(pairs)) * lane_bytes + last_byte[pairs], axis=1
            )
            & last_bit[pairs]
            == 0
        )
        distance[pairs] += (
            is_edit & (positions[:_COLUMNS_PER_BATCH] < n_columns[pairs])
        ).sum(axis=0, dtype=np.uint8)
        column_offset += _COLUMNS_PER_BATCH
        is_active = (distance[pairs] <= max_edits[pairs]) & (
            n_columns[pairs] > column_offset
        )
        pairs = pairs[is_active]
        state = _to_lanes([band_mask, vp, vn], state[0].shape).compress(
            is_active, axis=1
        )
    is_unresolved = np.isin(np.arange(len(longer_starts)), pairs)
    return (distance <= max_edits) & ~is_unresolved, is_unresolved


def _to_bit_vectors(lanes: np.ndarray) -> list[np.ndarray] | list[int]:
    """Convert a (vector, lane, byte) array to bit vectors: word arrays for many lanes that fit a word, else ints."""
    _, n_lanes, lane_bytes = lanes.shape
    if n_lanes >= _MIN_WORDS and 8 * lane_bytes <= _WORD_BITS:
        return list(lanes.view(f"<u{lane_bytes}")[:, :, 0])
    return [int.from_bytes(vector.tobytes(), "little") for vector in lanes]


def _to_lanes(
    vectors: list[np.ndarray] | list[int], shape: tuple[int, int]
) -> np.ndarray:
    if isinstance(vectors[0], int):
        vectors = [vector.to_bytes(shape[0] * shape[1], "little") for vector in vectors]
    return np.frombuffer(b"".join(vectors), np.uint8).reshape(-1, *shape)


def _match_bitmasks(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return a bitmask per column and pair, with a bit set for each diagonal on which the two symbols are equal.

    The inputs are indexed by (position, pair), so each diagonal is contiguous in memory across all pairs.
    """
    dtype = np.min_scalar_type(max(rows.max(), columns.max()))
    diagonals = sliding_window_view(rows.astype(dtype).ravel(), columns.size)[
        :: columns.shape[1]
    ]
    symbols = columns.astype(dtype).ravel()
    packed = np.zeros((len(diagonals) // 8, columns.size), np.uint8)
    for bit in reversed(range(8)):
        packed += packed
        packed |= (diagonals[bit::8] == symbols).view(np.uint8)
    return np.stack(packed, axis=1).reshape(*columns.shape, -1)


def _common_prefix_length(a: str, b: str) -> int:
    return bisect_left(
        range(1, min(len(a), len(b)) + 1), True, key=lambda n: not a.startswith(b[:n])
    )


def _banded_within_edits(longer: str, shorter: str, max_edits: int) -> bool:
    """Check the edit distance by sliding a bit vector of ``2 * max_edits + 1`` diagonals over the DP matrix columns."""
    # vp/vn and hp/hn mark positive/negative vertical and horizontal deltas; d0 marks zero diagonal deltas.
    band_mask = (1 << 2 * max_edits + 1) - 1
    vn = (1 << max_edits) - 1
    vp = band_mask ^ vn
    distance = len(longer) - len(shorter)
    last_diagonal = 1 << max_edits + distance
    # Per symbol: the column at which it last entered the band, and the bitmask of its rows in the band at that time.
    symbol_masks = {}
    bottom_row_bit = 1 << 2 * max_edits
    default_entry = (-max_edits, 0)
    for column in range(-max_edits, len(shorter)):
        next_symbol = longer[column + max_edits : column + max_edits + 1]
        last_column, row_mask = symbol_masks.get(next_symbol, default_entry)
        symbol_masks[next_symbol] = (
            column,
            row_mask >> column - last_column | bottom_row_bit,
        )
        if column < 0:
            continue
        last_column, row_mask = symbol_masks.get(shorter[column], default_entry)
        match_mask = row_mask >> column - last_column
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not d0 & last_diagonal:
            distance += 1
            if distance > max_edits:
                return False
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
    return True
