"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Implements the Bauer-Cox-Rosone algorithm with the longest common prefix (LCP) extension by Cox et al. (2016).
Columns are processed from last to first, and each pass inserts one symbol per string. A pass reads the previous
BWT from a file and writes the next one, both sequentially and one block at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from zonepulse.llm.arrays import lengths_to_offsets
from zonepulse.sources.files import join

BLOCK_ROWS = 1 << 17
_SYMBOLS = np.arange(256, dtype=np.uint8)


@dataclass(frozen=True)
class SortedSuffixes:
    """All suffixes of a string collection in sorted order, starting with each string's empty suffix.

    ``bwt`` is the symbol preceding each suffix. It is undefined at ``whole``, the rows of the full strings.
    ``lcp`` is the common prefix length with the previous row, capped at a limit and never past a string's end.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    whole: np.ndarray

    def successors(self) -> np.ndarray:
        """Map each row to the row of the same suffix without its first symbol. Empty suffixes map to themselves."""
        proper_rows = np.delete(np.arange(len(self.bwt)), self.whole)
        return np.concatenate(
            (
                np.arange(len(self.whole)),
                proper_rows[np.argsort(self.bwt[proper_rows], kind="stable")],
            )
        )


@dataclass(frozen=True)
class _Insertions:
    """The suffix to insert for each string, ordered by row, with its LCP against the previous and next rows."""

    strings: np.ndarray
    rows: np.ndarray
    lcp_before: np.ndarray
    lcp_after: np.ndarray


def sort_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    max_lcp: int,
    filesystem: fs.FileSystem,
    folder: str,
    block_rows: int = BLOCK_ROWS,
) -> SortedSuffixes:
    """Sort the suffixes of the strings at ``offsets`` in ``data``. The strings must be ordered longest first.

    Temporary files are written to a new subdirectory of ``folder``, which is deleted afterwards.
    """
    lengths = np.diff(offsets)
    lcp_type = np.min_scalar_type(max_lcp + 1)
    temp_dir = join(folder, uuid.uuid4().hex)
    filesystem.create_dir(temp_dir)
    try:
        source_path, n_rows = join(temp_dir, "empty"), 0
        filesystem.open_output_stream(source_path).close()
        scanner = _InsertionScanner(
            np.zeros(0, np.int64), np.zeros(0, np.uint8), lcp_type, max_lcp
        )
        for column in range(lengths[0], -1, -1):
            inserts = scanner.next_insertions(np.count_nonzero(lengths >= column))
            symbols = (
                data[offsets[inserts.strings] + column - 1]
                if column
                else np.zeros(len(inserts.rows), np.uint8)
            )
            scanner = _InsertionScanner(inserts.strings, symbols, lcp_type, max_lcp)
            target_path, n_rows = join(temp_dir, str(column)), n_rows + len(
                inserts.rows
            )
            with filesystem.open_input_stream(
                source_path
            ) as source, filesystem.open_output_stream(target_path) as sink:
                reader = _BlockReader(source, lcp_type, block_rows)
                for start in range(0, n_rows, block_rows):
                    bwt, lcp, is_new = _merge_block(
                        reader, inserts, symbols, start, min(start + block_rows, n_rows)
                    )
                    sink.write(lcp)
                    sink.write(bwt)
                    scanner.visit(bwt, lcp, is_new)
            filesystem.delete_file(source_path)
            source_path = target_path
        with filesystem.open_input_stream(source_path) as final_stream:
            bwt, lcp = _BlockReader(final_stream, lcp_type, block_rows).take(n_rows)
        return SortedSuffixes(bwt, lcp, inserts.rows[np.argsort(inserts.strings)])
    finally:
        filesystem.delete_dir(temp_dir)


class _BlockReader:
    """Buffered reader for a file in which each block stores its LCP values followed by its BWT symbols."""

    def __init__(self, stream: pa.NativeFile, lcp_type: np.dtype, block_rows: int):
        self._stream = stream
        self._block_rows = block_rows
        self._row_bytes = lcp_type.itemsize + 1
        self._bwt = np.zeros(0, np.uint8)
        self._lcp = np.zeros(0, lcp_type)

    def take(self, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self._bwt) < n_rows:
            block = self._stream.read(self._block_rows * self._row_bytes)
            if not (rows_read := len(block) // self._row_bytes):
                raise EOFError("A working file of the suffix sort is incomplete.")
            self._lcp = np.concatenate(
                (self._lcp, np.frombuffer(block, self._lcp.dtype, rows_read))
            )
            self._bwt = np.concatenate(
                (self._bwt, np.frombuffer(block, np.uint8)[-rows_read:])
            )
        result = self._bwt[:n_rows], self._lcp[:n_rows]
        self._bwt, self._lcp = self._bwt[n_rows:], self._lcp[n_rows:]
        return result


def _merge_block(
    reader: _BlockReader,
    inserts: _Insertions,
    symbols: np.ndarray,
    start: int,
    end: int,
) -> tuple:
    """Return the next pass's BWT and LCP values for rows ``[start, end)``, and a mask of the inserted rows."""
    in_block = slice(*np.searchsorted(inserts.rows, (start, end)))
    positions = inserts.rows[in_block] - start
    is_old = np.ones(end - start, bool)
    is_old[positions] = False
    bwt = np.empty(end - start, np.uint8)
    lcp = np.empty(end - start, inserts.lcp_before.dtype)
    bwt[is_old], lcp[is_old] = reader.take(end - start - len(positions))
    next_in_block = slice(*np.searchsorted(inserts.rows, (start - 1, end - 1)))
    lcp[inserts.rows[next_in_block] + 1 - start] = inserts.lcp_after[next_in_block]
    bwt[positions], lcp[positions] = symbols[in_block], inserts.lcp_before[in_block]
    return bwt, lcp, ~is_old


class _InsertionScanner:
    """Computes the insertion positions of the next column's suffixes while the current BWT is being written.

    A suffix prepended with symbol c sorts by the rank of that c in the BWT. Its neighbours come from the previous
    and next occurrences of c, and its LCP with each is one more than the minimum LCP over the rows in between.
    For blocks already scanned, state is kept only for the last occurrence of each symbol.
    """

    def __init__(
        self,
        string_ids: np.ndarray,
        symbols: np.ndarray,
        lcp_type: np.dtype,
        max_lcp: int,
    ):
        self._strings = string_ids
        self._symbols = symbols
        self._max_lcp = max_lcp
        self._ranks = np.zeros(len(string_ids), np.int64)
        self._before, self._after = np.zeros((2, len(string_ids)), lcp_type)
        self._n_seen = 0
        # Per symbol: running count, minimum LCP since its last occurrence, and the insertion at that row (-1 if none).
        self._counts = np.zeros(256, np.int64)
        self._least_since = np.zeros(256, lcp_type)
        self._waiting = np.full(256, -1)

    def visit(self, bwt: np.ndarray, lcp: np.ndarray, is_new: np.ndarray) -> None:
        by_symbol = np.argsort(bwt, kind="stable")
        bounds = np.append(np.searchsorted(bwt, _SYMBOLS, sorter=by_symbol), len(bwt))
        slots = np.flatnonzero(is_new.take(by_symbol))
        insert_idx = self._n_seen + np.argsort(
            self._symbols[self._n_seen :][: len(slots)], kind="stable"
        )
        self._n_seen += len(slots)
        symbols = self._symbols[insert_idx]
        rows = by_symbol[slots]
        self._ranks[insert_idx] = self._counts[symbols] + slots - bounds[symbols]

        lcp = np.append(lcp, lcp.dtype.type(self._max_lcp))
        is_first = slots == bounds[symbols]
        is_last = slots + 1 == bounds[1:][symbols]
        self._before[insert_idx[~is_first]] = (
            _range_minima(lcp, by_symbol[slots[~is_first] - 1], rows[~is_first]) + 1
        )
        self._after[insert_idx[~is_last]] = (
            _range_minima(lcp, rows[~is_last], by_symbol[slots[~is_last] + 1]) + 1
        )

        # Handle consecutive occurrences of a symbol that span a block boundary.
        present = np.flatnonzero(np.diff(bounds))
        first_rows = by_symbol[bounds[present]]
        last_rows = by_symbol[bounds[present + 1] - 1]
        boundary_lcp = np.zeros(256, lcp.dtype)
        boundary_lcp[present] = (
            np.minimum(
                self._least_since[present],
                _range_minima(lcp, np.full_like(first_rows, -1), first_rows),
            )
            + 1
        )
        boundary_lcp[self._counts == 0] = 0
        self._before[insert_idx[is_first]] = boundary_lcp[symbols[is_first]]
        resolved_symbols = present[self._waiting[present] >= 0]
        self._after[self._waiting[resolved_symbols]] = boundary_lcp[resolved_symbols]

        self._waiting[present] = -1
        self._waiting[symbols[is_last]] = insert_idx[is_last]
        np.minimum(self._least_since, lcp.min(), out=self._least_since)
        self._least_since[present] = _range_minima(
            lcp, last_rows, np.full_like(last_rows, len(bwt) - 1)
        )
        self._counts += np.diff(bounds)

    def next_insertions(self, n_strings: int) -> _Insertions:
        """Return the next column's insertions. Strings that become active in that column insert their empty suffix."""
        order = np.argsort(self._symbols, kind="stable")
        rows = n_strings + lengths_to_offsets(self._counts)[self._symbols] + self._ranks
        new_string_ids = np.arange(len(self._strings), n_strings)
        zero_lcp = np.zeros(len(new_string_ids), self._before.dtype)
        return _Insertions(
            np.concatenate((new_string_ids, self._strings[order])),
            np.concatenate((new_string_ids, rows[order])),
            *(
                np.concatenate((zero_lcp, np.minimum(lcp[order], self._max_lcp)))
                for lcp in (self._before, self._after)
            ),
        )


def _range_minima(lcp: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum of each range ``(start, end]``. Ranges are reversed so ``reduceat`` skips the gaps."""
    indices = np.stack((starts[::-1], ends[::-1]), axis=1).ravel() + 1
    return np.minimum.reduceat(lcp, indices)[::2][::-1]
