"""Exact substring deduplication: remove every byte covered by a long substring that occurs earlier in the corpus.

A *window* is a substring of ``min_bytes`` bytes. Identical windows are adjacent in the suffix array and share a
prefix of that length. The column-wise suffix sort needs one pass per symbol of its longest string, so it runs
on short overlapping *segments* of the documents, split into many independent collections:

1. Each window's *anchor* is its minimizer, the substring with the smallest hash. Consecutive windows with the
   same anchor form a segment. Identical windows have identical anchors, so a segment whose anchor is unique in
   the corpus does not need sorting.
2. Identical segments are deduplicated to their first occurrence. Segments of anchors that remain skewed are split
   again with longer anchors, up to the full window, so collection size does not grow with a passage's frequency.
3. Each task receives all segments for its anchors, skips those that do not also share a longer anchor, and sorts
   the suffixes of the rest. It emits the first occurrence of each window.
4. All other windows with a shared anchor are duplicates, and the bytes they cover are removed from each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm import arrays
from zonepulse.llm.collection_bwt import sort_suffixes
from zonepulse.llm.documents import (
    KEY,
    KEY_SCHEMA,
    document_id,
    document_key,
    sanitized_text,
)
from zonepulse.llm.grouping import map_groups, find_duplicate_key_entries
from zonepulse.llm.runtime import (
    StagingArea,
    broadcast_if_small,
    map_partitions,
    map_text_batches,
    resolve_filesystem,
    stage_result,
)
from zonepulse.sources.files import Location

_RUN_SCHEMA = f"{KEY_SCHEMA}, start int, n_windows int"
_CHUNK_SCHEMA = f"key bigint, {KEY_SCHEMA}, start int, text binary"
_WINDOWS_PER_CHUNK = 1 << 15
_SEGMENTS_PER_CHUNK = 1 << 13


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, max_anchor_pieces: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (start, end) and the ``kept`` bytes for each row.

    Text is processed as UTF-8 bytes, so ``kept`` may contain partial characters. A byte is removed if it is
    covered by a substring of ``min_bytes`` bytes that also starts at an earlier position, in the same document or
    a previous one. Substrings never cross document boundaries, may overlap, and are matched against the original
    input. ``max_anchor_pieces`` limits memory use and does not affect the result.

    Null or empty text has zero bytes, and there is no limit on text length. Null ids, ties and duplicate rows are
    handled as described in the ``documents`` module, so a row is not deduplicated against its own copies. Other
    columns are dropped, and empty input returns no rows.
    """
    if min_bytes < 8 or max_anchor_pieces < 1:
        raise ValueError(
            "min_bytes must be at least 8 and max_anchor_pieces at least 1."
        )
    spark = docs.sparkSession
    texts = docs.select(
        *document_key(), document_id(), sanitized_text().cast("binary").alias("text")
    )
    anchor_bytes = max(8, min(32, min_bytes // 3))
    with StagingArea(spark, "suffixes") as staging:
        candidates = staging.stage(
            _find_shared_anchor_runs(texts.drop("doc_id"), min_bytes, anchor_bytes)
        )
        extract_segments = partial(_extract_segments_from_runs, min_bytes=min_bytes)
        segments = map_partitions(
            texts.drop("doc_id").join(candidates, list(KEY)),
            extract_segments,
            _CHUNK_SCHEMA,
        )
        segments = _split_skewed_segments(
            segments, min_bytes, anchor_bytes, max_anchor_pieces, staging
        )
        find_first_runs = partial(
            _find_first_occurrences,
            min_bytes=min_bytes,
            folder=Location(spark, staging.folder).full_name,
        )
        first_runs = map_groups(segments, ["key"], [], find_first_runs, _RUN_SCHEMA)
        first_runs = first_runs.groupBy(*KEY).agg(
            F.collect_list(F.struct("start", "n_windows")).alias("firsts")
        )
        spans = map_partitions(
            candidates.join(first_runs, list(KEY), "left"),
            partial(map, partial(_compute_duplicate_spans, min_bytes=min_bytes)),
            f"{KEY_SCHEMA}, spans array<struct<start: int, end: int>>",
        )
        spans = broadcast_if_small(stage_result(spans, "repeated-spans"))
    texts_with_spans = texts.join(spans, list(KEY), "left").selectExpr(
        "doc_id", "text", "coalesce(spans, array()) AS spans"
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"
    return map_text_batches(texts_with_spans, _remove_spans, schema)


def compute_anchor_runs(
    texts: pa.Array, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start offset, window count and anchor hash of each run of windows sharing an anchor."""
    data, offsets = arrays.to_byte_buffer(texts)
    anchors_per_window = min_bytes - anchor_bytes + 1
    anchors = np.zeros(len(data), np.uint64)
    starts_with_anchor = np.zeros(len(data), bool)
    for start in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_CHUNK):
        hashes = _compute_substring_hashes(
            data[start : start + _WINDOWS_PER_CHUNK + min_bytes - 1], anchor_bytes
        )
        minima = _sliding_minimum(hashes, anchors_per_window)
        (
            anchors[start : start + len(minima)],
            starts_with_anchor[start : start + len(minima)],
        ) = (minima, minima == hashes[: len(minima)])
    run_starts = arrays.find_run_starts(anchors)
    # A run can contain duplicate windows only if its anchor slides out of the window and recurs. Splitting the
    # run once at that point gives two runs with the same anchor, so the anchor is detected as shared.
    recurrences = (
        np.flatnonzero(starts_with_anchor[:-1] & (anchors[:-1] == anchors[1:])) + 1
    )
    recurrences = recurrences[
        arrays.find_run_starts(
            run_starts.searchsorted(recurrences), offsets.searchsorted(recurrences)
        )
    ]
    window_ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    bounds = np.sort(np.concatenate((run_starts, recurrences, offsets, window_ends)))
    bounds = bounds[arrays.find_run_starts(bounds)]
    rows = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    # In periodic text a run can be arbitrarily long, so split it into segments of the normal maximum size.
    n_segments = np.where(
        bounds[:-1] < window_ends[rows], -(-np.diff(bounds) // anchors_per_window), 0
    )
    starts = np.repeat(
        bounds[:-1], n_segments
    ) + anchors_per_window * arrays.concat_ranges(0, n_segments)
    rows = np.repeat(rows, n_segments)
    n_windows = np.minimum(
        np.repeat(bounds[1:], n_segments) - starts, anchors_per_window
    )
    return (
        rows,
        starts - offsets[rows],
        n_windows,
        arrays.mix64(anchors[starts]).view(np.int64),
    )


def _compute_substring_hashes(data: np.ndarray, anchor_bytes: int) -> np.ndarray:
    hashes = arrays.mix64(arrays.sliding_uint64(data)[: len(data) - 7].copy())
    width = 8
    while step := min(width, anchor_bytes - width):
        hashes = arrays.mix64(hashes[:-step] * arrays.GOLDEN_RATIO_64 + hashes[step:])
        width = width + step
    return hashes


def _sliding_minimum(hashes: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while step := min(width, window_size - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _take_key_columns(batch: pa.RecordBatch, rows: np.ndarray) -> dict:
    return {name: arrays.column_to_numpy(batch, name)[rows] for name in KEY}


def _find_shared_anchor_runs(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return ``KEY`` and ``runs`` (start, n_windows, key) for each document that has runs with a shared anchor."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in arrays.split_batches(batches, "text"):
            rows, starts, n_windows, keys = compute_anchor_runs(
                batch["text"], min_bytes, anchor_bytes
            )
            yield {
                "key": keys,
                **_take_key_columns(batch, rows),
                "start": starts,
                "n_windows": n_windows,
            }

    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = find_duplicate_key_entries(
        texts,
        f"key bigint, {_RUN_SCHEMA}",
        2 * n_bytes // (min_bytes - anchor_bytes + 2),
        extract_runs,
    )
    # Each bucket holds runs from many documents, so repartition by document before aggregating.
    return (
        runs.repartition(*KEY)
        .groupBy(*KEY)
        .agg(F.collect_set(F.struct("start", "n_windows", "key")).alias("runs"))
    )


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the parent row index of each struct in ``lists``, followed by one array per struct field."""
    rows = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return rows, *(field.to_numpy() for field in lists.flatten().flatten())


def _extract_segments(
    batch: pa.RecordBatch,
    runs: tuple[np.ndarray, ...],
    base_offsets: np.ndarray,
    min_bytes: int,
) -> Iterator[dict]:
    """Extract a segment for each run from the texts in ``batch``, which start at ``base_offsets`` in their documents."""
    data, offsets = arrays.to_byte_buffer(batch["text"])
    for chunk_start in range(0, len(runs[0]), _SEGMENTS_PER_CHUNK):
        rows, starts, n_windows, keys = (
            column[chunk_start : chunk_start + _SEGMENTS_PER_CHUNK] for column in runs
        )
        lengths = n_windows + min_bytes - 1
        text = arrays.as_binary(
            data[arrays.concat_ranges(offsets[rows] + starts, lengths)],
            arrays.lengths_to_offsets(lengths),
        )
        yield {
            "key": keys,
            **_take_key_columns(batch, rows),
            "start": base_offsets[rows] + starts,
            "text": text,
        }


def _extract_segments_from_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[dict]:
    for batch in batches:
        yield from _extract_segments(
            batch,
            _flatten_struct_lists(batch["runs"]),
            np.zeros(batch.num_rows, np.int32),
            min_bytes,
        )


def _resplit_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[dict]:
    for batch in arrays.split_batches(batches, "text"):
        runs = compute_anchor_runs(batch["text"], min_bytes, anchor_bytes)
        yield from _extract_segments(
            batch, runs, arrays.column_to_numpy(batch, "start"), min_bytes
        )


def _split_skewed_segments(
    segments: DataFrame,
    min_bytes: int,
    anchor_bytes: int,
    max_per_key: int,
    staging: StagingArea,
) -> DataFrame:
    """Deduplicate segments to their first occurrence and split them until no ``key`` has more than ``max_per_key``."""
    unskewed_dfs = []
    while True:
        deduped = segments.groupBy("key", "text").agg(
            F.min(F.struct(*KEY, "start")).alias("first")
        )
        segments = staging.stage(deduped.select("key", "first.*", "text"))
        skewed_keys = staging.stage(
            segments.groupBy("key")
            .count()
            .filter(F.col("count") > max_per_key)
            .hint("rebalance")
        )
        if anchor_bytes == min_bytes or skewed_keys.isEmpty():
            return reduce(DataFrame.unionByName, unskewed_dfs, segments)
        unskewed_dfs.append(segments.join(skewed_keys, "key", "left_anti"))
        anchor_bytes = min(anchor_bytes + min_bytes // 4, min_bytes)
        resplit = partial(
            _resplit_segments, min_bytes=min_bytes, anchor_bytes=anchor_bytes
        )
        segments = map_partitions(
            segments.join(skewed_keys, "key", "left_semi"), resplit, _CHUNK_SCHEMA
        )


def _find_first_occurrences(
    batch: pa.RecordBatch, _: np.ndarray, min_bytes: int, folder: str
) -> dict:
    """Return the runs of windows that have no earlier duplicate among the segments in ``batch``."""
    rows, _, _, keys = compute_anchor_runs(
        batch["text"], min_bytes, max(8, min_bytes - min_bytes // 6)
    )
    _, group_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_candidate = (
        np.bincount(rows[counts[group_ids] > 1], minlength=batch.num_rows) > 0
    )
    unique_runs = {
        name: arrays.column_to_numpy(batch, name)[~is_candidate]
        for name in (*KEY, "start")
    }
    unique_runs["n_windows"] = (
        np.diff(arrays.to_byte_buffer(batch["text"])[1])[~is_candidate] - min_bytes + 1
    )
    if not is_candidate.any():
        return unique_runs
    first_runs = _find_first_occurrences_by_suffix_array(
        batch.filter(is_candidate), min_bytes, folder
    )
    return {
        name: np.concatenate((unique_runs[name], first_runs[name]))
        for name in unique_runs
    }


def _find_first_occurrences_by_suffix_array(
    batch: pa.RecordBatch, min_bytes: int, folder: str
) -> dict:
    """Sort one collection's suffixes and keep the earliest window in each group sharing a ``min_bytes`` prefix."""
    batch = batch.take(np.argsort(-np.diff(arrays.to_byte_buffer(batch["text"])[1])))
    data, offsets = arrays.to_byte_buffer(batch["text"])
    suffixes = sort_suffixes(data, offsets, min_bytes, *resolve_filesystem(folder))

    n_windows = np.diff(offsets) - min_bytes + 1
    successors = suffixes.successors()
    suffix_ranks = [suffixes.whole]
    for _ in range(n_windows[0] - 1):
        suffix_ranks.append(successors[suffix_ranks[-1]])
    is_window = np.arange(n_windows[0]) < n_windows[:, None]
    group_ids = np.cumsum(suffixes.lcp < min_bytes)[
        np.stack(suffix_ranks, axis=1)[is_window]
    ]

    doc_keys = np.stack([arrays.column_to_numpy(batch, name) for name in KEY], axis=1)
    starts = arrays.column_to_numpy(batch, "start")
    positions = arrays.concat_ranges(
        (np.unique(doc_keys, axis=0, return_inverse=True)[1].ravel() << 32) + starts,
        n_windows,
    )
    min_positions = np.full(len(suffixes.lcp) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_positions, group_ids, positions)
    is_first = np.zeros_like(is_window)
    is_first[is_window] = positions == min_positions[group_ids]
    rows, bounds = np.nonzero(np.diff(is_first, axis=1, prepend=False, append=False))
    rows = rows[::2]
    return {
        **_take_key_columns(batch, rows),
        "start": starts[rows] + bounds[::2],
        "n_windows": bounds[1::2] - bounds[::2],
    }


def _compute_duplicate_spans(batch: pa.RecordBatch, min_bytes: int) -> dict:
    """Return each document's maximal byte spans covered by windows that are in ``runs`` but not in ``firsts``."""
    bounds = []
    for name in ("runs", "firsts"):
        rows, starts, n_windows, *_ = _flatten_struct_lists(batch[name])
        bounds += [(rows << 32) + starts, (rows << 32) + starts + n_windows]
    # First occurrences are a subset of the runs, so the set difference starts and ends at the boundaries
    # that occur an odd number of times.
    bounds, counts = np.unique(np.concatenate(bounds), return_counts=True)
    bounds = bounds[counts % 2 == 1]
    starts = bounds[::2]
    ends = bounds[1::2] + min_bytes - 1
    merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
    starts = np.delete(starts, merge_indices + 1)
    ends = np.delete(ends, merge_indices)
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    offsets = np.searchsorted(starts >> 32, np.arange(batch.num_rows + 1))
    return {
        **{name: batch[name] for name in KEY},
        "spans": arrays.as_lists(spans, offsets),
    }


def _remove_spans(batch: pa.RecordBatch) -> dict:
    data, offsets = arrays.to_byte_buffer(batch["text"])
    rows, starts, ends = _flatten_struct_lists(batch["spans"])
    bounds = np.concatenate(
        (
            [0],
            (offsets[rows, None] + np.stack((starts, ends), axis=1)).ravel(),
            [len(data)],
        )
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    cumulative_removed = arrays.lengths_to_offsets(ends - starts)[
        np.searchsorted(rows, np.arange(len(offsets)))
    ]
    deduped_texts = arrays.as_binary(data[keep_mask], offsets - cumulative_removed)
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": batch["spans"],
        "kept": deduped_texts,
    }
