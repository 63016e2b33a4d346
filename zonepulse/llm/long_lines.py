"""Near-duplicate detection for long lines, whose edit distance threshold grows with their length.

A line that allows ``k`` edits is indexed by ``k + 1`` disjoint segments, half of them anchored at each end. In a
near duplicate of equal or shorter length, at least one segment is unchanged and shifted by at most its depth, the
number of segments between it and its end (see ``segments``). Lines of one length class share a segment width and
an index.

There is about one probe per character, so Bloom filters of the segments prune most probes before the shuffle. The
filters grow with the corpus, so they are sharded by length class and by position in the line (``sheets`` holds the
shard specs). Lines are partitioned by length, so a task loads only the filters its lines need, one at a time. A
large corpus is joined in length bands, each of which frees its disk space before the next one starts.

Near duplicates match on many segments, so all segments with the same first line form one candidate group. A group's
lines are compared by sketch first, and the likely matches are then verified on their text (see ``line_search``). No
pairs are shuffled. Variants of one line still share several groups; those with the same first group are compared
only in that group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from zonepulse.llm.arrays import (
    GOLDEN_RATIO_64,
    as_binary,
    to_byte_buffer,
    to_code_points,
    mix64,
    column_to_numpy,
    concat_ranges,
    find_run_starts,
)
from zonepulse.llm.grouping import compare_in_tiles, find_duplicate_key_entries
from zonepulse.llm.line_search import (
    later_of_near_lines,
    resembling_members,
    sketch_lines,
)
from zonepulse.llm.runtime import (
    StagingArea,
    broadcast_if_small,
    map_partitions,
    map_text_batches,
    resolve_filesystem,
)

MAX_FILTER_WORDS = 1 << 23
SEGMENTS_PER_FILTER = 1 << 23
MIN_BAND_CHARS = 1 << 30
MAX_BANDS = 16

_SEGMENTS_PER_WORD = 5
_FILTER_PART_WORDS = 1 << 17
_SLICE_CHARS = 1 << 25
_HASH_BATCH_BYTES = 1 << 16
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_BLOOM_BIT_PATTERNS = np.bitwise_or.reduce(
    np.uint64(1) << (mix64(np.arange(6 << 12, dtype=np.uint64)) >> 58).reshape(6, -1)
)


@dataclass(frozen=True)
class EditTolerance:
    """Edit distance threshold for near duplicates: ``share`` of the longer line's length, but at least ``least``."""

    least: int
    share: Fraction

    def edits(self, length: int) -> int:
        return max(self.least, length * self.share.numerator // self.share.denominator)

    def longest_partner(self, length: int) -> int:
        return max(length + self.least, length // (1 - self.share))

    @property
    def long_from(self) -> int:
        """The minimum length that allows more than ``least`` edits. ``share`` must be positive."""
        return -(-(self.least + 1) // self.share)


class _BloomFilterSpec(NamedTuple):
    """One Bloom filter shard, covering a length class's segments whose left-to-right index is in ``ranks``."""

    number: int
    lengths: range
    ranks: range
    n_words: int


def find_long_near_duplicates(
    lines: DataFrame,
    exact_duplicates: DataFrame,
    distinct_lines: DataFrame,
    tolerance: EditTolerance,
    staging: StagingArea,
) -> DataFrame:
    """Return the positions of lines that are near duplicates of an earlier line, where either line is long.

    ``lines`` has the text as ``line``, its length as ``chars``, and numeric columns that give its position. Lines whose
    position and ``chars`` appear in ``exact_duplicates`` are excluded. ``distinct_lines`` has ``chars`` and
    ``n_places`` for each distinct line.
    """
    position_cols = [name for name in lines.columns if name not in ("line", "chars")]
    class_stats = _count_length_classes(distinct_lines)
    near_duplicates = lines.select(*position_cols).limit(0)
    if bands := _plan_bands(class_stats, tolerance):
        lines = staging.stage(
            _partition_by_length(lines, exact_duplicates, class_stats, position_cols)
        )
    for specs in bands:
        min_length = specs[0].lengths[0]
        max_length = specs[-1].lengths[-1]
        band_lines = lines.filter(
            F.col("chars").between(min_length - tolerance.edits(min_length), max_length)
        )
        with StagingArea(lines.sparkSession, "band") as band_staging:
            candidates = _build_candidate_groups(
                band_lines, specs, tolerance, band_staging
            )
            near_duplicates = near_duplicates.unionByName(
                staging.stage(
                    _verify_candidates(
                        candidates, band_lines, position_cols, tolerance, band_staging
                    )
                )
            )
    return near_duplicates


def _length_class_start() -> Column:
    """Return the start of the ``_log_bucket_range`` of the ``chars`` column."""
    return F.expr("chars - chars % shiftleft(1, greatest(length(bin(chars)) - 3, 0))")


def _count_length_classes(distinct_lines: DataFrame) -> list[Row]:
    """Return line and character counts per length class, shortest first. Each doubling of length has four classes."""
    class_stats = distinct_lines.groupBy(_length_class_start().alias("start")).agg(
        F.count("*").alias("n_lines"),
        F.sum("chars").alias("n_chars"),
        F.sum(F.col("chars") * F.col("n_places")).alias("with_repeats"),
    )
    return sorted(class_stats.collect())


def _plan_bands(
    class_stats: Sequence[Row], tolerance: EditTolerance
) -> list[list[_BloomFilterSpec]]:
    """Return the Bloom filter specs of all classes with long lines, grouped into bands of similar text volume."""
    band_chars = max(
        MIN_BAND_CHARS, sum(stats.n_chars for stats in class_stats) / MAX_BANDS
    )
    bands, n_filters, cumulative_chars = {}, 0, 0
    for stats in class_stats:
        if lengths := _length_class(stats.start, tolerance):
            n_segments, n_ranks = (
                stats.n_lines + int(stats.n_chars * tolerance.share),
                tolerance.edits(lengths[-1]) + 1,
            )
            n_shards = min(-(-n_segments // SEGMENTS_PER_FILTER), n_ranks)
            for low, high in pairwise(
                n_ranks * shard // n_shards for shard in range(n_shards + 1)
            ):
                n_words = (
                    1
                    << (
                        n_segments * (high - low) // n_ranks // _SEGMENTS_PER_WORD
                    ).bit_length()
                )
                spec = _BloomFilterSpec(
                    n_filters, lengths, range(low, high), min(n_words, MAX_FILTER_WORDS)
                )
                bands.setdefault(cumulative_chars // band_chars, []).append(spec)
                n_filters += 1
            cumulative_chars += stats.n_chars
    return list(bands.values())


def _partition_by_length(
    lines: DataFrame,
    exact_duplicates: DataFrame,
    class_stats: Sequence[Row],
    place: Sequence[str],
) -> DataFrame:
    """Drop exact duplicates, assign each line an ``id``, and build equal-sized partitions of few length classes each.

    The duplicates are unioned in as tombstones and applied after the repartition, because a join would shuffle the
    text a second time.
    """
    sizes = np.array([stats.with_repeats for stats in class_stats])
    n_partitions = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        int(sizes.sum()) // _SLICE_CHARS + 1,
    )
    spans = sizes / sizes.sum() * n_partitions

    def lookup_by_class(values: np.ndarray) -> Column:
        return F.map_from_arrays(
            F.lit([stats.start for stats in class_stats]), F.lit(values.tolist())
        )[_length_class_start()]

    partition_id = lookup_by_class(np.cumsum(spans) - spans) + lookup_by_class(
        spans
    ) * (F.xxhash64(*place) / 2.0**64 + 0.5)
    return (
        lines.unionByName(exact_duplicates, allowMissingColumns=True)
        .withColumn("slice", partition_id.cast("int"))
        .repartitionById(n_partitions, "slice")
        .groupBy("slice", "chars", *place)
        .agg(
            F.first("line").alias("line"),
            F.max(F.col("line").isNull()).alias("repeated"),
        )
        .filter(~F.col("repeated"))
        .sortWithinPartitions("slice", "chars")
        .select(F.monotonically_increasing_id().alias("id"), *place, "chars", "line")
    )


def _log_bucket_range(value: int) -> range:
    """Return the range of integers with the same bit length and three leading bits as ``value``."""
    step = 1 << max(value.bit_length() - 3, 0)
    return range(value - value % step, value - value % step + step)


@lru_cache(maxsize=256)
def _segment_width(lengths: range, tolerance: EditTolerance) -> int:
    return min(length // (tolerance.edits(length) + 1) for length in lengths)


def _length_class(length: int, tolerance: EditTolerance) -> range:
    return range(
        max(_log_bucket_range(length).start, tolerance.long_from),
        _log_bucket_range(length).stop,
    )


def _side_layout(
    width: int, max_probe_depth: int, max_segment_depth: int, with_probes: bool
) -> tuple[np.ndarray, ...]:
    """Return each substring's offset from one end of the line, its depth bucket, and whether it is a segment.

    Depths are bucketed as in ``_log_bucket_range``, so the number of probes is linear in the line length rather than
    quadratic.
    """
    depths = np.arange((max_probe_depth if with_probes else max_segment_depth) + 1)
    buckets = depths - depths % (1 << np.maximum(np.frexp(depths)[1] - 3, 0))
    if not with_probes:
        return depths * width, buckets, np.ones(len(depths), bool)
    low = find_run_starts(buckets)
    high = np.append(low[1:] - 1, max_probe_depth)
    sizes = high * (width + 1) - low * (width - 1) + 1
    offsets = concat_ranges(low * (width - 1), sizes)
    low = np.repeat(low, sizes)
    high = np.repeat(high, sizes)
    return (
        offsets,
        low,
        (offsets % width == 0)
        & (offsets >= low * width)
        & (offsets <= np.minimum(high, max_segment_depth) * width),
    )


class _SubstringHasher:
    """Hashes the segments of lines and, optionally, their probes."""

    def __init__(self, tolerance: EditTolerance, with_probes: bool):
        self._tolerance = tolerance
        self._with_probes = with_probes
        self._layout, self._side = lru_cache(maxsize=1)(self._lay_out), lru_cache(
            maxsize=4
        )(self._lay_out_side)
        self._powers = np.zeros((2, 0), np.uint64)

    def classes(self, line_length: int) -> Iterator[range]:
        """Yield the length classes for which a line of this length produces keys."""
        length = max(line_length, self._tolerance.long_from)
        while length <= (
            self._tolerance.longest_partner(line_length)
            if self._with_probes
            else line_length
        ):
            lengths = _length_class(length, self._tolerance)
            yield lengths
            length = lengths.stop

    def keys(
        self, lines: pa.Array, spec: _BloomFilterSpec | None = None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Hash equal-length lines for one or all filters. Return the keys, a segment mask, and the keys per line."""
        code_points = to_code_points(lines).reshape(len(lines), -1)
        starts, ends, salts, is_segment = self._layout(code_points.shape[1], spec)
        max_end = ends.max(initial=0)
        min_start = starts.min(initial=max_end)
        if self._powers.shape[1] <= max_end:
            self._powers = np.cumprod(
                np.repeat(
                    [[GOLDEN_RATIO_64], [_GOLDEN_RATIO_64_INVERSE]], 2 * max_end, axis=1
                ),
                axis=1,
            )
        prefix_sums = np.zeros((len(lines), max_end - min_start + 1), np.uint64)
        np.cumsum(
            code_points[:, min_start:max_end]
            * self._powers[0, min_start + 1 : max_end + 1],
            axis=1,
            out=prefix_sums[:, 1:],
        )
        keys = prefix_sums.take(ends - min_start, axis=1)
        keys -= prefix_sums.take(starts - min_start, axis=1)
        keys *= self._powers[1][starts]
        keys += salts
        return keys.ravel(), np.tile(is_segment, len(lines)), len(is_segment)

    def _lay_out(
        self, line_length: int, spec: _BloomFilterSpec | None
    ) -> list[np.ndarray]:
        """Return each substring's start, its end, the salt identifying its index, and whether it is a segment."""
        tolerance = self._tolerance
        parts = [
            [np.zeros(0, dtype) for dtype in (np.int64, np.int64, np.uint64, bool)]
        ]
        for lengths in [spec.lengths] if spec else self.classes(line_length):
            width = _segment_width(lengths, tolerance)
            max_edits = tolerance.edits(
                min(lengths[-1], tolerance.longest_partner(line_length))
            )
            for from_end in (0, 1):
                max_segment_depth = (
                    (tolerance.edits(line_length) - from_end) // 2
                    if line_length in lengths
                    else -1
                )
                offsets, salts, is_segment = self._side(
                    lengths,
                    spec,
                    from_end,
                    (max_edits - from_end) // 2,
                    max_segment_depth,
                )
                in_bounds = offsets <= line_length - width
                starts = (
                    line_length - width - offsets[in_bounds]
                    if from_end
                    else offsets[in_bounds]
                )
                parts.append(
                    [starts, starts + width, salts[in_bounds], is_segment[in_bounds]]
                )
        return [np.concatenate(column) for column in zip(*parts, strict=True)]

    def _lay_out_side(
        self,
        lengths: range,
        spec: _BloomFilterSpec | None,
        from_end: int,
        max_probe_depth: int,
        max_segment_depth: int,
    ) -> tuple[np.ndarray, ...]:
        """Return the part of a layout anchored at one end. All lengths with the same edit threshold share it."""
        offsets, buckets, is_segment = _side_layout(
            _segment_width(lengths, self._tolerance),
            max_probe_depth,
            max_segment_depth,
            self._with_probes,
        )
        if spec:
            ranks = (
                self._tolerance.edits(lengths[-1]) - buckets if from_end else buckets
            )
            in_shard = (ranks >= spec.ranks.start) & (ranks < spec.ranks.stop)
            offsets = offsets[in_shard]
            buckets = buckets[in_shard]
            is_segment = is_segment[in_shard]
        return (
            offsets,
            mix64((lengths.start**2 + 2 * buckets + from_end).view(np.uint64)),
            is_segment,
        )


@lru_cache(maxsize=2)
def _get_substring_hasher(
    tolerance: EditTolerance, with_probes: bool
) -> _SubstringHasher:
    return _SubstringHasher(tolerance, with_probes)


def _group_runs_by_filter(
    batches: Iterator[pa.RecordBatch],
    sheets: Sequence[_BloomFilterSpec],
    hasher: _SubstringHasher,
) -> Iterator[tuple[_BloomFilterSpec, list[pa.RecordBatch]]]:
    """Yield each filter spec with the runs of equal-length lines that have keys in it.

    Runs are buffered and flushed after about ``_SLICE_CHARS`` bytes of text, so a spec may be yielded more than once.
    """
    specs_by_class = {}
    runs_by_spec = {}
    buffered_bytes = 0
    for spec in sheets:
        specs_by_class.setdefault(spec.lengths, []).append(spec)
    for batch in batches:
        line_lengths = column_to_numpy(batch, "chars")
        offsets = to_byte_buffer(batch["line"])[1]
        for start, end in pairwise(
            [
                *find_run_starts(line_lengths, offsets[:-1] // _HASH_BATCH_BYTES),
                len(line_lengths),
            ]
        ):
            for lengths in hasher.classes(int(line_lengths[start])):
                for spec in specs_by_class.get(lengths, ()):
                    runs_by_spec.setdefault(spec, []).append(
                        batch.slice(start, end - start)
                    )
        buffered_bytes += offsets[-1]
        if buffered_bytes >= _SLICE_CHARS:
            yield from runs_by_spec.items()
            runs_by_spec, buffered_bytes = {}, 0
    yield from runs_by_spec.items()


def _bloom_filter_slots(
    keys: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and its bit mask within that word. ``n_words`` must be a power of two."""
    return (keys >> 65 - n_words.bit_length()).view(np.int64), _BLOOM_BIT_PATTERNS.take(
        keys.view(np.int64) >> 28 & 4095
    )


def _write_bloom_filters(
    lines: DataFrame,
    sheets: Sequence[_BloomFilterSpec],
    tolerance: EditTolerance,
    staging: StagingArea,
) -> str:
    """Write the Bloom filters and return their directory.

    An overloaded filter gives more false positives, but never a false negative.
    """
    n_words_by_filter = {spec.number: spec.n_words for spec in sheets}

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        hasher = _get_substring_hasher(tolerance, False)
        for spec, runs in _group_runs_by_filter(batches, sheets, hasher):
            keys = np.sort(
                np.concatenate([hasher.keys(run["line"], spec)[0] for run in runs])
            )
            keys = keys[find_run_starts(keys)]
            parts = _bloom_filter_slots(keys, spec.n_words)[0] // _FILTER_PART_WORDS
            starts = find_run_starts(parts)
            packed = as_binary(keys, np.append(starts, len(keys)))
            yield {
                "sheet": np.full(len(starts), spec.number),
                "part": parts[starts],
                "keys": packed,
            }

    def build_filter_part(part: pa.Table) -> pa.Table:
        n_words = n_words_by_filter[part["sheet"][0].as_py()]
        words = np.zeros(min(n_words, _FILTER_PART_WORDS), np.uint64)
        for keys in part["keys"].chunks:
            word_indices, bit_masks = _bloom_filter_slots(
                to_byte_buffer(keys)[0].view(np.uint64), n_words
            )
            np.bitwise_or.at(words, word_indices & _FILTER_PART_WORDS - 1, bit_masks)
        return pa.table(
            {
                "sheet": part["sheet"][:1],
                "part": part["part"][:1],
                "words": [words.tobytes()],
            }
        )

    keys_by_part = map_partitions(
        lines.select("chars", "line"),
        partition_keys,
        "sheet bigint, part bigint, keys binary",
    )
    filter_parts = keys_by_part.groupBy("sheet", "part").applyInArrow(
        build_filter_part, "sheet bigint, part bigint, words binary"
    )
    return staging.stage_for_tasks(filter_parts, "sheet")


def _read_bloom_filter(folder: str, spec: _BloomFilterSpec) -> np.ndarray:
    words = np.zeros(spec.n_words, np.uint64).reshape(
        -1, min(spec.n_words, _FILTER_PART_WORDS)
    )
    filesystem, path = resolve_filesystem(folder)
    for file_info in filesystem.get_file_info(
        fs.FileSelector(f"{path}/sheet={spec.number}", allow_not_found=True)
    ):
        if file_info.extension == "parquet":
            with filesystem.open_input_file(file_info.path) as file:
                for row in pq.ParquetFile(file).iter_batches(
                    batch_size=1, use_threads=False
                ):
                    words[row["part"][0].as_py()] = to_byte_buffer(row["words"])[
                        0
                    ].view(np.uint64)
    return words.ravel()


def _generate_index_entries(
    batches: Iterator[pa.RecordBatch],
    sheets: Sequence[_BloomFilterSpec],
    tolerance: EditTolerance,
    filters: str,
) -> Iterator[dict]:
    """Yield each line's segment keys and the probe keys that pass the Bloom filter, deduplicated per line.

    ``2 ** scale`` is an upper bound on the line's length.
    """
    hasher = _get_substring_hasher(tolerance, True)
    for spec, runs in _group_runs_by_filter(batches, sheets, hasher):
        bloom_filter = _read_bloom_filter(filters, spec)
        for run in runs:
            keys, is_segment, keys_per_line = hasher.keys(run["line"], spec)
            word_indices, bit_masks = _bloom_filter_slots(keys, spec.n_words)
            hits = np.flatnonzero(
                bloom_filter.take(word_indices) & bit_masks == bit_masks
            )
            if len(hits):
                keys = mix64(keys[hits]).view(np.int64)
                is_segment = is_segment[hits]
                ids = column_to_numpy(run, "id")[hits // keys_per_line]
                order = np.argsort((keys + ids) << 1 | ~is_segment)
                hits = order[find_run_starts(keys[order], ids[order])]
                scale = np.full(len(hits), spec.lengths[-1].bit_length(), np.int8)
                yield {
                    "key": keys[hits],
                    "id": ids[hits],
                    "active": is_segment[hits],
                    "scale": scale,
                }


def _build_candidate_groups(
    lines: DataFrame,
    sheets: Sequence[_BloomFilterSpec],
    tolerance: EditTolerance,
    staging: StagingArea,
) -> DataFrame:
    """Return one row per line ``id`` and candidate ``group`` that it shares keys with.

    ``active`` is true if one of the shared keys is a segment of the line. ``home`` is the first group in which the
    line is active, or the current group if there is no earlier one.
    """
    filter_dir = _write_bloom_filters(lines, sheets, tolerance, staging)
    shared_keys = find_duplicate_key_entries(
        lines.select("id", "chars", "line"),
        "key bigint, id bigint, active boolean, scale tinyint",
        int(
            lines.agg(F.coalesce(F.sum("chars"), F.lit(0))).first()[0] * tolerance.share
        ),
        partial(
            _generate_index_entries,
            sheets=sheets,
            tolerance=tolerance,
            filters=filter_dir,
        ),
    )
    shared_keys = staging.stage(shared_keys)
    groups = shared_keys.groupBy("key").agg(
        F.min("id").alias("group"), F.max("active").alias("indexed")
    )
    members = shared_keys.join(
        staging.stage(groups.filter("indexed").drop("indexed")), "key"
    ).groupBy("group", "id")
    members = members.agg(
        F.max("active").alias("active"), F.max("scale").alias("scale")
    )
    first_active_group = F.min(F.when(F.col("active"), F.col("group"))).over(
        Window.partitionBy("id")
    )
    return staging.stage(
        members.withColumn("home", F.least("group", first_active_group))
    )


def _verify_candidates(
    candidates: DataFrame,
    lines: DataFrame,
    place: Sequence[str],
    tolerance: EditTolerance,
    staging: StagingArea,
) -> DataFrame:
    """Return the positions of lines that are near duplicates of an earlier line in one of their candidate groups."""

    def lookup_lines(members: DataFrame) -> DataFrame:
        return lines.join(
            broadcast_if_small(staging.stage(members.select("id").distinct())),
            "id",
            "left_semi",
        )

    length_bound = F.expr("shiftleft(1L, scale)")
    candidate_lines = lookup_lines(candidates).select("id", "chars", "line")
    sketches = map_text_batches(
        candidate_lines, sketch_lines, "id bigint, chars int, sketch binary", "line"
    )
    prefilter = partial(resembling_members, edits=tolerance.edits)
    shortlist = compare_in_tiles(
        candidates.withColumn("weight", length_bound / 8),
        sketches,
        ["id"],
        prefilter,
        candidates.schema.toDDL(),
    )
    shortlist = staging.stage(shortlist.distinct())
    verify = partial(later_of_near_lines, place=place, edits=tolerance.edits)
    schema = lines.select(*place).schema
    return compare_in_tiles(
        shortlist.withColumn("weight", length_bound),
        lookup_lines(shortlist),
        ["id"],
        verify,
        schema.toDDL(),
    )
