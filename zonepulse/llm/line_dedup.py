"""Remove lines that duplicate an earlier line, exactly or within a length-dependent edit distance.

Near duplicates are found with a segment-partition join (Pass-Join; Li et al., 2011). If a line is split into
``max_edits + 1`` disjoint segments, any ``max_edits`` edits leave at least one unchanged. Each distinct line is
therefore indexed by its segments, and probes the index with the few substrings that could match a segment of a
line of equal or shorter length. The join uses only hashes; text is fetched just to verify the candidates.
Skewed groups, such as templated lines that share a segment, are re-segmented where their lines differ.
Lines long enough to allow more than ``max_edits`` edits need more segments and are handled in ``long_lines``.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from zonepulse.llm.arrays import (
    GOLDEN_RATIO_64,
    to_byte_buffer,
    mix64,
    column_to_numpy,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from zonepulse.llm.documents import (
    KEY,
    KEY_SCHEMA,
    document_key,
    to_keyed_rows,
    unpack_rows,
    sanitized_text,
)
from zonepulse.llm.edit_distance import within_edit_distance
from zonepulse.llm.grouping import (
    compare_in_tiles,
    map_groups,
    find_duplicate_key_entries,
)
from zonepulse.llm.long_lines import EditTolerance, find_long_near_duplicates
from zonepulse.llm.runtime import (
    StagingArea,
    broadcast_if_small,
    map_text_batches,
    stage_result,
)
from zonepulse.llm.segments import (
    Substrings,
    even_substrings,
    substrings_at,
    choose_segment_boundaries,
)
from zonepulse.session import configured

MAX_SEGMENT_LINES = 2048

_SAMPLE_CHARS = 1 << 16
_POSITION_COLUMNS = (*KEY, "line_no")
_POSITION_SCHEMA = f"{KEY_SCHEMA}, line_no int"
_ENTRY_SCHEMA = f"key bigint, {_POSITION_SCHEMA}, weight int, active boolean"
_WHITESPACE_CHARS = " \t\x0b\x0c\r"
_NGRAM_SIZES = (1, 2, 2)

# Intermediate tables are short-lived and hold hashes or distinct lines, so dictionary encoding does not help.
# Use a shuffled hash join to avoid the sort when every partition of one side fits in a hash table.
_SPARK_CONF = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def dedup_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 24, edit_share: float = 0.05
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines``, ``exact_lines`` and ``near_lines`` columns.

    Lines are split on line feeds and numbered from 0. A line is removed if it is an exact duplicate
    (``exact_lines``), or otherwise a near duplicate (``near_lines``), of any earlier line in corpus order, even one
    that was itself removed. The maximum edit distance is the larger of ``max_edits`` and ``edit_share`` times the
    longer line's length, rounded down. Lines shorter than ``min_chars`` characters must match exactly, because a
    few edits can turn them into unrelated lines. Blank lines are kept.

    Every row is returned. Null text stays null and, like empty text, has no lines. Texts and lines may be any
    length. Null ids, ties, duplicate rows and other columns are handled as described in ``documents``, so copies
    of the same row do not remove each other's lines. Empty input returns no rows.
    """
    deduplicated = _with_deduplicated_text(docs, max_edits, min_chars, edit_share)
    return unpack_rows(
        deduplicated,
        **{
            name: F.col(name)
            for name in ("text", "n_lines", "exact_lines", "near_lines")
        },
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 24, edit_share: float = 0.05
) -> DataFrame:
    """Deduplicate as in ``dedup_lines`` without adding columns, and drop documents that become blank as a result."""
    deduplicated = _with_deduplicated_text(docs, max_edits, min_chars, edit_share)
    n_removed = F.size("exact_lines") + F.size("near_lines")
    n_non_blank = F.size(
        F.filter("lines", lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]"))
    )
    should_keep = (n_removed == 0) | (n_non_blank > n_removed)
    return unpack_rows(deduplicated.filter(should_keep), text=F.col("text"))


def _with_deduplicated_text(
    docs: DataFrame, max_edits: int, min_chars: int, edit_share: float
) -> DataFrame:
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars.")
    if not 0 <= edit_share <= 0.5:
        raise ValueError("edit_share must be between 0 and 0.5.")
    tolerance = EditTolerance(max_edits, Fraction(edit_share).limit_denominator(10**6))
    text = F.col("row.text")
    empty_array = F.array().cast("array<int>")
    duplicate_lines = broadcast_if_small(
        _find_duplicate_lines(docs, tolerance, min_chars)
    )
    rows = (
        to_keyed_rows(docs)
        .join(duplicate_lines, list(KEY), "left")
        .select(
            "row",
            F.split(text, "\n").alias("lines"),
            *(
                F.coalesce(name, empty_array).alias(name)
                for name in ("exact_lines", "near_lines")
            ),
        )
    )
    removed_line_nos = F.concat("exact_lines", "near_lines")
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), removed_line_nos),
        lambda i: F.get("lines", i),
    )
    return rows.withColumns(
        {
            "text": F.when(
                F.size(removed_line_nos) > 0, F.array_join(retained_lines, "\n")
            ).otherwise(text),
            "n_lines": F.when(text != "", F.size("lines")).otherwise(0),
        }
    )


def _find_duplicate_lines(
    docs: DataFrame, tolerance: EditTolerance, min_chars: int
) -> DataFrame:
    """Return ``KEY``, ``exact_lines`` and ``near_lines`` for each document that has lines to remove."""
    texts = docs.select(*document_key(), sanitized_text())
    with configured(docs.sparkSession, _SPARK_CONF), StagingArea(
        docs.sparkSession, "lines"
    ) as staging:
        fingerprint_batch = partial(
            _fingerprint_lines, tolerance=tolerance, min_chars=min_chars
        )
        schema = (
            f"{_POSITION_SCHEMA}, hash_a bigint, hash_b bigint, chars int, line string"
        )
        occurrences = staging.stage(
            map_text_batches(texts, fingerprint_batch, schema)
        ).withColumn("place", F.struct(*_POSITION_COLUMNS))
        distinct_lines = staging.stage(
            occurrences.groupBy("hash_a", "hash_b").agg(
                F.min("place").alias("first"),
                F.count("*").alias("n_places"),
                *(F.first(name).alias(name) for name in ("chars", "line")),
            )
        )
        duplicate_hashes = distinct_lines.filter("n_places > 1").select(
            "hash_a", "hash_b", "first"
        )
        exact_duplicates = occurrences.join(
            duplicate_hashes, ["hash_a", "hash_b"]
        ).filter("place != first")
        exact_duplicates = staging.stage(exact_duplicates.select("place.*", "chars"))
        exact_positions = exact_duplicates.select(*_POSITION_COLUMNS)
        short_lines = distinct_lines.filter("line IS NOT NULL").select(
            "first.*", F.col("chars").alias("weight"), "line"
        )
        near_positions = _find_short_near_duplicates(
            short_lines, tolerance.least, min_chars, staging
        )
        if tolerance.share:
            min_length = max(
                tolerance.long_from - tolerance.edits(tolerance.long_from), min_chars
            )
            long_line_dfs = (
                df.filter(F.col("chars") >= min_length)
                for df in (
                    _explode_non_blank_lines(texts),
                    exact_duplicates,
                    distinct_lines,
                )
            )
            near_positions = near_positions.unionByName(
                find_long_near_duplicates(*long_line_dfs, tolerance, staging)
            )
        all_duplicates = exact_positions.withColumn("exact", F.lit(True)).unionByName(
            near_positions.withColumn("exact", F.lit(False))
        )
        per_document = all_duplicates.groupBy(*KEY).agg(
            F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("line_no")))).alias(
                "exact_lines"
            ),
            F.sort_array(
                F.collect_set(F.when(~F.col("exact"), F.col("line_no")))
            ).alias("near_lines"),
        )
        return stage_result(per_document, "repeated-lines")


def _explode_non_blank_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its position and length."""
    lines = texts.select(
        *KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(F.ltrim("line", F.lit(_WHITESPACE_CHARS)) != "").withColumn(
        "chars", F.length("line")
    )


def _pack_substring_hashes(line: str, substrings: Substrings, seed: int = 0) -> bytes:
    return b"".join(
        dict.fromkeys(
            xxh3_64_digest(line[span].encode(), seed + index)
            for span, index in substrings
        )
    )


def _fingerprint_lines(
    batch: pa.RecordBatch, tolerance: EditTolerance, min_chars: int
) -> dict:
    """Return each non-blank line's position, 128-bit hash and length, plus its text if the short-line join needs it."""
    line_metadata, digests, short_lines = [], [], []
    long_threshold = tolerance.long_from if tolerance.share else math.inf
    for row, text in enumerate(batch["text"].to_pylist()):
        for line_no, line in enumerate(text.split("\n")):
            if line.strip(_WHITESPACE_CHARS):
                line_metadata += row, line_no, len(line)
                digests.append(xxh3_128_digest(line.encode()))
                short_lines.append(
                    line if min_chars <= len(line) < long_threshold else None
                )
    rows, line_nos, lengths = np.array(line_metadata, np.int32).reshape(-1, 3).T
    hash_a, hash_b = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    line_columns = {
        "line_no": line_nos,
        "hash_a": hash_a,
        "hash_b": hash_b,
        "chars": lengths,
        "line": short_lines,
    }
    return {name: column_to_numpy(batch, name)[rows] for name in KEY} | line_columns


def _build_index_entries(batch: pa.RecordBatch, max_edits: int) -> dict:
    """Return one entry per key, ``active`` for a line's own segments. Two probe-only entries need not be compared."""
    keys, offsets = to_byte_buffer(batch["keys"])
    n_keys = np.diff(offsets) // 8
    line_columns = {
        name: np.repeat(column_to_numpy(batch, name), n_keys)
        for name in (*_POSITION_COLUMNS, "weight")
    }
    return line_columns | {
        "key": keys.view(np.int64),
        "active": concat_ranges(0, n_keys) <= max_edits,
    }


def _find_short_near_duplicates(
    short_lines: DataFrame, max_edits: int, min_chars: int, staging: StagingArea
) -> DataFrame:
    """Return the positions of the distinct ``short_lines`` that are within ``max_edits`` edits of an earlier one."""

    def index_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["line"].to_pylist()
        keys = [
            _pack_substring_hashes(
                line, even_substrings(len(line), max_edits, min_chars)
            )
            for line in texts
        ]
        return _build_index_entries(
            batch.append_column("keys", pa.array(keys)), max_edits
        )

    n_entries = short_lines.count() * ((max_edits + 1) ** 2 // 2 + 1)
    members = find_duplicate_key_entries(
        short_lines, _ENTRY_SCHEMA, n_entries, partial(map, index_batch)
    )
    members = staging.stage(members.withColumnRenamed("key", "group"))
    lines = staging.stage(
        short_lines.drop("weight").join(
            members.select(*_POSITION_COLUMNS), list(_POSITION_COLUMNS), "left_semi"
        )
    )
    members = _split_skewed_groups(members, lines, max_edits, staging)
    return compare_in_tiles(
        members,
        lines,
        _POSITION_COLUMNS,
        partial(_find_tile_near_duplicates, max_edits=max_edits),
        _POSITION_SCHEMA,
    )


def _split_skewed_groups(
    members: DataFrame, lines: DataFrame, max_edits: int, staging: StagingArea
) -> DataFrame:
    """Split each skewed group with its own segment join. Boundaries come from a sample and affect only performance."""
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("n_lines"),
        F.sum("weight").alias("n_chars"),
        F.max("active").alias("indexed"),
    )
    skewed_groups = staging.stage(
        group_sizes.filter(F.col("n_lines") > MAX_SEGMENT_LINES).hint("rebalance")
    )
    if skewed_groups.isEmpty():
        return members

    def compute_boundaries(batch: pa.RecordBatch, offsets: np.ndarray) -> dict:
        boundaries = [
            choose_segment_boundaries(batch["line"][start:end].to_pylist(), max_edits)
            for start, end in pairwise(offsets)
        ]
        return {
            "group": column_to_numpy(batch, "group")[offsets[:-1]],
            "cuts": boundaries,
        }

    def reindex_batch(batch: pa.RecordBatch) -> dict:
        keys = [
            _pack_substring_hashes(
                line, substrings_at(tuple(boundaries), len(line)), abs(group)
            )
            for group, line, boundaries in zip(
                *batch.select(["group", "line", "cuts"]).to_pydict().values(),
                strict=True,
            )
        ]
        return _build_index_entries(
            batch.append_column("keys", pa.array(keys)), max_edits
        )

    skewed_members = members.join(skewed_groups.filter("indexed"), "group").join(
        lines, list(_POSITION_COLUMNS)
    )
    sample_modulus = F.ceil(
        F.least(F.col("n_chars") / _SAMPLE_CHARS, F.col("n_lines") / 8)
    )
    sample = skewed_members.filter(
        F.xxhash64(*_POSITION_COLUMNS) % sample_modulus == 0
    ).select("group", "line")
    boundaries = staging.stage(
        map_groups(
            sample,
            ["group"],
            ["line"],
            compute_boundaries,
            "group bigint, cuts array<int>",
        )
    )
    default_boundaries = F.array_repeat(F.lit(0), max_edits)
    skewed_members = skewed_members.join(boundaries, "group", "left").withColumn(
        "cuts", F.coalesce("cuts", default_boundaries)
    )
    reindexed = map_text_batches(
        skewed_members, reindex_batch, _ENTRY_SCHEMA, "line"
    ).withColumnRenamed("key", "group")
    return staging.stage(
        members.join(skewed_groups, "group", "left_anti").unionByName(reindexed)
    )


def _find_tile_near_duplicates(
    batch: pa.RecordBatch, offsets: np.ndarray, max_edits: int
) -> dict:
    """Scan each tile in corpus order for near duplicates. Each line stops at its first match, so duplicates are cheap."""
    lines = batch["line"].to_pylist()
    lengths, active, block, partner = (
        column_to_numpy(batch, name)
        for name in ("weight", "active", "block", "partner")
    )
    parities = np.concatenate(
        [
            _ngram_parity_sketches(chunk["line"])
            for chunk in split_batches([batch], "line")
        ],
        axis=1,
    )
    is_duplicate = np.zeros(len(lines), bool)
    later = np.arange(len(lines))
    earlier = np.repeat(offsets[:-1], np.diff(offsets))
    while (pending := (earlier < later) & ~is_duplicate[later]).any():
        later, earlier = later[pending], earlier[pending]
        left, right = later, earlier
        for ngram_size, parity in zip(_NGRAM_SIZES, parities, strict=True):
            within_bound = np.flatnonzero(
                np.bitwise_count(parity[left] ^ parity[right])
                <= 2 * ngram_size * max_edits
            )
            left = left[within_bound]
            right = right[within_bound]
        eligible = (
            (partner[left] == block[right])
            & (active[left] | active[right])
            & (np.abs(lengths[left] - lengths[right]) <= max_edits)
        )
        for row, other in zip(
            left[eligible].tolist(), right[eligible].tolist(), strict=True
        ):
            is_duplicate[row] = within_edit_distance(
                lines[row], lines[other], max_edits
            )
        earlier = earlier + 1
    return {name: batch[name].filter(is_duplicate) for name in _POSITION_COLUMNS}


def _ngram_parity_sketches(lines: pa.Array) -> np.ndarray:
    """Return a 64-bit sketch per n-gram size and line. Each n-gram flips one bit, so an edit flips at most 2n bits."""
    texts = lines.to_pylist()
    padding = "\n" * max(_NGRAM_SIZES)
    code_points = np.frombuffer(
        (padding.join(texts) + padding).encode("utf-32-le"), "<u4"
    )
    starts = lengths_to_offsets([len(text) + len(padding) for text in texts])[:-1]
    parities = []
    for seed, ngram_size in enumerate(_NGRAM_SIZES):
        ngram_hashes = np.full(len(code_points), seed, np.uint64)
        for shift in range(ngram_size):
            ngram_hashes = (
                ngram_hashes + np.roll(code_points, shift)
            ) * GOLDEN_RATIO_64
        parities.append(
            np.bitwise_xor.reduceat(np.uint64(1) << (mix64(ngram_hashes) >> 58), starts)
        )
    return np.stack(parities)
