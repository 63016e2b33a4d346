"""Cluster near-duplicate documents with an exact Jaccard similarity join on parity sketches.

1. Deduplicate identical texts so that each distinct text is one graph node.
2. Within a size band, split every sketch at the same boundaries. Similar nodes differ in few parts, so by the
   pigeonhole principle they share at least one of each node's rarest parts. Those parts are the join keys.
3. For each key, pick the node with the highest typicality (mean part frequency) as leader. Keys with the same
   leader form one candidate group.
4. Verify each node against its best leader, which resolves a large cluster of near duplicates in linear time. Then
   compare only the group members that are still unconnected, first by Hamming distance and then by exact Jaccard.
5. The resulting edges yield the same connected components as the full similarity graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.llm.arrays import column_to_numpy, split_batches
from zonepulse.llm.components import connected_components
from zonepulse.llm.documents import (
    KEY,
    document_id,
    document_key,
    fingerprint,
    to_keyed_rows,
    unpack_rows,
    sanitized_text,
)
from zonepulse.llm.grouping import (
    compare_in_tiles,
    find_duplicate_key_entries,
    with_group_aggregates,
)
from zonepulse.llm.parity_sketch import ShingleSimilarity, fold_sketches
from zonepulse.llm.runtime import (
    StagingArea,
    broadcast_if_small,
    map_text_batches,
    stage_result,
)

_TEXT_HASH_COLUMNS = ["hash_a", "hash_b"]
_LINK_SCHEMA = "node bigint, other bigint, jaccard double"


class _Candidates(NamedTuple):
    """Candidate generation output: distinct texts (nodes), sketch sizes, candidate groups and group members' texts."""

    texts: DataFrame
    sketches: DataFrame
    groups: DataFrame
    contents: DataFrame


def compute_jaccard_components(
    docs: DataFrame, threshold: float = 0.75, n_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` (in rows) and ``copy_of`` for each row.

    Text is tokenized on ASCII whitespace, and only A-Z is lowercased. Each document is represented by its set of
    ``n_words``-word shingles, or by a single shingle if it has fewer words. Two documents are connected when their
    Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest id in the connected component,
    and ``copy_of`` is the smallest id with identical text.

    Null, empty and blank texts match nothing, and long texts are not truncated. Rows with null or duplicate ids
    are matched by text like any other row; ``component_id`` is null only if every id in the component is null.
    Other columns are dropped, and empty input returns no rows.
    """
    hashed_docs = docs.select(document_id(), *fingerprint(sanitized_text()))
    return hashed_docs.join(
        _cluster_distinct_texts(docs, threshold, n_words), _TEXT_HASH_COLUMNS, "left"
    ).select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        F.coalesce("head.doc_id", "doc_id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        F.coalesce("first.doc_id", "doc_id").alias("copy_of"),
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.75, n_words: int = 5
) -> DataFrame:
    """Return one row per similar pair of distinct texts: ``doc_id``, the later ``other_id`` and their ``jaccard``.

    Each text is identified by its ``copy_of`` id, and matching follows ``compute_jaccard_components``. Unlike in
    that function, n near duplicates cost O(n^2) comparisons and output rows.
    """
    similarity = _build_similarity(threshold, n_words)
    with StagingArea(docs.sparkSession, "jaccard") as staging:
        candidates = _generate_candidates(docs, similarity, staging)
        all_members = candidates.groups.withColumns(
            {"label": F.col("node"), "active": F.lit(True)}
        )
        edges = _verify_candidates(
            all_members, candidates.contents, similarity, spanning=False
        )
        for endpoint in ("node", "other"):
            edges = edges.join(
                candidates.texts.selectExpr(
                    f"node AS {endpoint}", f"first AS {endpoint}_document"
                ),
                endpoint,
            )
        pairs = edges.selectExpr(
            "sort_array(array(node_document, other_document)) AS ends", "jaccard"
        ).distinct()
        id_pairs = pairs.selectExpr(
            "ends[0].doc_id AS doc_id", "ends[1].doc_id AS other_id", "jaccard"
        )
        return stage_result(id_pairs, "links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, n_words: int = 5
) -> DataFrame:
    """Keep only the first document, in corpus order, of each component from ``compute_jaccard_components``.

    Documents with no words are kept. Rows with the same id and text are deduplicated. The schema is unchanged.
    """
    members = docs.select(*document_key(), *fingerprint(sanitized_text())).join(
        _cluster_distinct_texts(docs, threshold, n_words), _TEXT_HASH_COLUMNS
    )
    duplicate_keys = members.filter(
        "order_id != head.order_id OR text_hash != head.text_hash"
    ).select(*KEY)
    # Spark also applies the one-row-per-document limit before the shuffle, so duplicate rows cannot cause skew.
    numbered_rows = to_keyed_rows(docs).withColumn(
        "copy", F.row_number().over(Window.partitionBy(*KEY).orderBy(*KEY))
    )
    return unpack_rows(
        numbered_rows.filter("copy = 1").join(
            duplicate_keys.distinct(), list(KEY), "left_anti"
        )
    )


def _build_similarity(threshold: float, n_words: int) -> ShingleSimilarity:
    if not 0 < threshold <= 1 or n_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and n_words at least 1."
        )
    return ShingleSimilarity(n_words, Fraction(threshold).limit_denominator(10**6))


def _cluster_distinct_texts(
    docs: DataFrame, threshold: float, n_words: int
) -> DataFrame:
    """Return each distinct non-blank text's ``first`` document, ``n_shingles``, and component ``head`` and ``size``."""
    similarity = _build_similarity(threshold, n_words)
    with StagingArea(docs.sparkSession, "jaccard") as staging:
        candidates = _generate_candidates(docs, similarity, staging)
        nodes = staging.stage(
            candidates.texts.join(
                candidates.sketches.select("node", "n_shingles").distinct(), "node"
            )
            .join(
                connected_components(
                    _find_spanning_edges(candidates, similarity, staging), staging
                ),
                "node",
                "left",
            )
            .select(
                *_TEXT_HASH_COLUMNS,
                "first",
                "n_rows",
                "n_shingles",
                F.coalesce("root", "node").alias("root"),
            )
        )
        clusters = with_group_aggregates(
            nodes,
            "root",
            _TEXT_HASH_COLUMNS,
            head=(F.min, "first"),
            size=(F.sum, "n_rows"),
        )
        return stage_result(clusters.drop("root", "n_rows"), "classes")


def _generate_candidates(
    docs: DataFrame, similarity: ShingleSimilarity, staging: StagingArea
) -> _Candidates:
    document = F.struct(*document_key(), document_id()).alias("document")
    texts = staging.stage(
        docs.select(*fingerprint(sanitized_text()), document, sanitized_text())
        .groupBy(*_TEXT_HASH_COLUMNS)
        .agg(
            F.min("document").alias("first"),
            F.count("*").alias("n_rows"),
            F.first("text").alias("text"),
        )
        .withColumns(
            {"node": F.monotonically_increasing_id(), "weight": F.octet_length("text")}
        )
    )
    node_texts = texts.select("node", "text")
    schema = (
        "node bigint, band tinyint, n_shingles bigint, n_parts bigint, n_spare bigint"
    )
    sketch_sizes = staging.stage(
        map_text_batches(
            node_texts, partial(_compute_sketch_sizes, similarity=similarity), schema
        )
    )
    groups = staging.stage(
        _build_candidate_groups(
            staging.stage(
                _select_rarest_parts(node_texts, sketch_sizes, similarity, staging)
            ),
            texts,
        )
    )
    member_texts = staging.stage(
        node_texts.join(broadcast_if_small(groups.select("node")), "node", "left_semi")
    )
    return _Candidates(texts, sketch_sizes, groups, member_texts)


def _iter_banded_parts(
    batch: pa.RecordBatch, similarity: ShingleSimilarity
) -> Iterator[tuple[int, int, int, np.ndarray]]:
    for node, sketch in zip(
        batch["node"].to_pylist(), similarity.sketches(batch["text"]), strict=True
    ):
        for band in similarity.bands(len(sketch)):
            yield node, band, len(sketch), similarity.part_keys(sketch, band)


def _compute_sketch_sizes(batch: pa.RecordBatch, similarity: ShingleSimilarity) -> dict:
    """Compute sketch sizes per node and band. ``n_spare`` is how many parts the join can skip without missing a match."""
    rows = [
        (node, band, size, len(keys), len(keys) - similarity.reach(size) - 1)
        for node, band, size, keys in _iter_banded_parts(batch, similarity)
    ]
    columns = np.array(rows, np.int64).reshape(-1, 5).T
    return dict(
        zip(("node", "band", "n_shingles", "n_parts", "n_spare"), columns, strict=True)
    )


def _select_rarest_parts(
    node_texts: DataFrame,
    sketch_sizes: DataFrame,
    similarity: ShingleSimilarity,
    staging: StagingArea,
) -> DataFrame:
    """Return ``key``, ``node`` and ``typicality`` for shared parts, excluding each node's ``n_spare`` most frequent."""

    def extract_part_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches(batches, "text"):
            for node, band, _, keys in _iter_banded_parts(batch, similarity):
                yield {
                    "key": keys,
                    "node": np.full(len(keys), node),
                    "band": np.full(len(keys), band, np.int8),
                }

    n_parts = sketch_sizes.agg(F.sum("n_parts")).first()[0] or 0
    shared_parts = staging.stage(
        find_duplicate_key_entries(
            node_texts,
            "key bigint, node bigint, band tinyint",
            n_parts,
            extract_part_keys,
        )
    )
    # Stage the counts: AQE splits a skewed key when joining with a table, but not when joining with an aggregate.
    parts_with_counts = shared_parts.join(
        staging.stage(shared_parts.groupBy("key").agg(F.count("*").alias("n_holders"))),
        "key",
    )
    frequency_window = Window.partitionBy("node", "band").orderBy(
        F.desc("n_holders"), "key"
    )
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_parts = parts_with_counts.join(sketch_sizes, ["node", "band"]).withColumns(
        {
            "rank": F.row_number().over(frequency_window),
            "typicality": F.sum("n_holders").over(unbounded_window) / F.col("n_parts"),
        }
    )
    return ranked_parts.filter("rank > n_spare").select("key", "node", "typicality")


def _build_candidate_groups(parts: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``group``, with the node's ``weight``. The group id is its ``leader``'s node id."""
    leader_agg = F.max, F.struct("typicality", "node")
    parts_with_leader = with_group_aggregates(
        parts, "key", ["node"], leader=leader_agg, n_nodes=(F.sum, F.lit(1))
    )
    members = (
        parts_with_leader.filter("n_nodes > 1").select("node", "leader").distinct()
    )
    return members.join(texts.select("node", "weight"), "node").withColumn(
        "group", F.col("leader.node")
    )


def _find_spanning_edges(
    candidates: _Candidates, similarity: ShingleSimilarity, staging: StagingArea
) -> DataFrame:
    """Return verified edges, first from each node to its best leader, then within groups that remain disconnected."""

    def verify(members: DataFrame) -> DataFrame:
        return staging.stage(
            _verify_candidates(
                members, candidates.contents, similarity, spanning=True
            ).drop("jaccard")
        )

    groups = candidates.groups
    is_leader = F.col("node") == F.col("group")
    best_groups = groups.groupBy("node", "weight", is_leader.alias("active")).agg(
        F.max("leader")["node"].alias("group")
    )
    leader_edges = verify(best_groups.withColumn("label", F.col("node")))

    labelled = groups.join(leader_edges, "node", "left").withColumn(
        "label", F.coalesce("other", "node")
    )
    with_label_range = with_group_aggregates(
        labelled, "group", ["node"], low=(F.min, "label"), high=(F.max, "label")
    )
    unresolved = with_label_range.filter("low != high").withColumn(
        "active", ~is_leader & (F.col("label") != F.col("group"))
    )
    return leader_edges.unionByName(verify(staging.stage(unresolved)))


def _verify_candidates(
    members: DataFrame,
    node_texts: DataFrame,
    similarity: ShingleSimilarity,
    spanning: bool,
) -> DataFrame:
    def compare_tiles(batch: pa.RecordBatch, offsets: np.ndarray) -> dict:
        sketches = (
            sketch
            for chunk in split_batches([batch], "text")
            for sketch in similarity.sketches(chunk["text"])
        )
        edges = []
        for start, end in pairwise(offsets):
            tile_sketches = [next(sketches) for _ in range(start, end)]
            edges += _find_tile_edges(
                batch.slice(start, end - start), tile_sketches, similarity, spanning
            )
        return {
            name: [edge[i] for edge in edges]
            for i, name in enumerate(("node", "other", "jaccard"))
        }

    members = members.select("group", "node", "weight", "label", "active")
    return compare_in_tiles(members, node_texts, ["node"], compare_tiles, _LINK_SCHEMA)


def _find_tile_edges(
    tile: pa.RecordBatch,
    sketches: list[np.ndarray],
    similarity: ShingleSimilarity,
    spanning: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield edges between similar rows with different labels. If ``spanning``, skip pairs that are already connected."""
    nodes, active, block, partner = (
        column_to_numpy(tile, name) for name in ("node", "active", "block", "partner")
    )
    labels = column_to_numpy(tile, "label").copy()
    texts = tile["text"]
    sizes = np.array([len(sketch) for sketch in sketches])
    bits = fold_sketches(sketches)
    get_shingles = lru_cache(maxsize=16)(
        lambda row: similarity.shingles(texts[row].as_buffer().to_pybytes())
    )
    pending = np.ones(len(nodes), bool)
    for row in np.flatnonzero(active).tolist():
        pending[row] = False
        max_distances = similarity.max_difference(sizes, sizes[row])
        eligible = pending & (block == partner[row]) & (labels != labels[row])
        candidates = np.flatnonzero(
            eligible & (np.abs(sizes - sizes[row]) <= max_distances)
        )
        distances = np.bitwise_count(bits[candidates] ^ bits[row]).sum(
            axis=1, dtype=np.int64
        )
        within_bound = distances <= max_distances[candidates]
        candidates = candidates[within_bound][np.argsort(distances[within_bound])]
        while len(candidates):
            other = int(candidates[0])
            candidates = candidates[1:]
            if jaccard := similarity.of_link(get_shingles(row), get_shingles(other)):
                yield nodes[other], nodes[row], jaccard
                if spanning:
                    labels[labels == labels[other]] = labels[row]
                    candidates = candidates[labels[candidates] != labels[row]]
