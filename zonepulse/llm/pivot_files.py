"""A single shard of a permutation index, implemented as a metric inverted file (Amato and Savino, 2008).

Similar vectors rank the pivots in a similar order. Each vector is added to the posting lists of its nearest
pivots, along with the pivot's rank. A query accumulates Spearman's footrule distance from the posting lists
of its own nearest pivots.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from zonepulse.llm.arrays import lengths_to_offsets, concat_ranges

NEAR_DUPLICATE_COSINE = 0.99

_ROWS_PER_BATCH = 512


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def drop_near_duplicate_vectors(unit_vectors: np.ndarray) -> np.ndarray:
    """Drop unit vectors that are near-duplicates of an earlier one.

    Near-duplicate pivots would displace the other pivots from the truncated permutations.
    """
    is_duplicate = np.zeros(len(unit_vectors), bool)
    for start in range(0, len(unit_vectors), _ROWS_PER_BATCH):
        end = start + _ROWS_PER_BATCH
        is_duplicate[start:end] = np.tril(
            unit_vectors[start:end] @ unit_vectors[:end].T > NEAR_DUPLICATE_COSINE,
            start - 1,
        ).any(axis=1)
    return unit_vectors[~is_duplicate]


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, depth: int
) -> np.ndarray:
    """Return the indices of each vector's ``depth`` nearest pivots by cosine similarity, nearest first."""
    permutations = []
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        distances = -l2_normalize(vectors[start : start + _ROWS_PER_BATCH]) @ pivots.T
        nearest = np.argpartition(distances, min(depth, len(pivots)) - 1, axis=1)[
            :, :depth
        ]
        sort_order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        permutations.append(
            np.take_along_axis(nearest, sort_order, axis=1).astype(np.int32)
        )
    return np.concatenate(permutations)


def top_k_inner_products(
    vectors: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and values of the ``k`` largest inner products, breaking ties by lowest index.

    Unlike a matrix product, this sums every row in the same order, so identical vectors get identical scores.
    """
    products = (vectors * query).sum(axis=1)
    rows = _top_n_indices(products, k)
    return rows, products[rows]


def _top_n_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the ``n`` largest values in ascending order, breaking ties by lowest index."""
    if n >= len(values):
        return np.arange(len(values))
    threshold = np.partition(values, -n)[-n]
    is_selected = values > threshold
    is_selected[
        np.flatnonzero(values == threshold)[: n - np.count_nonzero(is_selected)]
    ] = True
    return np.flatnonzero(is_selected)


@dataclass(frozen=True)
class PivotPostings:
    """Concatenated posting lists of all pivots. A posting holds a vector's row and the pivot's rank for that vector."""

    offsets: np.ndarray
    rows: np.ndarray
    positions: np.ndarray

    @classmethod
    def build(cls, permutations: np.ndarray, n_pivots: int) -> PivotPostings:
        rows, positions = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), permutations.shape[1]
        )
        offsets = lengths_to_offsets(
            np.bincount(permutations.ravel(), minlength=n_pivots)
        )
        return cls(offsets, rows.astype(np.int32), positions.astype(np.int16))

    def footrule(self, permutation: np.ndarray, n_rows: int) -> np.ndarray:
        """Return the footrule distance from each row to a query's ``permutation``.

        A pivot missing from either permutation is ranked just past the end of the query's permutation.
        """
        sizes = self.offsets[permutation + 1] - self.offsets[permutation]
        postings = concat_ranges(self.offsets[permutation], sizes)
        query_depth = len(permutation)
        index_depth = len(self.rows) // n_rows
        max_ranks = np.maximum(
            self.positions[postings],
            np.repeat(np.arange(query_depth, dtype=np.int16), sizes),
        )
        disjoint_distance = (
            query_depth * (query_depth + 1) // 2
            + index_depth * (2 * query_depth - index_depth + 1) // 2
        )
        return disjoint_distance - 2 * np.bincount(
            self.rows[postings], query_depth - max_ranks, n_rows
        )


def search_shard(
    ids: np.ndarray,
    vectors: np.ndarray,
    postings: PivotPostings,
    cosine_coeffs: np.ndarray,
    queries: list[tuple[int, np.ndarray, np.ndarray]],
    k: int,
    n_reranked: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the ids and scores of the top ``k`` rows for each query (id, vector, pivot permutation).

    ``ids`` must be sorted in ascending order. A row's score is estimated from its norm and the cosine
    predicted by its footrule distance. The top ``n_reranked`` candidates are scored exactly, as is any other
    row whose estimate reaches the k-th score, which matters for near-duplicates. Exact duplicates that
    could only lose a tie-break are skipped.
    """
    norms = np.linalg.norm(vectors, axis=1)
    group_ids = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    excess_duplicates = np.argsort(group_ids, kind="stable")[
        concat_ranges(0, np.bincount(group_ids)) > k
    ]

    def rerank(
        candidates: np.ndarray, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = candidates[ids[candidates] != query_id]
        rows, scores = top_k_inner_products(vectors[candidates], query, k)
        return ids[candidates[rows]], scores

    def search(
        query_id: int, query: np.ndarray, permutation: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        estimates = (
            np.linalg.norm(query)
            * norms
            * np.polyval(cosine_coeffs, postings.footrule(permutation, len(ids)))
        )
        estimates[excess_duplicates] = -np.inf
        top_ids, scores = rerank(
            _top_n_indices(estimates, n_reranked + 1), query_id, query
        )
        candidates = np.flatnonzero(estimates >= scores.min(initial=np.inf))
        return (
            rerank(candidates, query_id, query)
            if len(candidates) > n_reranked + 1
            else (top_ids, scores)
        )

    return [search(*query) for query in queries]
