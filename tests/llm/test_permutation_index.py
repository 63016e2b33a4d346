import math

import numpy as np
import pytest
from zonepulse.llm.pivot_files import (
    PivotPostings,
    l2_normalize,
    drop_near_duplicate_vectors,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(matrix, query_id, k=20):
    scores = (matrix.astype(float) * matrix[query_id].astype(float)).sum(axis=1)
    neighbors = [row for row in np.argsort(-scores, kind="stable") if row != query_id][
        :k
    ]
    return [(query_id, rank, row, scores[row]) for rank, row in enumerate(neighbors, 1)]


def test_inverted_index_footrule_distance_matches_reference():
    rng = np.random.default_rng(0)
    permutations = np.stack([rng.permutation(30)[:5] for _ in range(50)])
    query = rng.permutation(30)[:10]

    def get_pivot_ranks(permutation):
        return np.array(
            [
                list(permutation).index(pivot) if pivot in permutation else 10
                for pivot in range(30)
            ]
        )

    expected = [
        np.abs(get_pivot_ranks(permutation) - get_pivot_ranks(query)).sum()
        for permutation in permutations
    ]
    assert (
        PivotPostings.build(permutations, 30).footrule(query, 50).tolist() == expected
    )


def test_pivot_candidate_deduplication_keeps_first_near_duplicate():
    matrix = np.random.default_rng(0).normal(size=(1500, 24))
    matrix[3::3] = 2 * matrix[0] + 1e-3 * matrix[3::3]
    unit_vectors = l2_normalize(matrix)
    assert np.array_equal(
        drop_near_duplicate_vectors(unit_vectors),
        np.delete(unit_vectors, np.s_[3::3], axis=0),
    )
