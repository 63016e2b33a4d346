import math
import random

import numpy as np
import pytest

from tests.llm.support import generate_text
from zonepulse.llm.block_max import BlockMaxIndex

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic placeholders for toxic terms.
TOXIC_WORDS = ["grumbly", "snarf", "blorp", "zonker"]


def generate_labelled_text(seed):
    toxic_words = random.Random(seed).sample(TOXIC_WORDS, 2) if seed % 8 == 0 else []
    return " ".join([generate_text(seed, 60), *toxic_words])


def test_block_max_search_matches_brute_force():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (1500, 30)) * (rng.random((1500, 30)) < 0.08) / 4
    rows, terms = np.nonzero(matrix)
    index = BlockMaxIndex(rows, terms, matrix[rows, terms], 30)
    for query in matrix[:100]:
        dot_products = matrix @ query
        expected_rows = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[row] > 0
        ]
        actual_rows, scores = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        assert (actual_rows.tolist(), scores.tolist()) == (
            expected_rows,
            dot_products[expected_rows].tolist(),
        )
