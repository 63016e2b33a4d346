import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import edge_case_rows, generate_text, normalize_rows
from zonepulse.llm.parity_sketch import ShingleSimilarity, fold_sketches


def shingle_set(text, n_words):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[i : i + n_words]) for i in range(max(len(words) - n_words + 1, 1))
    } - {()}


def least(ids):
    return min(set(ids) - {None}, default=None)


def brute_force_components(rows, threshold_pct=75, n_words=5):
    shingle_sets = [shingle_set(text, n_words) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    members = {
        label: [
            row[0]
            for row, row_label in zip(rows, labels, strict=True)
            if row_label == label
        ]
        for label in labels
    }
    exact_duplicate_ids = [
        [doc_id for doc_id, text in rows if text == row[1]] if shingles else [row[0]]
        for row, shingles in zip(rows, shingle_sets, strict=True)
    ]
    return normalize_rows(
        (
            row[0],
            len(shingles),
            least(members[label]),
            len(members[label]),
            least(duplicate_ids),
        )
        for row, shingles, label, duplicate_ids in zip(
            rows, shingle_sets, labels, exact_duplicate_ids, strict=True
        )
    )


def mutate_words(text, seed, n_changes):
    rng, words = random.Random(seed), text.split(" ")
    for i in range(n_changes):
        words[rng.randrange(len(words))] = f"w{seed}x{i}"
    return " ".join(words)


def build_adversarial_corpus():
    texts = [mutate_words(generate_text(n % 6, 150), n, n % 7) for n in range(100)]
    chain_words = generate_text(50, 600).split()
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 400, 14)]
    # Cover set sizes on both sides of a band boundary and of the similarity threshold.
    for seed, sizes in enumerate(
        [(768, 1024), (767, 1024), (1023, 1364), (1023, 1365), (3, 4), (2, 3)], 60
    ):
        texts += [
            " ".join(generate_text(seed, 1400).split()[: size + 4]) for size in sizes
        ]
    texts += [
        f"{generate_text(70, 60)} {generate_text(100 + n, n)}" for n in range(4, 40)
    ]
    texts += [
        "One two",
        "one\tTWO\n",
        "one two three",
        "É a",
        "é a",
        "a b",
        "a b",
        *[generate_text(80, 30)] * 20,
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts)) + edge_case_rows()


def test_hamming_distance_never_exceeds_the_symmetric_difference():
    shingle_hashes = np.random.default_rng(0).integers(0, 2**64, 400, np.uint64)
    sketches = fold_sketches(
        [shingle_hashes[shift : shift + 200] for shift in range(200)]
    )
    distances = np.bitwise_count(sketches ^ sketches[0]).sum(axis=1)
    assert (distances <= 2 * np.arange(200)).all() and distances[-1] > 200


def test_similar_sets_share_a_join_key_when_all_shingles_are_in_one_partition():
    similarity = ShingleSimilarity(5, Fraction(3, 4))
    shingle_hashes = np.arange(1, 5, dtype=np.uint64)
    assert set(similarity.part_keys(shingle_hashes[:3], 0)) & set(
        similarity.part_keys(shingle_hashes, 0)
    )
