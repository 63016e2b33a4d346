import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    sort_in_corpus_order,
    apply_random_edits,
    generate_text,
    normalize_rows,
)
from zonepulse.llm import edit_distance, long_lines
from zonepulse.llm.arrays import (
    to_code_points,
    column_to_numpy,
    lengths_to_offsets,
    find_run_starts,
)
from zonepulse.llm.edit_distance import pairs_within_edit_distance, within_edit_distance
from zonepulse.llm.segments import (
    even_substrings,
    substrings_at,
    choose_segment_boundaries,
)


def is_within_edit_distance(a, b, edits):
    if abs(len(a) - len(b)) > edits:
        return False
    mismatch = next(
        (pos for pos, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), None
    )
    if mismatch is None:
        return True
    return edits > 0 and any(
        is_within_edit_distance(a[mismatch + i :], b[mismatch + j :], edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def distance(a, b):
    code_points = np.array([ord(char) for char in b])
    indices = np.arange(len(b) + 1)
    dp_row = indices
    for i, char in enumerate(a, 1):
        dp_row = np.append(
            i, np.minimum(dp_row[1:] + 1, dp_row[:-1] + (code_points != ord(char)))
        )
        dp_row = np.minimum.accumulate(dp_row - indices) + indices
    return dp_row[-1]


def is_near_duplicate(a, b, max_edits):
    edits = max(len(a), len(b)) // 20
    return is_within_edit_distance(a, b, max_edits) or (
        edits > max_edits and abs(len(a) - len(b)) <= edits >= distance(a, b)
    )


def brute_force_line_dedup(rows, max_edits, min_chars):
    seen, results = set(), {}
    for row in sort_in_corpus_order(set(rows)):
        lines, exact_duplicates, near_duplicates = (
            row[1].split("\n") if row[1] else [],
            [],
            [],
        )
        for i, line in enumerate(lines):
            if line in seen and line.strip():
                exact_duplicates.append(i)
            elif line.strip() and any(
                min(len(line), len(other)) >= min_chars
                and is_near_duplicate(line, other, max_edits)
                for other in seen
            ):
                near_duplicates.append(i)
            seen.add(line)
        deduplicated_text = "\n".join(
            line
            for i, line in enumerate(lines)
            if i not in exact_duplicates + near_duplicates
        )
        results[row] = (
            row[0],
            row[1] and deduplicated_text,
            len(lines),
            exact_duplicates,
            near_duplicates,
        )
    return normalize_rows(results[row] for row in rows)


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 5))
def test_banded_edit_distance_matches_recursive_reference(a, b, edits):
    assert within_edit_distance(a, b, edits) == is_within_edit_distance(a, b, edits)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(10, 200),
    st.lists(st.integers(0, 220), max_size=4).map(sorted).map(tuple),
)
def test_near_duplicate_lines_always_share_a_segment(seed, n_chars, boundaries):
    line = generate_text(seed, 60)[:n_chars]
    edits = len(boundaries)
    shorter, longer = sorted((line, apply_random_edits(line, seed, edits)), key=len)
    for get_slices in (
        lambda length: even_substrings(length, edits, edits + 1),
        lambda length: substrings_at(boundaries, length),
    ):
        segments = {
            (shorter[span], index)
            for span, index in get_slices(len(shorter))[: edits + 1]
        }
        assert segments & {
            (longer[span], index) for span, index in get_slices(len(longer))
        }


def test_segment_boundaries_avoid_key_skew_for_templated_lines():
    rng = random.Random(0)
    lines = [
        f"{generate_text(1, 20)} {rng.randbytes(4).hex()} {generate_text(2, 20)} {rng.randbytes(4).hex()}."
        for _ in range(5000)
    ]
    segment_slices = substrings_at(
        tuple(choose_segment_boundaries(lines[:200], 2)), len(lines[0])
    )[:3]
    assert (
        max(
            Counter(
                (line[span], index) for line in lines for span, index in segment_slices
            ).values()
        )
        < 10
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(60, 1500),
    st.sampled_from([["", "#", "##"], [""], ["##"], ["#"]]),
)
def test_long_lines_at_edit_threshold_share_a_join_key(seed, n_chars, replacements):
    rng = random.Random(seed)
    tolerance = long_lines.EditTolerance(2, Fraction(1, 20))
    line = edited = generate_text(seed, 400)[:n_chars]
    for pos in reversed(range(rng.randrange(20), n_chars // 20 * 20, 20)):
        edited = (
            edited[:pos]
            + rng.choice(replacements).replace("##", f"#{edited[pos]}")
            + edited[pos + 1 :]
        )
    hasher = long_lines._get_substring_hasher(tolerance, True)
    (probe_keys, _, _), (keys, is_segment, _) = (
        hasher.keys(pa.array([text])) for text in sorted((line, edited), key=len)
    )
    assert is_segment.sum() == max(len(line), len(edited)) // 20 + 1
    assert set(keys[is_segment]) & set(probe_keys)
    edits = int(distance(line, edited))
    assert within_edit_distance(line, edited, edits) and not within_edit_distance(
        line, edited, edits - 1
    )


@pytest.mark.parametrize("n_pairs", [5, 300])
def test_batched_edit_distance_check_matches_reference(n_pairs):
    rng, texts = random.Random(n_pairs), []
    for seed in range(n_pairs):
        line = generate_text(seed, 150, rng.choice([2, 5000]))[: rng.randrange(700)]
        texts += line, apply_random_edits(line, seed, rng.choice([0, 3, 30, 90]))[
            rng.choice([0, 0, 40, 70]) :
        ] + "𝒳" * (seed % 50)
    left_indices = np.arange(0, len(texts), 2)
    code_points = to_code_points(pa.array(texts))
    offsets = lengths_to_offsets(list(map(len, texts)))
    distances = np.array([distance(texts[i], texts[i + 1]) for i in left_indices])
    for edits in (
        distances,
        distances + 9,
        np.maximum(distances - 1, 0),
        distances // 2,
    ):
        assert (
            pairs_within_edit_distance(
                code_points, offsets, left_indices, left_indices + 1, edits
            ).tolist()
            == (distances <= edits).tolist()
        )


@pytest.mark.parametrize("min_words", [1, 10**6])
def test_word_array_and_big_integer_paths_give_exact_edit_distance(
    monkeypatch, min_words
):
    monkeypatch.setattr(edit_distance, "_MIN_WORDS", min_words)
    # The corrupted lines are synthetic. The substituted code points share their low bits with "a".
    lines = [generate_text(seed, 60)[: 150 + seed] for seed in range(150)]
    edited_lines = [
        apply_random_edits(line, i, i % 75).replace("a", "a\u0161\U00010061"[i % 3], 2)
        for i, line in enumerate(lines)
    ]
    left_indices = np.arange(len(lines))
    texts = lines + edited_lines
    code_points = to_code_points(pa.array(texts))
    offsets = lengths_to_offsets(list(map(len, texts)))
    distances = np.array(list(map(distance, lines, edited_lines)))
    for edits in (distances, np.maximum(distances - 1, 0)):
        assert (
            pairs_within_edit_distance(
                code_points,
                offsets,
                left_indices,
                left_indices + len(left_indices),
                edits,
            ).tolist()
            == (distances <= edits).tolist()
        )
