import os
import random
import re

import pyarrow as pa
import pytest
from pyarrow import fs

from tests.llm.support import sort_in_corpus_order, normalize_rows
from zonepulse.llm.arrays import to_byte_buffer
from zonepulse.llm.collection_bwt import sort_suffixes


def brute_force_substring_dedup(rows, min_bytes):
    seen, results = set(), {}
    for row in sort_in_corpus_order(set(rows)):
        data = (row[1] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            if window in seen:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(window)
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[row] = (
            row[0],
            len(data),
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            deduplicated,
        )
    return normalize_rows(results[row] for row in rows)


@pytest.mark.parametrize("seed", range(30))
def test_column_wise_suffix_sort_matches_naive_sort(tmp_path, seed):
    rng = random.Random(seed)
    alphabet = rng.choice([b"a", b"ab", b"\0abc\xff"])
    max_lcp = rng.choice([3, 100, 300])
    strings = [
        bytes(rng.choices(alphabet, k=rng.randrange(12)))
        for _ in range(rng.randint(1, 9))
    ]
    strings.sort(key=len, reverse=True)
    block_rows = rng.choice([1, 5, 1000])
    result = sort_suffixes(
        *to_byte_buffer(pa.array(strings)),
        max_lcp,
        fs.LocalFileSystem(),
        str(tmp_path),
        block_rows
    )

    sorted_suffixes = sorted(
        (text[start:], i, start)
        for i, text in enumerate(strings)
        for start in range(len(text) + 1)
    )
    lcp_lengths = [
        len(os.path.commonprefix([a[0], b[0]]))
        for a, b in zip([(b"",), *sorted_suffixes], sorted_suffixes, strict=False)
    ]
    suffix_ranks = {
        (i, start): rank for rank, (_, i, start) in enumerate(sorted_suffixes)
    }
    assert result.bwt.tolist() == [
        strings[i][start - 1] if start else 0 for _, i, start in sorted_suffixes
    ]
    assert result.lcp.tolist() == [min(length, max_lcp) for length in lcp_lengths]
    assert result.whole.tolist() == [suffix_ranks[i, 0] for i in range(len(strings))]
    assert result.successors().tolist() == [
        suffix_ranks.get((i, start + 1), i) for _, i, start in sorted_suffixes
    ]
    assert not list(tmp_path.iterdir())
