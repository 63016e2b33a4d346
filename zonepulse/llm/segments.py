"""Split lines into ``max_edits + 1`` segments and select the substrings of a longer line to probe for them.

If two lines are within ``max_edits`` edits, some segment of the shorter line is unchanged and has no more edits
on either side than there are segments on that side (Li et al., 2011). This holds for any segment boundaries and
limits how far the segment can shift. Substrings are returned as (slice, index id) pairs. A line's own segments
come first; the remaining slices are used only for probing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np

Substrings = tuple[tuple[slice, int], ...]

_NGRAM_SIZE = 3


@lru_cache(maxsize=4096)
def even_substrings(chars: int, max_edits: int, min_chars: int) -> Substrings:
    """Return substrings for equal-width segments, half aligned to the start of the line and the rest to its end.

    Widths are rounded down to four significant bits so that lines of similar length share indexes.
    """
    substrings = {}
    for length in range(chars, max(chars - max_edits, min_chars) - 1, -1):
        raw_width = length // (max_edits + 1)
        width = raw_width - raw_width % (1 << max(raw_width.bit_length() - 4, 0))
        for shift in sorted(range(-max_edits, max_edits + 1), key=abs):
            for segment in range(max_edits + 1):
                edge_distance = min(segment, max_edits - segment)
                if abs(shift) <= edge_distance:
                    start = shift + (
                        edge_distance * width
                        if segment == edge_distance
                        else chars - (edge_distance + 1) * width
                    )
                    substrings[width, segment, shift] = (
                        slice(start, start + width),
                        width * (max_edits + 1) + segment,
                    )
    return tuple(substrings.values())


@lru_cache(maxsize=4096)
def substrings_at(cuts: tuple[int, ...], chars: int) -> Substrings:
    """Return substrings for segments split at ``cuts`` (one per allowed edit), with separate indexes per line length."""
    max_edits, substrings = len(cuts), []
    for length_diff in range(max_edits + 1):
        length = chars - length_diff
        bounds = [0, *(min(cut, length) for cut in cuts), length]
        for shift in sorted(range(-max_edits, max_edits + 1), key=abs):
            for segment, (start, end) in enumerate(pairwise(bounds)):
                if (
                    abs(shift) <= segment
                    and abs(length_diff - shift) <= max_edits - segment
                ):
                    substrings.append(
                        (
                            slice(start + shift, end + shift),
                            length * (max_edits + 1) + segment,
                        )
                    )
    return tuple(substrings)


def choose_segment_boundaries(sample: Sequence[str], max_edits: int) -> list[int]:
    """Choose boundaries that give each segment an equal share of the n-gram IDF weight in ``sample``."""
    ngrams = [
        [line[max(end - _NGRAM_SIZE, 0) : end] for end in range(2, len(line) + 2)]
        for line in sample
    ]
    doc_freq = Counter(ngram for line_ngrams in ngrams for ngram in set(line_ngrams))
    idf_by_position = np.zeros(max(map(len, sample)))
    for line_ngrams in ngrams:
        idf_by_position[: len(line_ngrams)] += [
            math.log(len(sample) / doc_freq[ngram]) + 1e-9 for ngram in line_ngrams
        ]
    quantiles = np.arange(1, max_edits + 1) / (max_edits + 1)
    return (
        np.searchsorted(np.cumsum(idf_by_position), quantiles * idf_by_position.sum())
        + 1
    ).tolist()
