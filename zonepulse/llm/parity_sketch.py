"""Parity sketches of word shingle sets.

Each shingle flips the bit at its hash position. Shingles common to two sets cancel out, so the Hamming distance
between their sketches never exceeds the size of their symmetric difference. A sketch has two representations: a
sparse one of 2**64 bits, stored as the positions of its set bits and split into parts to derive join keys, and a
dense one folded into a few machine words.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonepulse.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_strings,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

# Band b holds the sets with fewer than 2**(10 + 2 * b) shingles and splits their sketches into that many parts.
_FIRST_BAND_BITS = 10
_BITS_PER_BAND = 2


def _band_for_size(size: int) -> int:
    return max(0, -(-(size.bit_length() - _FIRST_BAND_BITS) // _BITS_PER_BAND))


@dataclass(frozen=True)
class ShingleSimilarity:
    """Match criterion: Jaccard similarity of at least ``threshold`` between sets of ``n_words``-word shingles."""

    n_words: int
    threshold: Fraction

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[i:] for i in range(min(self.n_words, len(words)))), strict=False
            )
        )

    def of_link(self, a: set, b: set) -> float | None:
        """Return the Jaccard similarity of two sets, or ``None`` if they are disjoint or below the threshold."""
        intersection = len(a & b)
        union = len(a) + len(b) - intersection
        return (
            intersection / union
            if intersection and intersection >= self.threshold * union
            else None
        )

    def max_difference(self, size_a, size_b):
        """Return the maximum symmetric difference between two matching sets of these sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size_a + size_b) * (denominator - numerator) // (denominator + numerator)
        )

    def reach(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any matching set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // numerator

    def bands(self, size: int) -> range:
        """Return the band for a set of this size, plus the lower bands that may contain a match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            range(
                _band_for_size(-(-size * numerator // denominator)),
                _band_for_size(size) + 1,
            )
            if size
            else range(0)
        )

    def sketches(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sparse sketch: the sorted hashes of its distinct shingles, used as bit positions."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(tokens.values, "")
        word_counts = np.diff(
            lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
                tokens.offsets.to_numpy()
            ]
        )
        # Zero padding between texts completes the single shingle of a text with fewer than n_words words.
        starts = lengths_to_offsets(word_counts + self.n_words)
        word_hashes = np.zeros(starts[-1] + self.n_words, np.uint64)
        word_hashes[concat_ranges(starts[:-1], word_counts)] = hash_strings(
            tokens.values.filter(is_word)
        )
        hashes = np.zeros(starts[-1], np.uint64)
        for i in range(self.n_words):
            hashes = hashes * GOLDEN_RATIO_64 + word_hashes[i : i + len(hashes)]
        hashes, sizes = mix64(hashes), np.maximum(
            word_counts - self.n_words + 1, word_counts > 0
        )
        sorted_hashes = (
            np.sort(hashes[start : start + size])
            for start, size in zip(starts[:-1], sizes, strict=True)
        )
        return [positions[find_run_starts(positions)] for positions in sorted_hashes]

    def part_keys(self, sketch: np.ndarray, band: int) -> np.ndarray:
        """Return a join key for each non-empty part of a sketch. Equal parts have equal keys.

        Matching sets differ in at most ``reach`` parts, so they share a key if either has more parts than that.
        The rare sketches with too few parts also get a fallback key, which is the same for the whole band.
        """
        starts = find_run_starts(
            sketch >> 64 - _FIRST_BAND_BITS - _BITS_PER_BAND * band
        )
        keys = (
            np.bitwise_xor.reduceat(sketch * GOLDEN_RATIO_64, starts).view(np.int64)
            ^ band
        )
        return keys if len(keys) > self.reach(len(sketch)) else np.append(keys, band)


def fold_sketches(sketches: list[np.ndarray]) -> np.ndarray:
    """Fold sketches to a common width of about four bits per shingle, returning one row of 64-bit words each."""
    n_bits = 64 * (sum(map(len, sketches)) // (16 * len(sketches)) + 1)
    rows = [
        np.packbits(np.bincount((sketch % n_bits).view(np.int64), minlength=n_bits) & 1)
        for sketch in sketches
    ]
    return np.stack(rows).view(np.uint64)
