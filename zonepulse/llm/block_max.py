"""Exact top-k inner product search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from zonepulse.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_ROWS = 128
_DECIMALS = 12


class BlockMaxIndex:
    """Posting lists of positive weights, split into blocks of consecutive rows with a maximum weight per block."""

    def __init__(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        self._n_blocks = int(rows.max(initial=0)) // BLOCK_ROWS + 1
        term_block_ids = terms.astype(np.int64) * self._n_blocks + rows // BLOCK_ROWS
        order = np.argsort(term_block_ids, kind="stable")
        self._slots = (rows % BLOCK_ROWS).astype(np.uint8)[order]
        self._weights = weights[order]
        self._offsets = lengths_to_offsets(
            np.bincount(term_block_ids, minlength=n_terms * self._n_blocks)
        )
        max_weights = np.zeros(n_terms * self._n_blocks)
        np.maximum.at(max_weights, term_block_ids, weights)
        self._maxima = max_weights.reshape(n_terms, self._n_blocks)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive inner product and their scores, breaking ties by lowest row index.

        Blocks are scored in descending order of upper bound, and pruned once their bound is below the k-th best score.
        """
        upper_bounds = weights @ self._maxima[terms]
        blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 2
        while len(blocks):
            new_rows, new_scores = self._score(blocks[:batch_size], terms, weights)
            rows = np.append(rows, new_rows)
            scores = np.append(scores, new_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            blocks = blocks[batch_size:]
            batch_size = 2 * batch_size
            if len(rows) == k:
                blocks = blocks[upper_bounds[blocks] + 10.0**-_DECIMALS >= scores[-1]]
        return rows, scores

    def _score(
        self, blocks: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        term_block_ids = blocks[:, None] + terms.astype(np.int64) * self._n_blocks
        sizes = self._offsets[term_block_ids + 1] - self._offsets[term_block_ids]
        postings = concat_ranges(self._offsets[term_block_ids].ravel(), sizes.ravel())
        slots = (
            np.repeat(np.arange(len(blocks)) * BLOCK_ROWS, sizes.sum(axis=1))
            + self._slots[postings]
        )
        scores = np.bincount(
            slots,
            self._weights[postings]
            * np.repeat(np.tile(weights, len(blocks)), sizes.ravel()),
        )
        hits = np.flatnonzero(scores)
        return blocks[hits // BLOCK_ROWS] * BLOCK_ROWS + hits % BLOCK_ROWS, scores[
            hits
        ].round(_DECIMALS)
