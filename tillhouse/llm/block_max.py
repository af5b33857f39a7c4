"""Exact top-k inner product search over sparse, non-negative vectors, using a block-max index.

Vectors are sorted by their highest-weight term and split into blocks. Each posting list stores its
maximum weight per block, so a query's upper bound for a block is computed without reading any
postings. Blocks are scored in descending order of upper bound, and the search stops when no
remaining bound reaches the k-th best score (Ding and Suel, 2011).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets

BLOCK_SIZE = 32


class Postings(NamedTuple):
    """Sparse vectors in coordinate (COO) format, sorted by row and then by term."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """A block-max inverted index of vectors with term ids from 0 to ``term_count`` - 1."""

    def __init__(
        self, postings: Postings, term_count: int, block_size: int = BLOCK_SIZE
    ) -> None:
        rows, terms, weights = postings
        max_weight_idx = np.lexsort((-weights, rows))[find_run_offsets(rows)[:-1]]
        self._rows = rows[
            max_weight_idx[
                np.lexsort((-weights[max_weight_idx], terms[max_weight_idx]))
            ]
        ]
        positions = np.repeat(np.argsort(self._rows), np.diff(find_run_offsets(rows)))
        order = np.lexsort((positions, terms))
        self._places = positions[order]
        self._weights = weights[order]
        terms = terms[order]

        # A run is the segment of a posting list that falls within one block.
        blocks = self._places // block_size
        run_offsets = find_run_offsets(terms.astype(np.int64) << 32 | blocks)
        self._run_starts = run_offsets[:-1]
        self._run_lengths = np.diff(run_offsets)
        self._run_blocks = blocks[self._run_starts]
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_starts)
        self._runs_per_term = np.bincount(terms[self._run_starts], minlength=term_count)
        self._first_runs = lengths_to_offsets(self._runs_per_term)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` rows with positive scores, and their scores. Lower rows win ties."""
        runs = concat_ranges(self._first_runs[terms], self._runs_per_term[terms])
        query_weights = np.repeat(weights, self._runs_per_term[terms])
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(blocks, query_weights * self._run_maxima[runs])
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        threshold = np.finfo(float).tiny
        batch_size = 8
        while len(candidate_blocks := np.flatnonzero(upper_bounds >= threshold)):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[
                candidate_blocks[
                    np.argsort(-upper_bounds[candidate_blocks])[:batch_size]
                ]
            ] = True
            run_mask = block_mask[blocks]
            lengths = self._run_lengths[runs[run_mask]]
            posting_idx = concat_ranges(self._run_starts[runs[run_mask]], lengths)
            positions, inverse = np.unique(
                self._places[posting_idx], return_inverse=True
            )
            partial_scores = self._weights[posting_idx] * np.repeat(
                query_weights[run_mask], lengths
            )
            rows = np.concatenate([rows, self._rows[positions]])
            scores = np.concatenate([scores, np.bincount(inverse, partial_scores)])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            if len(top_k) == k:
                threshold = scores[-1]
            upper_bounds[block_mask], batch_size = 0, 4 * batch_size
        return rows, scores
