"""Exact top-k inner products of sparse, non-negative vectors from a block-max inverted index (Ding and Suel, 2011)."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from trawline.llm.texts import changes, lengths_to_offsets, concat_ranges

BLOCK_SIZE = 64
# Approximate budget of postings and scores for each batch of queries.
WORK_AT_ONCE = 2**19


class SparseEntries(NamedTuple):
    """The positive entries of a sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class BlockMaxIndex:
    """An inverted index with posting lists split into aligned blocks of vector IDs, each storing its maximum weight.

    The maxima give an upper bound on the score of any vector in a block. A search visits blocks by descending bound and
    prunes those that cannot reach its k-th best score, so it is faster when similar vectors have nearby IDs.
    """

    def __init__(
        self,
        vectors: SparseEntries,
        n_terms: int,
        precedence: np.ndarray,
        block_size: int = BLOCK_SIZE,
    ):
        """Index a vector-by-term matrix. Score ties are broken in favor of the vector with the lower `precedence`."""
        order = np.lexsort((vectors.rows, vectors.columns))
        terms, (blocks, block_offsets) = vectors.columns[order], np.divmod(
            vectors.rows[order], block_size
        )
        self._weights = vectors.values[order]
        self._seats = block_offsets.astype(np.uint16)
        self._precedence = precedence
        self._block_size = block_size
        self._n_blocks = len(precedence) // block_size + 1
        # A segment holds one term's postings within one block.
        starts = np.flatnonzero(changes(terms, blocks))
        self._starts = np.append(starts, len(order)).astype(np.int32)
        self._blocks = blocks[starts].astype(np.int32)
        self._maxima = np.maximum.reduceat(self._weights, starts)
        self._first_segment = np.searchsorted(
            terms[starts], np.arange(n_terms + 1)
        ).astype(np.int32)

    def top(self, queries: SparseEntries, count: int, k: int) -> SparseEntries:
        """Return the top `k` vectors by positive inner product for each of `count` queries, best first."""
        posting_counts = np.diff(self._starts[self._first_segment])[queries.columns]
        query_costs = (
            np.bincount(queries.rows, posting_counts, count).astype(np.int64)
            + self._n_blocks * self._block_size
        )
        results = [
            SparseEntries(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        ]
        for start, end in pairwise(
            [
                *np.flatnonzero(
                    changes(lengths_to_offsets(query_costs)[:-1] // WORK_AT_ONCE)
                ),
                count,
            ]
        ):
            batch_slice = slice(*np.searchsorted(queries.rows, (start, end)))
            batch = SparseEntries(
                queries.rows[batch_slice] - start,
                queries.columns[batch_slice],
                queries.values[batch_slice],
            )
            top_k = self._top(batch, end - start, k)
            results.append(top_k._replace(rows=top_k.rows + start))
        return SparseEntries(*map(np.concatenate, zip(*results)))

    def _top(self, queries: SparseEntries, count: int, k: int) -> SparseEntries:
        first_segments = self._first_segment[queries.columns]
        segment_counts = self._first_segment[queries.columns + 1] - first_segments
        segments = concat_ranges(first_segments, segment_counts)
        query_weights = np.repeat(queries.values, segment_counts)
        query_block_ids = np.repeat(
            queries.rows * self._n_blocks, segment_counts
        ) + self._blocks.take(segments)
        bounds = np.bincount(
            query_block_ids,
            query_weights * self._maxima.take(segments),
            count * self._n_blocks,
        ).reshape(count, -1)
        block_ranks = np.argsort(np.argsort(-bounds))

        scores = np.zeros((count, self._n_blocks * self._block_size))
        threshold = np.finfo(float).tiny
        kth = max(scores.shape[1] - k, 0)
        n_visited = 0
        # Score blocks in exponentially growing batches to keep the number of NumPy calls logarithmic.
        while (
            is_candidate := (block_ranks >= n_visited)
            & (block_ranks < 8 * n_visited + 4)
            & (bounds >= threshold)
        ).any():
            candidate_indices = np.flatnonzero(is_candidate.take(query_block_ids))
            starts = self._starts.take(
                candidate_segments := segments.take(candidate_indices)
            )
            lengths = self._starts[1:].take(candidate_segments) - starts
            postings = concat_ranges(starts, lengths)
            score_indices = np.repeat(
                query_block_ids[candidate_indices] * self._block_size, lengths
            ) + self._seats.take(postings)
            products = np.repeat(
                query_weights[candidate_indices], lengths
            ) * self._weights.take(postings)
            scores += np.bincount(score_indices, products, scores.size).reshape(
                scores.shape
            )
            threshold = np.maximum(np.partition(scores, kth)[:, [kth]], threshold)
            n_visited = 8 * n_visited + 4

        query_ids, vector_ids = np.nonzero(scores >= threshold)
        order = np.lexsort(
            (self._precedence[vector_ids], -scores[query_ids, vector_ids], query_ids)
        )
        top_indices = order[concat_ranges(0, np.bincount(query_ids)) < k]
        return SparseEntries(
            query_ids[top_indices],
            vector_ids[top_indices],
            scores[query_ids[top_indices], vector_ids[top_indices]],
        )
