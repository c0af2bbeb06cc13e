"""Exact nearest neighbour search over sparse vectors using a block-max inverted index."""

import numpy as np

from kerbwatch.llm.words import counts_to_offsets, concat_ranges

_INITIAL_BATCH_SIZE = 4


class BlockMaxIndex:
    """An inverted index over vectors with positive weights, given as postings.

    Vectors are partitioned into blocks, and the index stores each term's maximum weight per block.
    These maxima give an upper bound on a query's dot product with any vector in a block. Blocks are
    scored in descending order of upper bound, and the search terminates early when no remaining
    block can enter the top k (Ding and Suel, 2011).
    """

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        vocabulary_size: int,
        block_size: int = 32,
    ) -> None:
        # Cluster vectors by their highest-weight term to keep the upper bounds tight.
        weight_order = np.lexsort((terms, -weights, vector_ids))
        unique_ids, first_indices = np.unique(
            vector_ids[weight_order], return_index=True
        )
        top_term_order = np.argsort(terms[weight_order[first_indices]], kind="stable")
        self._vector_at = unique_ids[top_term_order]
        positions = np.argsort(top_term_order)[np.searchsorted(unique_ids, vector_ids)]

        order = np.lexsort((positions, terms))
        terms = terms[order]
        self._weights = weights[order]
        blocks, self._seats = np.divmod(positions[order], block_size)
        self._block_size = block_size
        self._blocks = -(-len(unique_ids) // block_size)

        # A segment holds the postings for one term in one block.
        self._starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._lengths = np.diff(self._starts, append=len(terms))
        self._segment_blocks = blocks[self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._segments_per_term = np.bincount(
            terms[self._starts], minlength=vocabulary_size
        )
        self._first_segments = counts_to_offsets(self._segments_per_term)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the ``k`` vectors with the largest positive dot products.

        Ties are broken by ascending vector id.
        """
        segment_counts = self._segments_per_term[terms]
        segments = concat_ranges(self._first_segments[terms], segment_counts)
        query_weights = np.repeat(weights, segment_counts)
        blocks = self._segment_blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._maxima[segments], self._blocks
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_BATCH_SIZE
        while len(pending):
            batch_ids, batch_scores = self._scored(
                pending[:batch_size], segments, query_weights, blocks
            )
            ids = np.concatenate([ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = batch_size * 4
            if len(ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return ids, scores

    def _scored(
        self,
        batch_blocks: np.ndarray,
        segments: np.ndarray,
        query_weights: np.ndarray,
        blocks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the vectors in ``batch_blocks`` that match a query term."""
        block_ranks = np.full(self._blocks, -1)
        block_ranks[batch_blocks] = np.arange(len(batch_blocks))
        in_batch = block_ranks[blocks] >= 0
        lengths = self._lengths[segments[in_batch]]
        postings = concat_ranges(self._starts[segments[in_batch]], lengths)
        bins = (
            np.repeat(block_ranks[blocks[in_batch]] * self._block_size, lengths)
            + self._seats[postings]
        )
        scores = np.bincount(
            bins, np.repeat(query_weights[in_batch], lengths) * self._weights[postings]
        )
        nonzero_bins = np.flatnonzero(scores)
        ranks, offsets = np.divmod(nonzero_bins, self._block_size)
        return (
            self._vector_at[batch_blocks[ranks] * self._block_size + offsets],
            scores[nonzero_bins],
        )
