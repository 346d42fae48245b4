"""Exact top-k inner product search using a block-max inverted index.

Rows are partitioned into blocks. The short posting lists of rare terms are scanned in full. The
long lists of common terms contain nearly all postings and are stored by block, along with each
block's maximum weight. The query weights times those maxima, plus the block's best rare-term score,
give an upper bound on every score in the block. The blocks with the highest bounds are scored
first, followed by only those that can beat the k-th best score (Ding and Suel, "Faster top-k
document retrieval using block-max indexes", 2011). Queries are batched, so one matrix product
scores a block for all queries that need it.
"""

from collections.abc import Iterator, Sequence

import numpy as np

SparseVector = tuple[np.ndarray, np.ndarray]

BLOCK_ROWS = 64

# A posting list is long if it covers more than this fraction of rows. Long lists are stored densely.
_LONG_POSTINGS_RATIO = 1 / 16
# Round scores so that floating-point summation order cannot break a tie.
_DECIMALS = 12
# Number of blocks with the highest upper bounds that a query scores before pruning the rest.
_INITIAL_BLOCKS = 4


class BlockMaxIndex:
    """An index of sparse vectors, each given as distinct term ids and their positive weights."""

    def __init__(
        self,
        vectors: Sequence[SparseVector],
        vocab_size: int,
        block_rows: int = BLOCK_ROWS,
    ):
        n_blocks = -(-len(vectors) // block_rows)
        doc_freqs = np.zeros(vocab_size, np.int32)
        for terms, _ in vectors:
            doc_freqs[terms] += 1
        is_long = doc_freqs > _LONG_POSTINGS_RATIO * len(vectors)
        self._long_list = np.where(is_long, is_long.cumsum() - 1, -1).astype(np.int32)
        self._offsets = np.append(0, (doc_freqs * ~is_long).cumsum()).astype(np.int32)
        self._rows = np.zeros(self._offsets[-1], np.min_scalar_type(len(vectors)))
        self._weights = np.zeros(self._offsets[-1])
        self._blocks = np.zeros((n_blocks, block_rows, is_long.sum()))
        cursors = self._offsets.copy()
        for row, (terms, weights) in enumerate(vectors):
            long_mask = is_long[terms]
            short_terms = terms[~is_long[terms]]
            self._blocks[
                *divmod(row, block_rows), self._long_list[terms[long_mask]]
            ] = weights[long_mask]
            self._rows[cursors[short_terms]], self._weights[cursors[short_terms]] = (
                row,
                weights[~long_mask],
            )
            cursors[short_terms] += 1
        self._maxima = self._blocks.max(axis=1)

    def search(
        self, queries: Sequence[SparseVector], k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the top ``k`` row indices and their scores for each query.

        Only positive scores are returned. Ties are broken by the lower row index.
        """
        n_blocks, block_rows, n_long_lists = self._blocks.shape
        scores = np.zeros((len(queries), n_blocks * block_rows))
        dense_weights = np.zeros((len(queries), n_long_lists))
        for i, (terms, weights) in enumerate(queries):
            scores[i] = self._from_short_lists(terms, weights, scores.shape[1])
            list_ids = self._long_list[terms]
            dense_weights[i, list_ids[list_ids >= 0]] = weights[list_ids >= 0]
        block_scores = scores.reshape(len(queries), n_blocks, block_rows)
        upper_bounds = dense_weights @ self._maxima.T + block_scores.max(axis=2)

        def score_blocks(mask: np.ndarray) -> None:
            for block, query_ids in enumerate(map(np.flatnonzero, mask.T)):
                block_scores[query_ids, block] += (
                    dense_weights[query_ids] @ self._blocks[block].T
                )

        initial_mask = upper_bounds > _top_k_threshold(upper_bounds, _INITIAL_BLOCKS)
        score_blocks(initial_mask)
        # Weights are positive, so a partial score is a lower bound on the final score.
        score_blocks(~initial_mask & (upper_bounds > _top_k_threshold(scores, k)))
        for query_scores, is_candidate in zip(
            scores, scores > _top_k_threshold(scores, k)
        ):
            rows = np.flatnonzero(is_candidate)
            rows = rows[
                np.argsort(-query_scores[rows].round(_DECIMALS), kind="stable")[:k]
            ]
            yield rows, query_scores[rows].round(_DECIMALS)

    def _from_short_lists(
        self, terms: np.ndarray, weights: np.ndarray, n_rows: int
    ) -> np.ndarray:
        starts = self._offsets[terms]
        sizes = self._offsets[terms + 1] - self._offsets[terms]
        postings = (starts - sizes.cumsum() + sizes).repeat(sizes) + np.arange(
            sizes.sum()
        )
        products = self._weights.take(postings) * weights.repeat(sizes)
        return np.bincount(self._rows.take(postings), products, n_rows)


def _top_k_threshold(values: np.ndarray, k: int) -> np.ndarray | float:
    """Return a per-row threshold that the top ``k`` positive values exceed, including ties."""
    if k >= values.shape[1]:
        return 0.0
    return (np.partition(values, -k, axis=1)[:, [-k]] - 2 * 10.0**-_DECIMALS).clip(0)
