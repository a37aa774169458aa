"""Exact nearest-neighbour search by cosine similarity, using an inverted index with block-max pruning.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

import itertools
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from rillworks.llm.arrays import lengths_to_offsets, ranges, mark_run_starts

BLOCK_LENGTH = 32
_INITIAL_BLOCKS = 16
# Round cosines to this many decimals so that floating-point summation order cannot affect ties.
_DECIMALS = 9
# Above this many postings, a query has several terms in nearly every block, so block-max bounds prune nothing.
_MAX_POSTINGS = 40_000
# Terms in at least this fraction of rows are cheaper to multiply as dense columns than posting by posting.
_COMMON_TERM_FRACTION = 0.08
_MAX_CELLS_PER_BATCH = 1 << 23

# `(terms, weights)` for a query, or `(rows, cosines)` for its neighbours.
SparseVector = tuple[np.ndarray, np.ndarray]


class _Postings(NamedTuple):
    start: np.ndarray
    row: np.ndarray
    weight: np.ndarray


class _Runs(NamedTuple):
    start: np.ndarray
    length: np.ndarray
    term: np.ndarray
    block: np.ndarray
    largest: np.ndarray


class BlockMaxIndex:
    """Inverted index of sparse unit vectors with positive weights, built from `row, term, weight` entries.

    Rows are split into blocks. A *run* holds a term's postings within one block and their maximum
    weight, which is used to bound a query's cosine in that block. Postings and runs are built lazily
    on the first search, so only the vectors are serialized when the index is sent to tasks.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_length: int = BLOCK_LENGTH,
    ):
        order = (
            slice(None)
            if np.all(rows[:-1] <= rows[1:])
            else np.argsort(rows, kind="stable")
        )
        self._n_terms = int(terms.max(initial=0)) + 1
        self._terms = terms[order].astype(np.min_scalar_type(self._n_terms))
        self._weights = weights[order]
        self._row_start = lengths_to_offsets(np.bincount(rows))
        self._n_rows = len(self._row_start) - 1
        self._block_length = block_length

    def nearest_to_each(
        self, queries: Sequence[SparseVector], k: int
    ) -> list[SparseVector]:
        """Return the `nearest` result for each query. Bounds for queries with many postings are computed in batches."""
        results = {}
        broad_indices = []
        offsets = self._postings.start
        for i, (terms, weights) in enumerate(queries):
            if (
                offsets.take(terms + 1, mode="clip") - offsets.take(terms, mode="clip")
            ).sum() > _MAX_POSTINGS:
                broad_indices.append(i)
            else:
                results[i] = self.nearest(terms, weights, k)
        results.update(
            zip(
                broad_indices,
                self._nearest_to_broad([queries[i] for i in broad_indices], k),
            )
        )
        return [results[i] for i in range(len(queries))]

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows by positive cosine with a unit vector, and their cosines. Ties go to lower rows."""
        first_runs = self._runs.term.searchsorted(terms)
        n_runs = self._runs.term.searchsorted(terms, "right") - first_runs
        runs = ranges(first_runs, n_runs)
        query_weights = np.repeat(weights, n_runs)
        blocks = self._runs.block[runs]
        upper_bounds = np.bincount(
            blocks, query_weights * self._runs.largest[runs]
        ).round(_DECIMALS)
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        rows = np.empty(0, np.int64)
        cosines = np.empty(0)
        n_blocks = _INITIAL_BLOCKS
        while len(pending_blocks):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[pending_blocks[:n_blocks]] = True
            run_mask = block_mask[blocks]
            batch_rows, batch_cosines = self._scored(
                runs[run_mask], query_weights[run_mask]
            )
            rows = np.concatenate([rows, batch_rows])
            cosines = np.concatenate([cosines, batch_cosines])
            top_k = np.lexsort((rows, -cosines))[:k]
            rows = rows[top_k]
            cosines = cosines[top_k]
            pending_blocks = pending_blocks[n_blocks:]
            n_blocks = 4 * n_blocks
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= cosines[-1]
                ]
        return rows, cosines

    def _scored(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._runs.length[runs]
        posting_indices = ranges(self._runs.start[runs], lengths)
        products = self._postings.weight[posting_indices] * np.repeat(
            query_weights, lengths
        )
        cosines = np.bincount(self._postings.row[posting_indices], products)
        rows = np.flatnonzero(cosines > 0)
        return rows, cosines[rows].round(_DECIMALS)

    def _nearest_to_broad(
        self, queries: Sequence[SparseVector], k: int
    ) -> Iterator[SparseVector]:
        """Compute block bounds from float32 cosines, then exactly rescore the rows that could be in the top `k`."""
        block_starts = np.arange(0, self._n_rows, self._block_length)
        for query, approx_cosines in self._rough_cosines(queries):
            upper_bounds = np.maximum.reduceat(approx_cosines, block_starts)
            # Rounding error can lower a row's score and raise the bound it is compared with, each by half this value.
            tolerance = 2 * (np.count_nonzero(query) + 3) * np.finfo(np.float32).eps
            threshold = (
                np.partition(upper_bounds, -k)[-k] if k <= len(upper_bounds) else 0
            ) - tolerance
            rows = np.flatnonzero(approx_cosines >= threshold)
            lengths = self._row_start[rows + 1] - self._row_start[rows]
            entries = ranges(self._row_start[rows], lengths)
            products = self._weights[entries] * query[self._terms[entries]]
            cosines = np.bincount(
                np.repeat(np.arange(len(rows)), lengths), products, len(rows)
            )
            rows = rows[cosines > 0]
            cosines = cosines[cosines > 0].round(_DECIMALS)
            top_k = np.lexsort((rows, -cosines))[:k]
            yield rows[top_k], cosines[top_k]

    def _rough_cosines(
        self, queries: Sequence[SparseVector]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query as a dense vector with its float32 cosines. Later batches overwrite the cosine buffer."""
        (is_common, columns), postings = self._common_columns, self._postings
        batch_size = max(1, _MAX_CELLS_PER_BATCH // max(self._n_rows, self._n_terms))
        cosine_buffer = np.empty(
            (min(batch_size, len(queries)), self._n_rows), np.float32
        )
        for batch in itertools.batched(queries, batch_size):
            dense_queries = np.zeros((len(batch), self._n_terms))
            for query, (terms, weights) in zip(dense_queries, batch):
                in_vocab = terms < self._n_terms
                query[terms[in_vocab]] = weights[in_vocab]
            np.matmul(
                dense_queries[:, is_common].astype(np.float32),
                columns,
                out=cosine_buffer[: len(batch)],
            )
            for query, approx_cosines in zip(dense_queries, cosine_buffer):
                rare_terms = np.flatnonzero((query > 0) & ~is_common)
                lengths = postings.start[rare_terms + 1] - postings.start[rare_terms]
                posting_indices = ranges(postings.start[rare_terms], lengths)
                products = postings.weight.take(posting_indices) * np.repeat(
                    query[rare_terms], lengths
                )
                np.add.at(
                    approx_cosines,
                    postings.row.take(posting_indices).astype(np.intp),
                    products.astype(np.float32),
                )
                yield query, approx_cosines

    @cached_property
    def _postings(self) -> _Postings:
        rows = np.repeat(
            np.arange(self._n_rows, dtype=np.int32), np.diff(self._row_start)
        )
        order = np.argsort(self._terms, kind="stable")
        return _Postings(
            lengths_to_offsets(np.bincount(self._terms)),
            rows[order],
            self._weights[order],
        )

    @cached_property
    def _runs(self) -> _Runs:
        postings = self._postings
        terms = np.repeat(
            np.arange(len(postings.start) - 1, dtype=np.int32), np.diff(postings.start)
        )
        blocks = postings.row // self._block_length
        starts = np.flatnonzero(mark_run_starts(terms) | mark_run_starts(blocks))
        max_weights = np.maximum.reduceat(postings.weight, starts)
        return _Runs(
            starts,
            np.diff(starts, append=len(terms)),
            terms[starts].astype(int),
            blocks[starts],
            max_weights,
        )

    @cached_property
    def _common_columns(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the common terms and a dense column of weights for each of them."""
        postings = self._postings
        is_common = np.diff(postings.start) >= _COMMON_TERM_FRACTION * self._n_rows
        columns = np.zeros((is_common.sum(), self._n_rows), np.float32)
        for column, term in zip(columns, np.flatnonzero(is_common)):
            term_slice = slice(*postings.start[term : term + 2])
            column[postings.row[term_slice]] = postings.weight[term_slice]
        return is_common, columns
