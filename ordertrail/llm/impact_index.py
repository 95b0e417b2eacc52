"""Impact-ordered inverted index over one shard of integer vectors, with score-at-a-time search.

Each dimension is a term and each non-zero component is a posting whose value is its impact.
Postings with the same term and impact form a segment. Segments are sorted by descending absolute
impact, and a search accumulates them in that order. By the Cauchy-Schwarz inequality, the unread
postings can change a score by at most the query norm times the residual norm. Once these bounds
leave only a few top-k candidates, the search terminates early and rescores them exactly.
"""

from typing import NamedTuple, Self

import numpy as np

from ordertrail.llm.arrays import (
    chunk_slices,
    concat_ranges,
    run_offsets,
    run_start_mask,
)

# Postings are read in about this many equal chunks, with an early termination check after each.
_MAX_ATTEMPTS = 6
# Rescoring this many times k vectors per query is cheaper than reading more postings.
_RESCORED_PER_RESULT = 4
# Queries are scored in batches whose accumulators fit in the CPU cache.
_ACCUMULATORS_PER_BATCH = 1 << 18

# Query indices, matched vector ids, and scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def top_k_hits(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> Hits:
    """Return the top `k` hits per query in rank order, breaking ties by smaller id."""
    order = np.lexsort((ids, -scores, query_idx))
    top_k = order[concat_ranges(0, np.bincount(query_idx)) < k]
    return query_idx[top_k], ids[top_k], scores[top_k]


class ImpactIndex(NamedTuple):
    """Impact-ordered posting segments, plus the original vectors for rescoring."""

    ids: np.ndarray
    vectors: np.ndarray
    # Per-segment term, impact and offsets into `postings`, which holds row indices.
    terms: np.ndarray
    impacts: np.ndarray
    offsets: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Self:
        """Build an index from the rows of an integer matrix."""
        terms, rows = np.nonzero(vectors.T)
        impacts = vectors[rows, terms]
        order = np.lexsort((impacts, -np.abs(impacts.astype(float))))
        terms = terms[order].astype(np.int32)
        impacts = impacts[order]
        starts = run_start_mask(terms, impacts)
        postings = rows[order].astype(np.min_scalar_type(len(ids)))
        return cls(
            ids, vectors, terms[starts], impacts[starts], run_offsets(starts), postings
        )

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> Hits:
        """Return the query indices, ids and scores of the top `k` hits per query.

        Ties are broken by smaller id. Each query skips vectors with its id in `exclude_ids`.
        """
        dim = self.vectors.shape[1]
        queries = np.pad(
            queries[:, :dim], [(0, 0), (0, max(0, dim - queries.shape[1]))]
        )
        allowed = np.ones((len(queries), len(self.ids)), bool)
        if exclude_ids is not None:
            allowed = exclude_ids[:, None] != self.ids
        candidates = self.possible_members(queries, k, allowed)[0]
        hits = []
        for batch in chunk_slices(
            np.full(len(queries), len(self.ids)), _ACCUMULATORS_PER_BATCH
        ):
            query_idx, row_idx = np.divmod(
                np.flatnonzero(candidates[batch]), len(self.ids)
            )
            query_idx += batch.start
            scores = np.empty(len(query_idx), np.int64)
            for chunk in chunk_slices(np.full(len(query_idx), dim), 1 << 20):
                pairs = queries[query_idx[chunk]], self.vectors[row_idx[chunk]]
                scores[chunk] = np.einsum("ij,ij->i", *pairs, dtype=np.int64)
            hits.append(top_k_hits(query_idx, self.ids[row_idx], scores, k))
        return tuple(map(np.concatenate, zip(*hits)))

    def possible_members(
        self, queries: np.ndarray, k: int, allowed: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return a mask of allowed top-k candidates per query and the number of postings read."""
        query_norms, vector_norms = (
            np.linalg.norm(rows.astype(float), axis=1)
            for rows in (queries, self.vectors)
        )
        if query_norms.max() * vector_norms.max() >= 2.0**63:
            raise OverflowError(
                "Inner products may not fit 64 bits; use a smaller scale"
            )
        if len(self.ids) <= k:
            return allowed, 0
        # Upper bound on the rounding error in the float32 accumulators.
        tolerance = (
            vector_norms * (self.vectors.shape[1] + 4 * _MAX_ATTEMPTS) * 2.0**-22
        )
        weights = queries.astype(np.float32)
        query_norms = query_norms.astype(np.float32)
        residuals = self.vectors.T.astype(np.float32, order="C")
        impacts = np.zeros_like(residuals)
        candidates = allowed.copy()
        num_read = 0
        sizes = np.diff(self.offsets)
        pending = list(
            chunk_slices(np.full(len(queries), len(self.ids)), _ACCUMULATORS_PER_BATCH)
        )
        for segments in chunk_slices(sizes, len(self.postings) // _MAX_ATTEMPTS + 1):
            num_read = self.offsets[segments.stop]
            rows = self.postings[self.offsets[segments.start] : num_read]
            terms = np.repeat(self.terms[segments], sizes[segments])
            impacts[terms, rows] = np.repeat(self.impacts[segments], sizes[segments])
            residuals[terms, rows] = 0
            residual_norms = (np.linalg.norm(residuals, axis=0) + tolerance).astype(
                np.float32
            )
            # If one batch cannot terminate early, the rest also wait for more postings.
            while pending:
                batch = pending[-1]
                scores = weights[batch] @ impacts
                scores[~allowed[batch]] = -np.inf
                max_error = np.outer(query_norms[batch], residual_norms)
                threshold = np.partition(scores - max_error, -k, axis=1)[:, [-k]]
                candidates[batch] = allowed[batch] & (scores + max_error >= threshold)
                too_many = np.count_nonzero(
                    candidates[batch]
                ) > _RESCORED_PER_RESULT * k * len(scores)
                if too_many and num_read < len(self.postings):
                    break
                pending.pop()
            if not pending:
                break
        return candidates, num_read
