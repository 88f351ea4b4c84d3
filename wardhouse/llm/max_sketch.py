"""Exact top-k inner product search over sparse vectors, pruned with hashed max-sketches (Bruch et al., 2023).

A document's sketch has a fixed number of slots. Each term is hashed to a few of them, and each slot stores the
maximum impact of its terms. The minimum over a term's slots is therefore an upper bound on its impact, and a
query's weighted sum of those minimums is an upper bound on its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from wardhouse.llm.arrays import (
    mix64,
    odd_multipliers,
    counts_to_offsets,
    concat_ranges,
)

# Impacts are below one million. Slots quantize them to one byte, rounding up to a multiple of the quantization step.
MAX_IMPACT = 1_000_000
_QUANTIZATION_STEP = -(-MAX_IMPACT // 255)
_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in CSR layout. Vector ``i`` has the entries ``offsets[i]:offsets[i + 1]``, sorted by term."""

    terms: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def at(self, vector_indices: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Look up one term in each given vector by vectorized binary search. The vectors must be non-empty."""
        positions = self.offsets[vector_indices]
        sizes = self.offsets[vector_indices + 1] - positions
        while (halves := sizes >> 1).any():
            positions += halves * (self.terms[positions + halves] <= terms)
            sizes -= halves
        return self.values[positions] * (self.terms[positions] == terms)


@dataclass(frozen=True)
class MaxSketch:
    """A sketch of ``width`` bytes that hashes each term to ``hashes`` slots. Search results are exact at any size."""

    width: int = 2048
    hashes: int = 2

    def slots(self, terms: np.ndarray) -> np.ndarray:
        return (
            (mix64(terms * odd_multipliers(self.hashes)[:, None]) >> 32) * self.width
            >> 32
        ).view(np.int64)

    def fold(self, documents: SparseVectors) -> np.ndarray:
        """Return a matrix of sketches with one row per document."""
        sketches = np.zeros(len(documents) * self.width, np.uint8)
        row_offsets = documents.owners * self.width
        quantized_impacts = (-(-documents.values // _QUANTIZATION_STEP)).astype(
            np.uint8
        )
        for slots in self.slots(documents.terms):
            np.maximum.at(sketches, row_offsets + slots, quantized_impacts)
        return sketches.reshape(-1, self.width)


class TopK:
    """Track the top ``count`` documents seen so far for each query, by descending score and then ascending id."""

    def __init__(self, queries: SparseVectors, sketch: MaxSketch, count: int) -> None:
        self._queries = queries
        self._slots = sketch.slots(queries.terms)
        self._count = count
        self._scores, self._ids = np.zeros((2, len(queries), count), np.int64)
        self.rescored = 0

    def offer(
        self, ids: np.ndarray, documents: SparseVectors, sketches: np.ndarray
    ) -> None:
        """Score documents exactly, in descending order of upper bound, until no bound reaches the k-th best score.

        Queries are processed together, in rounds that double the number of candidates considered.
        """
        sketches_by_slot = sketches.T.copy()
        batch_size = max(_CELLS_PER_BATCH // len(ids), 1)
        for start in range(0, len(self._queries), batch_size):
            query_batch = np.arange(start, min(start + batch_size, len(self._queries)))
            bound_matrix = np.array(
                [self.bounds(query, sketches_by_slot) for query in query_batch]
            )
            rows, columns = np.nonzero(
                bound_matrix >= self._thresholds(query_batch)[:, None]
            )
            order = np.lexsort((-bound_matrix[rows, columns], rows))
            ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
            pending = np.stack(
                [
                    query_batch[rows],
                    columns[order],
                    bound_matrix[rows, columns[order]],
                    ranks,
                ]
            )
            rank_limit = self._count
            while pending.size:
                queries, candidates, bounds, ranks = pending
                in_round = ranks < rank_limit
                scores = np.concatenate(
                    list(
                        self._exact(queries[in_round], candidates[in_round], documents)
                    )
                )
                self._admit(queries[in_round], scores, ids[candidates[in_round]])
                pending = pending[:, ~in_round & (bounds >= self._thresholds(queries))]
                rank_limit = 2 * rank_limit

    def bounds(self, query: int, sketches_by_slot: np.ndarray) -> np.ndarray:
        """Return an upper bound on the query's score for each document, given one sketch per column."""
        start, end = self._queries.offsets[query : query + 2]
        bounds = np.zeros(sketches_by_slot.shape[1], np.int64)
        batch_size = max(_CELLS_PER_BATCH // sketches_by_slot.shape[1], 1)
        for term_slice in (
            slice(offset, min(offset + batch_size, end))
            for offset in range(start, end, batch_size)
        ):
            bounds += np.einsum(
                "t,td",
                self._queries.values[term_slice],
                sketches_by_slot[self._slots[:, term_slice]].min(axis=0),
            )
        return bounds * _QUANTIZATION_STEP

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, document id and score of each top-k hit. Only positive scores are included."""
        queries, ranks = np.nonzero(self._scores)
        return queries, self._ids[queries, ranks], self._scores[queries, ranks]

    def _thresholds(self, queries: np.ndarray) -> np.ndarray:
        return np.maximum(self._scores[queries, -1], 1)

    def _exact(
        self, queries: np.ndarray, candidates: np.ndarray, documents: SparseVectors
    ) -> Iterator[np.ndarray]:
        self.rescored += len(queries)
        starts = self._queries.offsets[queries]
        sizes = self._queries.offsets[queries + 1] - starts
        split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _CELLS_PER_BATCH)) + 1
        for batch in (
            slice(*endpoints)
            for endpoints in pairwise([0, *split_points, len(queries)])
        ):
            entries = concat_ranges(starts[batch], sizes[batch])
            impacts = documents.at(
                np.repeat(candidates[batch], sizes[batch]), self._queries.terms[entries]
            )
            yield np.add.reduceat(
                self._queries.values[entries] * impacts,
                counts_to_offsets(sizes[batch])[:-1],
            )

    def _admit(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        new_hits = np.stack([queries, scores, ids])[
            :, scores >= self._thresholds(queries)
        ]
        affected = np.unique(new_hits[0])
        current_hits = np.stack(
            [
                np.repeat(affected, self._count),
                self._scores[affected].ravel(),
                self._ids[affected].ravel(),
            ]
        )
        queries, scores, ids = np.hstack([current_hits, new_hits])
        order = np.lexsort((ids, -scores, queries))
        top_indices = order[
            np.searchsorted(queries[order], affected)[:, None] + np.arange(self._count)
        ]
        self._scores[affected], self._ids[affected] = (
            scores[top_indices],
            ids[top_indices],
        )
