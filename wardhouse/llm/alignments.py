"""Compare aligned token sequences by the exact Jaccard similarity of their subsequences."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    isin_sorted,
    counts_to_offsets,
    concat_ranges,
)
from wardhouse.llm.compact_windows import merge_intervals
from wardhouse.llm.jaccard import JaccardThreshold

_COMPARE_BATCH_SIZE = 2048


def find_similar_spans(
    query: np.ndarray,
    source: np.ndarray,
    lengths: np.ndarray,
    width: int,
    threshold: JaccardThreshold,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each merged span of similar subsequences, trimmed to shared tokens.

    ``query`` and ``source`` hold concatenated rows of 32-bit tokens with the given ``lengths``. Each
    subsequence of ``width`` tokens in ``query`` is compared with the one at the same position in ``source``.
    """
    rows = np.repeat(np.arange(len(lengths)), lengths)
    offsets = counts_to_offsets(lengths)
    starts = concat_ranges(offsets[:-1], np.maximum(lengths - width + 1, 0))
    is_shared = query == source
    # Pack the row index into each token's key so that one lookup covers all rows without cross-row matches.
    query_keys = query | rows << 32
    source_keys = source | rows << 32

    is_identical = _counts(is_shared, starts, width) == width
    similar = starts[is_identical]
    candidates = starts[~is_identical]
    max_overlap = width - _counts(
        _flag_missing_tokens(query_keys, source_keys), candidates, width
    )
    candidates = candidates[threshold.is_reached(max_overlap, width, max_overlap)]

    # Check the endpoints of each run of candidates first. They usually cover the run, so its interior can be skipped.
    is_endpoint = (np.diff(candidates, prepend=-2) > 1) | (
        np.diff(candidates, append=len(query) + 2) > 1
    )
    similar = np.concatenate(
        [
            similar,
            _filter_similar_starts(
                query, source, candidates[is_endpoint], width, threshold
            ),
        ]
    )
    _, span_starts, span_ends = merge_intervals(rows[similar], similar, similar + width)
    interior = candidates[~is_endpoint]
    uncovered = interior[
        interior + width
        > np.append(0, span_ends)[np.searchsorted(span_starts, interior, "right")]
    ]
    extra_starts = _filter_similar_starts(query, source, uncovered, width, threshold)
    span_starts = np.concatenate([span_starts, extra_starts])
    span_ends = np.concatenate([span_ends, extra_starts + width])
    span_rows, span_starts, span_ends = merge_intervals(
        rows[span_starts], span_starts, span_ends
    )

    span_positions = concat_ranges(span_starts, span_ends - span_starts)
    matched_rows = distinct(span_rows)
    mismatches = span_positions[~is_shared[span_positions]]
    is_shared[mismatches] = isin_sorted(
        query_keys[mismatches],
        np.sort(
            source_keys[concat_ranges(offsets[matched_rows], lengths[matched_rows])]
        ),
    )
    shared = np.flatnonzero(is_shared)
    span_starts = shared[np.searchsorted(shared, span_starts)]
    last_shared = shared[np.searchsorted(shared, span_ends) - 1]
    return (
        span_rows,
        span_starts - offsets[span_rows],
        last_shared + 1 - offsets[span_rows],
    )


def _counts(flags: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = counts_to_offsets(flags)
    return prefix_sums[starts + width] - prefix_sums[starts]


def _flag_missing_tokens(query: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Flag one occurrence of each token missing from ``source``. Hash collisions can only cause false negatives."""
    bits = len(query).bit_length() + 3
    query_slots, source_slots = (
        (keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - bits).view(np.int64)
        for keys in (query, source)
    )
    hash_table = np.empty(1 << bits, np.int32)
    positions = np.arange(len(query), dtype=np.int32)
    hash_table[query_slots] = positions
    hash_table[source_slots] = -1
    return hash_table[query_slots] == positions


def _filter_similar_starts(
    query: np.ndarray,
    source: np.ndarray,
    starts: np.ndarray,
    width: int,
    threshold: JaccardThreshold,
) -> np.ndarray:
    is_similar = np.zeros(len(starts), bool)
    for batch in (
        slice(i, i + _COMPARE_BATCH_SIZE)
        for i in range(0, len(starts), _COMPARE_BATCH_SIZE)
    ):
        query_windows, source_windows = (
            sliding_window_view(tokens, width)[starts[batch]]
            for tokens in (query, source)
        )
        query_size, source_size, union_size = map(
            _count_distinct_per_row,
            (query_windows, source_windows, np.hstack([query_windows, source_windows])),
        )
        is_similar[batch] = threshold.is_reached(
            query_size + source_size - union_size, query_size, source_size
        )
    return starts[is_similar]


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    return 1 + np.count_nonzero(np.diff(np.sort(rows)), axis=1)
