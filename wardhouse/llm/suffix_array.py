"""Suffix array construction, longest common prefix (LCP) arrays and substring search for one shard of bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from wardhouse.llm.arrays import sliding_uint64, is_run_start

# Arrays of this length fit in the CPU cache.
_BATCH_SIZE = 1 << 14
_STRIDES = (64, 8, 1)


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that share their first ``depth`` bytes form a group, identified by its first slot. Sorting a group
    by the group ids ``depth`` bytes ahead doubles the depth. Singleton groups are skipped in later rounds.
    """
    size = len(data)
    index_bits = (size + 8).bit_length()
    depth = (63 - index_bits) // 8
    # Positions past the end get decreasing sentinel ranks below every suffix, so a prefix sorts first.
    ranks = np.concatenate(
        [np.empty(size, np.int32), np.arange(7, -1, -1, dtype=np.int32)]
    )

    def refine_groups(
        slots: np.ndarray, keys: np.ndarray, suffixes: np.ndarray
    ) -> np.ndarray:
        """Assign new groups to sorted suffixes, and return the slot, group and offset of those still tied."""
        is_start = is_run_start(keys)
        ranks[suffixes] = groups = np.maximum.accumulate(slots * is_start)
        is_start[:-1] &= is_start[1:]
        return np.stack([slots, groups, suffixes], dtype=np.int32).take(
            np.flatnonzero(~is_start), axis=1
        )

    prefixes = sliding_uint64(data, ">")[:size] >> 64 - 8 * depth
    keys, suffixes = _sort_pairs_by_key(
        prefixes.view(np.int64), np.arange(size, dtype=np.int32), index_bits
    )
    pending = [
        refine_groups(
            np.arange(lo + 8, hi + 8, dtype=np.int32), keys[lo:hi], suffixes[lo:hi]
        )
        for lo, hi in _iter_group_batches(keys)
    ]
    while pending:
        (slots, groups, suffixes), pending = np.hstack(pending), []
        for lo, hi in _iter_group_batches(groups):
            keys = np.left_shift(
                groups[lo:hi] - groups[lo], index_bits, dtype=np.int64
            ) | ranks[depth:].take(suffixes[lo:hi])
            pending.append(
                refine_groups(
                    slots[lo:hi], *_sort_pairs_by_key(keys, suffixes[lo:hi], index_bits)
                )
            )
        depth *= 2
    suffix_array = np.empty(size + 8, np.int32)
    suffix_array[ranks[:size]] = np.arange(size, dtype=np.int32)
    return suffix_array[8:]


def _iter_group_batches(groups: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split a sorted array into index ranges of about ``_BATCH_SIZE`` elements without splitting a group."""
    return pairwise(
        [
            *np.unique(np.searchsorted(groups, groups[::_BATCH_SIZE])).tolist(),
            len(groups),
        ]
    )


def _sort_pairs_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs by key; may overwrite ``keys``. Pairs that can be packed into one int64 sort several times faster."""
    if int(keys.max(initial=0)).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    keys <<= value_bits
    keys |= values
    keys.sort()
    values = keys.astype(np.int32) & (1 << value_bits) - 1
    keys >>= value_bits
    return keys, values


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, capped at ``limit`` (Kasai et al., 2001).

    In text order the LCP drops by at most one from one suffix to the next, so each comparison resumes there.
    The text is split into lanes that advance in lockstep, and bytes are compared eight at a time.
    """
    size = len(data)
    words = sliding_uint64(data)
    lane_length = len(data) // _BATCH_SIZE + 16
    lane_starts = np.arange(0, size, lane_length)
    predecessors = np.full(len(lane_starts) * lane_length, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp_by_step = np.empty((lane_length, len(lane_starts)), np.min_scalar_type(limit))
    lcp = np.zeros(len(lane_starts), np.int64)
    for step, previous in enumerate(predecessors.reshape(-1, lane_length).T):
        current = np.minimum(lane_starts + step, size)
        previous = previous.astype(np.int64)
        max_lcp = np.minimum(size - np.maximum(current, previous), limit)
        lcp = np.minimum(np.maximum(lcp - 1, 0), max_lcp)
        lanes = slice(None)
        while len(n_matched := lcp[lanes]):
            diff_bits = (
                words[current[lanes] + n_matched] ^ words[previous[lanes] + n_matched]
            )
            lcp[lanes] = np.minimum(
                n_matched + (np.bitwise_count(~diff_bits & diff_bits - 1) >> 3),
                max_lcp[lanes],
            )
            active = np.flatnonzero((diff_bits == 0) & (lcp[lanes] < max_lcp[lanes]))
            lanes = active if isinstance(lanes, slice) else lanes[active]
        lcp_by_step[step] = lcp
    return lcp_by_step.T.ravel()[suffix_array]


def contains_substrings(
    data: np.ndarray,
    suffix_array: np.ndarray,
    query_data: np.ndarray,
    starts: np.ndarray,
    length: int,
) -> np.ndarray:
    """Check whether the ``length`` bytes at each of the ascending ``starts`` in ``query_data`` begin a listed suffix.

    ``suffix_array`` lists suffixes of ``data`` in sorted order. It must be non-empty, with none shorter than ``length``.
    A successful binary search also resolves the following substrings for as long as the match extends.
    """
    substrings, is_found, pending = (
        _sliding_window_view(data, length),
        np.zeros(len(starts), bool),
        np.arange(len(starts)),
    )
    # np.searchsorted requires a sorter as long as the array; padding with the last suffix does not affect the result.
    suffix_array = np.concatenate(
        [
            suffix_array,
            np.full(len(substrings) - len(suffix_array), suffix_array[-1], np.int64),
        ]
    )
    for stride in _STRIDES:
        for batch in (
            pending[offset : offset + _BATCH_SIZE]
            for offset in range(0, len(pending), _BATCH_SIZE)
        ):
            query_starts = np.resize(starts[batch], (-(-len(batch) // stride), stride))
            queries = _sliding_window_view(query_data, length)[query_starts[:, 0]]
            positions = suffix_array.take(
                np.searchsorted(substrings, queries, sorter=suffix_array), mode="clip"
            )
            last_byte_pos = positions[:, None] + np.arange(
                length - 1, length - 1 + stride
            )
            is_match = (
                data.take(last_byte_pos, mode="clip")
                == query_data[query_starts + length - 1]
            ) & (last_byte_pos < len(data))
            is_match[:, 1:] &= np.diff(query_starts) == 1
            is_match[:, 0] = substrings[positions] == queries
            is_found[batch] = np.logical_and.accumulate(is_match, axis=1).ravel()[
                : len(batch)
            ]
        pending = pending[~is_found[pending] & (np.arange(len(pending)) % stride > 0)]
    return is_found


def _sliding_window_view(data: np.ndarray, length: int) -> np.ndarray:
    """Return a zero-copy view of the ``length``-byte string at each position."""
    return np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
