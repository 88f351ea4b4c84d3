"""Compact windows (Peng, Wang and Deng, 2023): ranges of a text that share a min-hash, and interval joins on them.

The Cartesian tree of a text's token hashes has the minimum hash at its root, with the tokens to its left
and right as subtrees. A node is the minimum of every subsequence that contains it and stays within its
subtree. Subtrees shorter than the subsequence width can be pruned, so a text of n tokens has only about
2n / width windows per hash function.
"""

from __future__ import annotations

import numpy as np

from wardhouse.llm.arrays import find_covered_intervals

# Break ties between equal hashes by hashed position, which keeps the tree shallow when a token repeats.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


def compact_windows(
    hashes: np.ndarray,
    positions: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the compact windows of each text ``hashes[start:end]`` as three rows: centres, starts and ends.

    Every subsequence of ``width`` tokens that starts in a window's half-open range has its minimum hash
    at the window's centre. ``positions`` holds each token's position within its own text. The trees of all
    texts are built together, one level at a time.
    """
    sort_keys = np.append(
        hashes >> 32 << 32 | positions.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER),
        np.uint64(0),
    )
    subtrees = np.column_stack([starts, ends])
    windows = [np.empty((3, 0), np.int64)]
    while len(subtrees := subtrees[subtrees[:, 1] - subtrees[:, 0] >= width]):
        lefts, rights = subtrees.T
        min_keys = np.minimum.reduceat(sort_keys[: rights[-1] + 1], subtrees.ravel())[
            ::2
        ]
        centres = (
            lefts
            - positions[lefts]
            + min_keys.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        )
        min_starts = np.maximum(lefts, centres - width + 1)
        max_starts = np.minimum(centres, rights - width)
        windows.append(np.stack([centres, min_starts, max_starts + 1]))
        subtrees = np.column_stack([lefts, centres, centres + 1, rights]).reshape(-1, 2)
    return np.hstack(windows)


def agreeing(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_count: int
) -> tuple[np.ndarray, ...]:
    """Find the intervals that contain a position covered by at least ``min_count`` intervals of the same group.

    This is the interval join. Returns their indices, and their starts and ends clipped to the outermost such positions.
    """
    offsets = groups.astype(np.int64) << 32
    covered_starts, covered_ends = find_covered_intervals(
        offsets + starts, offsets + ends, min_count
    )
    first_match = np.searchsorted(covered_ends, offsets + starts, "right")
    end_match = np.searchsorted(covered_starts, offsets + ends)
    matched = np.flatnonzero(first_match < end_match)
    lower = covered_starts[first_match[matched]] - offsets[matched]
    upper = covered_ends[end_match[matched] - 1] - offsets[matched]
    return matched, np.maximum(starts[matched], lower), np.minimum(ends[matched], upper)


def merge_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent intervals within each group, returning their groups, starts and ends."""
    offsets = groups.astype(np.int64) << 32
    merged_starts, merged_ends = find_covered_intervals(
        offsets + starts, offsets + ends
    )
    return merged_starts >> 32, merged_starts & 0xFFFFFFFF, merged_ends & 0xFFFFFFFF
