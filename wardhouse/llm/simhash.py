"""SimHash fingerprints (Charikar, 2002) and multi-index search by Hamming distance (Norouzi et al., 2012).

Each fingerprint is stored as a row of 64-bit words.
"""

from __future__ import annotations

from functools import cache
from itertools import pairwise

import numpy as np

from wardhouse.llm.arrays import (
    find_covered_intervals,
    distinct,
    mix64,
    odd_multipliers,
    concat_ranges,
    is_run_start,
)

_FEATURE_BATCH_SIZE = 1 << 14
_PROBE_BATCH_SIZE = 1 << 18


def compute_fingerprints(
    hashes: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    bits: int,
) -> np.ndarray:
    """Compute a fingerprint for each range of weighted features. ``starts`` must be in ascending order.

    Each feature adds a signed weight to each bit. Prefix sums are computed once, so a range costs one subtraction.
    """
    fingerprints = np.empty((len(starts), bits // 64), np.uint64)
    multipliers = odd_multipliers(bits // 64)
    for lo, hi in pairwise(
        [*np.flatnonzero(is_run_start(starts // _FEATURE_BATCH_SIZE)), len(starts)]
    ):
        covered_starts, covered_ends = find_covered_intervals(
            starts[lo:hi], ends[lo:hi]
        )
        feature_indices = concat_ranges(covered_starts, covered_ends - covered_starts)
        signs = (
            2
            * np.unpackbits(
                mix64(hashes[feature_indices, None] * multipliers).view(np.uint8),
                axis=1,
            ).view(np.int8)
            - 1
        )
        prefix_sums = np.zeros((len(feature_indices) + 1, bits), np.int32)
        np.cumsum(
            signs * weights[feature_indices, None].astype(np.int16),
            axis=0,
            dtype=np.int32,
            out=prefix_sums[1:],
        )
        start_sums, end_sums = (
            prefix_sums[np.searchsorted(feature_indices, bounds[lo:hi])]
            for bounds in (starts, ends)
        )
        fingerprints[lo:hi] = np.packbits(end_sums > start_sums, axis=1).view(np.uint64)
    return fingerprints


@cache
def _build_flip_masks(bits: int, most: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(np.arange(1 << bits)) <= most)


class HammingIndex:
    """Index for finding every fingerprint within Hamming distance ``radius`` of a query.

    When split into ``blocks``, two such fingerprints differ by at most ``radius // blocks`` bits in some block. Each
    fingerprint is indexed by its block values, and a query probes all values within that distance of its own blocks.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, blocks: int) -> None:
        self._indexed = fingerprints.reshape(len(fingerprints), -1)
        self._radius = radius
        self._blocks = blocks
        self._bits, remainder = divmod(64 * self._indexed.shape[1], blocks)
        if remainder or self._bits not in (2, 4, 8, 16):
            raise ValueError(
                f"{blocks} blocks do not cut these fingerprints into 2, 4, 8 or 16 bits each"
            )
        keys = self._keys(self._indexed).ravel()
        order = np.argsort(keys, kind="stable")
        self._filed = keys[order].astype(np.int32)
        self._owners = (order // blocks).astype(np.int32)
        # Most probes miss, so prefilter on the low bits of the key to avoid a binary search.
        self._is_used = np.zeros(1 << min(len(keys).bit_length() + 6, 19), bool)
        self._is_used[keys & len(self._is_used) - 1] = True

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query index and fingerprint index of each pair within the radius."""
        queries = queries.reshape(-1, self._indexed.shape[1])
        pairs = [np.empty(0, np.int64)]
        batch_size = (
            _PROBE_BATCH_SIZE
            // (
                self._blocks
                * len(_build_flip_masks(self._bits, self._radius // self._blocks))
            )
            + 1
        )
        for offset in range(0, len(queries), batch_size):
            query_indices, candidate_indices = self.entries(
                queries[offset : offset + batch_size]
            )
            is_match = (
                np.bitwise_count(
                    queries[offset + query_indices] ^ self._indexed[candidate_indices]
                ).sum(axis=1)
                <= self._radius
            )
            pairs.append(
                distinct(
                    (offset + query_indices[is_match]) * len(self._indexed)
                    + candidate_indices[is_match]
                )
            )
        return np.divmod(np.concatenate(pairs), len(self._indexed))

    def entries(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs from the block lookups, before checking their full Hamming distance."""
        keys = self._keys(queries)[:, :, None] ^ _build_flip_masks(
            self._bits, self._radius // self._blocks
        )
        probes = np.flatnonzero(self._is_used.take(keys & len(self._is_used) - 1))
        probe_keys = keys.take(probes).astype(np.int32)
        starts = np.searchsorted(self._filed, probe_keys)
        counts = np.searchsorted(self._filed, probe_keys, "right") - starts
        return (
            np.repeat(probes // keys[0].size, counts),
            self._owners[concat_ranges(starts, counts)],
        )

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a lookup key per block, with the block index in the high bits and its value in the low bits."""
        values = (
            fingerprints[:, :, None] >> np.arange(0, 64, self._bits, dtype=np.uint64)
            & (1 << self._bits) - 1
        )
        return np.arange(self._blocks) << self._bits | values.view(np.int64).reshape(
            len(fingerprints), self._blocks
        )
