"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014), vectorized over arrays of 64-bit keys.

Each key is stored as a 16-bit fingerprint in one of two buckets of four slots. Either bucket index can be
derived from the other and the fingerprint, so fingerprints can be relocated or deleted without storing
their keys. The false positive rate is about 1 in 10,000.
"""

from __future__ import annotations

import math

import numpy as np

from wardhouse.llm.arrays import mix64

_SLOTS_PER_BUCKET = 4
_LOAD_FACTOR = 0.9
_MAX_KICKS = 500


class FilterFullError(Exception):
    """Raised when fingerprints cannot be placed. They are lost, so the filter must be rebuilt from its keys."""


class CuckooFilter:
    def __init__(self, data: bytes) -> None:
        self._table = np.frombuffer(data, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()

    @classmethod
    def of(cls, keys: np.ndarray, room: float = 1) -> CuckooFilter:
        """Build the smallest filter that holds the distinct ``keys`` and has capacity for ``room`` times as many."""
        n_buckets = (
            1
            << max(
                math.ceil(room * len(keys) / _LOAD_FACTOR / _SLOTS_PER_BUCKET) - 1, 1
            ).bit_length()
        )
        while True:
            try:
                return cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets)).insert(keys)
            except FilterFullError:
                n_buckets *= 2

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._placed(keys)
        return (
            self._slots(buckets, fingerprints)
            | self._slots(self._other(buckets, fingerprints), fingerprints)
        ).any(axis=1)

    def insert(self, keys: np.ndarray) -> CuckooFilter:
        """Insert keys, which must be distinct and not already in the filter."""
        if np.count_nonzero(self._table) + len(keys) > self._table.size:
            raise FilterFullError
        fingerprints, buckets = self._swap(*self._placed(keys), adding=True)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            fingerprints, buckets = self._swap(
                fingerprints, self._other(buckets, fingerprints), adding=True
            )
            if not len(fingerprints):
                return self
            _, selected = np.unique(buckets, return_index=True)
            victim_slots = buckets[selected], rng.integers(
                _SLOTS_PER_BUCKET, size=len(selected)
            )
            fingerprints[selected], self._table[victim_slots] = (
                self._table[victim_slots],
                fingerprints[selected],
            )
        raise FilterFullError

    def delete(self, keys: np.ndarray) -> CuckooFilter:
        """Delete distinct keys known to be in the filter. Deleting an absent key may remove another key's fingerprint."""
        fingerprints, buckets = self._swap(*self._placed(keys), adding=False)
        missing, _ = self._swap(
            fingerprints, self._other(buckets, fingerprints), adding=False
        )
        if len(missing):
            raise KeyError(f"{len(missing)} of the keys were not in the filter")
        return self

    def _placed(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys.view(np.uint64))
        return ((hashes >> 32) % 0xFFFF + 1).astype(np.uint16), hashes.view(
            np.int64
        ) & (len(self._table) - 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ mix64(fingerprints.astype(np.uint64)).view(np.int64)) & (
            len(self._table) - 1
        )

    def _slots(self, buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
        return self._table[buckets] == values[:, None]

    def _swap(
        self, fingerprints: np.ndarray, buckets: np.ndarray, adding: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert fingerprints into free slots of their buckets, or remove them. Return the failures and their buckets."""
        old, new = (
            (np.zeros_like(fingerprints), fingerprints)
            if adding
            else (fingerprints, np.zeros_like(fingerprints))
        )
        done = np.zeros(len(buckets), bool)
        pending = np.arange(len(buckets))
        while len(
            pending := pending[
                ~done[pending] & self._slots(buckets[pending], old[pending]).any(axis=1)
            ]
        ):
            # Apply one update per bucket per iteration so that two fingerprints never claim the same slot.
            batch = pending[np.unique(buckets[pending], return_index=True)[1]]
            self._table[
                buckets[batch], self._slots(buckets[batch], old[batch]).argmax(axis=1)
            ] = new[batch]
            done[batch] = True
        return fingerprints[~done], buckets[~done]
