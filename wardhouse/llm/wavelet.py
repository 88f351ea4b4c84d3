"""The wavelet matrix of Claude, Navarro and Ordóñez (2015): a sequence stored as bit-planes with rank and select.

Plane 0 holds the most significant bit of every value. The values are then stably sorted by that bit, plane 1
holds their next bit in the new order, and so on. Equal values end up contiguous, so mapping a range of
positions down through the planes counts a value, and mapping it back up locates its occurrences.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from wardhouse.llm.arrays import counts_to_offsets

_BLOCK_WORDS = 8


class BitPlane:
    """A packed bit vector with a cumulative popcount per 512-bit block for rank and select queries."""

    def __init__(self, data: bytes, length: int) -> None:
        self.data, self.length = data, length

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.data, np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    @cached_property
    def _blocks(self) -> np.ndarray:
        padding = 8 * _BLOCK_WORDS - len(self.data) % (8 * _BLOCK_WORDS)
        return np.frombuffer(self.data + bytes(padding), "<u8").reshape(
            -1, _BLOCK_WORDS
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return counts_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))

    @property
    def zeros(self) -> int:
        return self.length - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_indices, bit_offsets = np.divmod(positions, 64 * _BLOCK_WORDS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        # In NumPy a shift by 64 or more gives zero, which masks out the words entirely past the position.
        ones = np.bitwise_count(
            self._blocks[block_indices] << (64 - prefix_lengths)
        ).sum(axis=1, dtype=np.int64)
        return self._ones_before[block_indices] + ones

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` with each zero-based rank."""
        block_ranks = (
            self._ones_before
            if bit
            else 64 * _BLOCK_WORDS * np.arange(len(self._ones_before))
            - self._ones_before
        )
        block_indices = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block_indices] if bit else ~self._blocks[block_indices]
        word_indices, ranks_in_word = _locate_ranks(
            np.bitwise_count(words), ranks - block_ranks[block_indices]
        )
        target_words = words[np.arange(len(ranks)), word_indices]
        bit_offsets, _ = _locate_ranks(
            np.unpackbits(target_words.view(np.uint8), bitorder="little").reshape(
                -1, 64
            ),
            ranks_in_word,
        )
        return 64 * (_BLOCK_WORDS * block_indices + word_indices) + bit_offsets


def _locate_ranks(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``counts``, return the column that contains the given rank and the rank within that column."""
    is_before_target = np.cumsum(counts, axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before_target.sum(axis=1), ranks - (counts * is_before_target).sum(
        axis=1, dtype=np.int64
    )


class WaveletMatrix:
    """A sequence of ``length`` unsigned integers, stored with one plane per bit of the maximum value."""

    def __init__(self, planes: Sequence[bytes], length: int) -> None:
        self.planes = [BitPlane(plane, length) for plane in planes]
        self.length = length

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(max_value.bit_length())):
            bits = values & (1 << shift) != 0
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(planes, len(values))

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort, from the last plane to the first."""
        values = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            unsorted = np.empty_like(values)
            zeros = np.flatnonzero(~bits)
            ones = np.flatnonzero(bits)
            unsorted[zeros], unsorted[ones] = values[: len(zeros)], values[len(zeros) :]
            values = unsorted | bits.astype(values.dtype) << shift
        return values.astype(np.uint32)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the value at each position."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            values = 2 * values + bits
            positions = _next_level_positions(plane, bits, positions)
        return values

    def count(
        self, values: np.ndarray, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Count the occurrences of each value in the position range ``[start, end)``."""
        counts = self._last_place(
            values, self.length if end is None else end
        ) - self._last_place(values, start)
        return np.where(values >> len(self.planes) == 0, counts, 0)

    def select(self, value: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``value`` with each zero-based rank."""
        positions = self._last_place(np.array([value]), 0) + ranks
        for shift, plane in enumerate(reversed(self.planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _last_place(self, values: np.ndarray, position: int) -> np.ndarray:
        """Return the index each value would have after the final sort if it started at ``position``."""
        positions = np.full(len(values), position)
        for level, plane in enumerate(self.planes, 1):
            positions = _next_level_positions(
                plane, values >> (len(self.planes) - level) & 1, positions
            )
        return positions


def _next_level_positions(
    plane: BitPlane, bits: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    ones = plane.rank(positions)
    return np.where(bits, plane.zeros + ones, positions - ones)
