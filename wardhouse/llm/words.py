"""Vectorized word tokenization and hashing of words and shingles over batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    sliding_uint64,
    mix64,
    concat_ranges,
    unpack_binary,
)

# Half-open code point ranges, flattened into (start, end) pairs.
# Latin-1 symbols, general punctuation, CJK punctuation, and the four ranges of full-width symbols.
_SYMBOL_RANGES = (
    0x80,
    0xC0,
    0x2000,
    0x2070,
    0x3000,
    0x3040,
    0xFF00,
    0xFF10,
    0xFF1A,
    0xFF21,
    0xFF3B,
    0xFF41,
    0xFF5B,
    0xFF66,
)
# Thai, Lao, Tibetan and Myanmar; Khmer; kana and ideographs; compatibility ideographs; half-width kana; rare ideographs.
_UNSPACED_SCRIPT_RANGES = (
    0x0E00,
    0x10A0,
    0x1780,
    0x1800,
    0x2E80,
    0xA000,
    0xF900,
    0xFB00,
    0xFF66,
    0xFFA0,
    0x20000,
    0x40000,
)


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    return in_range(data, "a", "z") | in_range(data, "0", "9") | (data >= 0x80)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored as flat arrays. Text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, lowercasing A-Z. A null text has no words."""
        data, text_offsets = unpack_binary(pc.ascii_lower(texts))
        return cls._of(data, text_offsets, ~is_space(data))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into runs of lowercased ASCII letters, digits and any non-ASCII characters."""
        data, text_offsets = unpack_binary(pc.ascii_lower(texts))
        return cls._of(data, text_offsets, _is_alphanumeric(data))

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercased runs of letters and digits, so quoting and reformatting have no effect.

        In scripts written without spaces, each character is a separate word.
        """
        data, text_offsets = unpack_binary(pc.utf8_lower(texts))
        is_word_byte, (char_starts, char_lengths, code_points) = _is_alphanumeric(
            data
        ), _decode_non_ascii(data)
        is_symbol, is_unspaced = (
            np.searchsorted(bounds, code_points, "right") % 2 == 1
            for bounds in (_SYMBOL_RANGES, _UNSPACED_SCRIPT_RANGES)
        )
        is_word_byte[concat_ranges(char_starts[is_symbol], char_lengths[is_symbol])] = (
            False
        )
        return cls._of(
            data,
            text_offsets,
            is_word_byte,
            char_starts[is_unspaced],
            char_starts[is_unspaced] + char_lengths[is_unspaced],
        )

    @classmethod
    def _of(
        cls,
        data: np.ndarray,
        text_offsets: np.ndarray,
        is_word_byte: np.ndarray,
        *boundaries: np.ndarray,
    ) -> TokenizedTexts:
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[np.concatenate([text_offsets, *boundaries])] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return _hash_byte_ranges(self.data, self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def shingles(self, size: int) -> np.ndarray:
        """Hash the ``size`` words starting at each position. The last ``size - 1`` hashes of each text are invalid."""
        hashes = self.hashes.copy()
        for step in range(1, size):
            hashes *= GOLDEN_RATIO_64
            hashes[:-step] += self.hashes[step:]
        return mix64(hashes)

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Return each text's distinct shingles, sorted. A non-empty text with fewer than ``size`` words has one shingle."""
        shingles = self.shingles(size)

        def build_shingle_set(start: int, end: int) -> np.ndarray:
            if end - start >= size:
                return distinct(shingles[start : end - size + 1])
            positional_hashes = mix64(
                self.hashes[start:end] + np.arange(end - start, dtype=np.uint64)
            )
            return (
                positional_hashes.sum(keepdims=True)
                if end > start
                else positional_hashes
            )

        return [
            build_shingle_set(start, end)
            for start, end in pairwise(self.offsets.tolist())
        ]

    def character_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word ranges to code point ranges relative to the start of each text."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [
                self.text_offsets[self.text_of(starts)],
                self.starts[starts],
                self.ends[ends - 1],
            ]
        )
        text_starts, span_starts, span_ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return span_starts - text_starts, span_ends - text_starts


def _decode_non_ascii(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, byte length and code point of each non-ASCII character. Assumes valid UTF-8."""
    char_starts = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[char_starts].astype(np.int64)
    char_lengths = 2 + (lead_bytes >= 0xE0).astype(np.int64) + (lead_bytes >= 0xF0)
    bits = lead_bytes & 0x7F >> char_lengths
    for step in (1, 2, 3):
        bits = bits << 6 | data.take(char_starts + step, mode="clip") & 0x3F
    return char_starts, char_lengths, bits >> 6 * (4 - char_lengths)


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range by summing position-dependent hashes of its 8-byte chunks."""
    windows = sliding_uint64(data)

    def hash_chunks(chunk_starts: np.ndarray, range_ends: np.ndarray) -> np.ndarray:
        remaining = (range_ends - chunk_starts).view(np.uint64)
        return mix64(
            (windows[chunk_starts] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, ends)
    long_ranges = np.flatnonzero(ends - starts > 8)
    n_extra_chunks = (ends[long_ranges] - starts[long_ranges] - 1) // 8
    range_indices = np.repeat(long_ranges, n_extra_chunks)
    np.add.at(
        hashes,
        range_indices,
        hash_chunks(
            starts[range_indices]
            + 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks),
            ends[range_indices],
        ),
    )
    return hashes
