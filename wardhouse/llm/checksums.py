"""Compute the CRC-32 of every space-joined word n-gram without materializing the joined strings.

CRCs are linear: the CRC of ``a + b`` is the CRC of ``b`` XOR the CRC of ``a`` shifted through ``len(b)`` zero
bytes. A shift takes four table lookups, so each byte of a text is read only once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np

from wardhouse.llm.words import TokenizedTexts

# Longer words are rare and fall back to individual zlib calls.
_MAX_WORD_BYTES = 40


@cache
def _crc_shift_tables() -> np.ndarray:
    """Build lookup tables that shift each of a CRC's four bytes through 0 to ``_MAX_WORD_BYTES + 1`` zero bytes."""
    crc_table = np.array(
        [zlib.crc32(b"\0", value) ^ zlib.crc32(b"\0") for value in range(256)],
        np.uint32,
    )
    tables = [
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    ]
    for _ in range(_MAX_WORD_BYTES + 1):
        tables.append(crc_table[tables[-1] & 0xFF] ^ tables[-1] >> 8)
    return np.stack(tables, axis=1)


def _carried(crcs: np.ndarray, n_zero_bytes: np.ndarray) -> np.ndarray:
    row_offsets = n_zero_bytes << 8
    shifted = np.zeros(len(n_zero_bytes), np.uint32)
    for byte, table in enumerate(_crc_shift_tables()):
        shifted ^= table.take(row_offsets | crcs >> 8 * byte & 0xFF)
    return shifted


def _word_crcs(words: TokenizedTexts, lengths: np.ndarray) -> np.ndarray:
    """Return the CRC of the first ``lengths`` bytes of each word, vectorized across words one byte at a time."""
    order = np.argsort(lengths.astype(np.uint8), kind="stable")
    starts = words.starts[order]
    states = np.full(len(order), 0xFFFFFFFF, np.uint32)
    crc_table = _crc_shift_tables()[0, 1]
    for position, n_finished in enumerate(np.cumsum(np.bincount(lengths))[:-1]):
        active = states[n_finished:]
        active[:] = (
            crc_table.take(
                active.astype(np.uint8)
                ^ words.data[position:].take(starts[n_finished:])
            )
            ^ active >> 8
        )
    crcs = np.empty_like(states)
    crcs[order] = ~states
    return crcs


def iter_ngram_checksums(
    words: TokenizedTexts, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``max_n``, yield the CRC of the n-gram starting at each word and whether it fits in its text."""
    lengths = words.ends - words.starts
    capped_lengths = np.minimum(lengths, _MAX_WORD_BYTES)
    long_words = np.flatnonzero(lengths > _MAX_WORD_BYTES)
    remaining_words = np.repeat(words.offsets[1:], words.counts) - np.arange(
        len(lengths)
    )

    def get_word_bytes(index: int) -> np.ndarray:
        return words.data[words.starts[index] : words.ends[index]]

    crcs = _word_crcs(words, capped_lengths)
    shifted_space_crcs = _carried(
        np.full(_MAX_WORD_BYTES + 1, zlib.crc32(b" "), np.uint32),
        np.arange(_MAX_WORD_BYTES + 1),
    )
    space_prefixed_crcs = crcs ^ shifted_space_crcs[capped_lengths]
    crcs[long_words] = [zlib.crc32(get_word_bytes(index)) for index in long_words]
    yield crcs, remaining_words > 0
    for step in range(1, max_n):
        prefix_crcs = crcs
        crcs = (
            _carried(crcs[:-1], capped_lengths[step:] + 1) ^ space_prefixed_crcs[step:]
        )
        for index in long_words[long_words >= step]:
            crcs[index - step] = zlib.crc32(
                get_word_bytes(index), zlib.crc32(b" ", prefix_crcs[index - step])
            )
        yield crcs, remaining_words[: len(crcs)] > step
