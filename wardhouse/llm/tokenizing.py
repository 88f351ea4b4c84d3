"""Text encoding with a ``tokenizers`` vocabulary, with a per-word cache to avoid re-encoding."""

from __future__ import annotations

import hashlib
import os
import re
from dataclasses import dataclass, field
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from wardhouse.llm.arrays import counts_to_offsets, to_binary_array, unpack_binary
from wardhouse.llm.words import in_range, is_space

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# A larger batch size than other jobs use, because run time is driven by the distinct words in each batch.
TEXT_BYTES = 1 << 22
# Holds about a million words and their token ids per Python worker.
_MAX_CACHE_BYTES = 40 << 20
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer that is shipped to executors. Its ``version`` changes whenever the file does."""

    version: str
    definition: str = field(compare=False, repr=False)

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> Vocabulary:
        """Load a tokenizer file, defaulting to the byte-level BPE in the ``TOKENIZER_DIR`` directory."""
        path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
        )
        content = path.read_bytes()
        return cls(
            f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}", content.decode()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and text offsets, without truncation or special tokens. Nulls encode as empty."""
        return _create_encoder(self).encode(texts)


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).fill_null("").to_pylist()
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [np.array(encode([string])[0].ids, np.uint32) for string in strings]
        return np.concatenate([np.empty(0, np.uint32), *ids]), counts_to_offsets(
            list(map(len, ids))
        )


class _CachingWordEncoder(_TextEncoder):
    """An encoder that caches token ids per word and calls the tokenizer only for cache misses."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(added_token.content.encode())
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # The cache is copied as it grows, and Arrow's memory pool would otherwise retain the old buffers.
        pa.default_memory_pool().release_unused()
        data, text_offsets = unpack_binary(texts)
        is_boundary = _find_word_ends(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = unpack_binary(
            self._ids_of(words.dictionary).take(words.indices), np.uint32
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half: the words seen first tend to be the most frequent.
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, self._encoded(words.take(misses))])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_indices)

    def _encoded(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, split wherever two would merge, and regroup the ids by byte offset."""
        data, offsets = unpack_binary(words)
        is_chunk_boundary = ~_find_word_ends(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        ids, _ = super().encode(to_binary_array(data, offsets[is_chunk_boundary]))
        return to_binary_array(
            ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )


@lru_cache(maxsize=1)
def _create_encoder(vocabulary: Vocabulary) -> _TextEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _CachingWordEncoder(tokenizer)
        if _is_word_split_safe(tokenizer)
        else _TextEncoder(tokenizer)
    )


def _is_word_split_safe(tokenizer: Tokenizer) -> bool:
    """Return whether splitting a text at the ``_find_word_ends`` boundaries leaves its token ids unchanged.

    The byte-level regex starts a pre-token at each such boundary and has no lookbehind. Other tokenizers get whole texts.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or re.search(r"[\s.,]", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where ASCII whitespace follows non-whitespace, or a period or comma follows a-z."""
    space_mask = is_space(data)
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = space_mask[1:] & ~space_mask[:-1]
    # Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
    for byte in (0x80, 0x81, 0x9A, 0xC2):
        is_word_end[2:-1] &= data[:-2] != byte
    is_word_end[1:-1] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & in_range(
        data[:-1], "a", "z"
    )
    return is_word_end
