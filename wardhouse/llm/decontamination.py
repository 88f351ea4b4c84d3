"""Detect benchmark contamination in training documents.

For each distinct item length, a window of that many words slides over every document; a shorter document is treated
as a single window. Each window's SimHash is looked up among the fingerprints of the items of that length, and each
item within the Hamming radius is verified using its exact weighted shingle similarity.

Words are weighted by length, so common short words contribute least. On either side, a word is matched if it belongs
to a shingle that the other side also contains. The similarity is the smaller of the two matched weights divided by
the item's total weight, so a changed word loses only its own weight rather than that of all its shingles. An item
shorter than the shingle size is treated as a single shingle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    isin_sorted,
    concat_ranges,
    is_run_start,
)
from wardhouse.llm.items import iter_item_blocks, lent
from wardhouse.llm.leak_screen import LeakScreen
from wardhouse.llm.simhash import HammingIndex, compute_fingerprints
from wardhouse.llm.tasks import (
    Columns,
    map_texts,
    stage_to_storage,
    sanitize_utf8_text,
    filter_by_text,
)
from wardhouse.llm.weighted_words import WeightedWords, compute_incremental_weights
from wardhouse.operators.frames import (
    select_join_keys,
    create_literal_df,
    match,
    union_all,
)

_LEAKS_SCHEMA = "doc_id long, item_id long, start long, end long, similarity double"
_PREFILTER_BITS = 22
_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds, SimHash settings, and broadcast size limits for item blocks and the Bloom prefilter."""

    shingle_words: int = 5
    similarity: float = 0.8
    bits: int = 128
    radius: int = 31
    blocks: int = 8
    pass_bytes: int = 1 << 23
    screen_bytes: int = 1 << 25


class _WordSpans(NamedTuple):
    """Word spans, with the shingle starting at each word and the cumulative weight before that word."""

    shingles: np.ndarray
    before: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def chosen(self, indices: np.ndarray) -> _WordSpans:
        return self._replace(starts=self.starts[indices], ends=self.ends[indices])

    def tagged(self, shingle_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle's span index, its position, and a key that combines the shingle and span index."""
        counts = self.ends - self.starts - shingle_size + 1
        rows = np.repeat(np.arange(len(counts)), counts)
        positions = concat_ranges(self.starts, counts)
        return (
            rows,
            positions,
            self.shingles[positions] + rows.view(np.uint64) * GOLDEN_RATIO_64,
        )


class _ItemGroup:
    """A Hamming index over the benchmark items that have exactly ``length`` words."""

    def __init__(
        self, items: WeightedWords, length: int, search: LeakSearchConfig
    ) -> None:
        self._length = length
        self._bits = search.bits
        self.size = min(length, search.shingle_words)
        self._numbers = np.flatnonzero(items.words.counts == length)
        starts = items.words.offsets[self._numbers]
        self.stretches = _WordSpans(
            items.shingles(self.size), items.before, starts, starts + length
        )
        self._totals, self._needed = (
            items.totals[self._numbers],
            items.needed(search.similarity)[self._numbers],
        )
        fingerprints = compute_fingerprints(
            items.words.hashes, items.weights, starts, starts + length, search.bits
        )
        self._index = HammingIndex(fingerprints, search.radius, search.blocks)

    def found_in(self, texts: WeightedWords, hits: np.ndarray) -> np.ndarray:
        """Return the text index, item index, matched weight, start and end of each matching pair's best window."""
        starts, ends, text_indices, bounds = self._hopeful(texts, hits)
        if not len(starts):
            return np.empty((5, 0), np.int64)
        fingerprints = compute_fingerprints(
            texts.words.hashes, texts.weights, starts, ends, self._bits
        )
        windows, items = self._index.within_radius(fingerprints)
        order = np.lexsort((-bounds[windows], items, text_indices[windows]))
        windows, items = windows[order], items[order]
        is_first = is_run_start(text_indices[windows], items)
        bounds = np.minimum(bounds[windows], self._totals[items])

        # For each (text, item) pair, verify the window with the highest bound first, then only those that could beat it.
        spans = _WordSpans(texts.shingles(self.size), texts.before, starts, ends)
        groups = np.cumsum(is_first) - 1
        matched = np.zeros((3, len(items)), np.int64)
        batch_size = _WORDS_PER_BATCH // self._length + 1
        for mask in (is_first, ~is_first):
            pending = np.flatnonzero(
                mask
                & (bounds >= self._needed[items])
                & (bounds > matched[0, is_first][groups])
            )
            for pairs in (
                pending[i : i + batch_size] for i in range(0, len(pending), batch_size)
            ):
                matched[:, pairs] = self._matched(
                    spans.chosen(windows[pairs]), self.stretches.chosen(items[pairs])
                )
        best = np.lexsort((-matched[0], groups))[is_first]
        best = best[matched[0, best] >= self._needed[items[best]]]
        return np.vstack(
            [text_indices[windows[best]], self._numbers[items[best]], matched[:, best]]
        )

    def _hopeful(
        self, texts: WeightedWords, hits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each candidate window's start, end and text index, and an upper bound on its matched weight.

        ``hits`` are the positions of shingles that occur in any item of this group. A window whose hits cover less
        than the lowest required weight would fail verification, so pruning it does not change the result.
        """
        text_indices = texts.words.text_of(hits)
        shingle_size = self.size
        text_starts = texts.words.offsets[text_indices]
        text_ends = texts.words.offsets[text_indices + 1]
        cum_weight, base_weight = texts.coverage(hits, shingle_size, text_indices)
        # For windows that begin with a given hit, find the last hit they must include to cover the required weight.
        last_hits = np.searchsorted(
            cum_weight, np.maximum(base_weight + self._needed.min(), cum_weight)
        )
        min_ends = np.append(hits + shingle_size, text_ends[-1] + 1)[last_hits]
        min_starts = np.maximum.reduce(
            [text_starts, np.append(0, hits[:-1] + 1), min_ends - self._length]
        )
        max_starts = np.minimum(hits, np.maximum(text_ends - self._length, text_starts))
        counts = np.maximum(max_starts - min_starts + 1, 0) * (min_ends <= text_ends)
        starts = concat_ranges(min_starts, counts)
        first_hits = np.repeat(np.arange(len(hits)), counts)
        ends = np.minimum(starts + self._length, text_ends[first_hits])
        return (
            starts,
            ends,
            text_indices[first_hits],
            cum_weight[np.searchsorted(hits, ends - shingle_size, "right") - 1]
            - base_weight[first_hits],
        )

    def _matched(self, windows: _WordSpans, items: _WordSpans) -> np.ndarray:
        """Return the smaller matched weight of each (window, item) pair, and the start and end of the window's match."""

        def compute_overlap(
            spans: _WordSpans, other: _WordSpans
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            rows, positions, keys = spans.tagged(self.size)
            is_shared = isin_sorted(keys, np.sort(other.tagged(self.size)[2]))
            rows = rows[is_shared]
            positions = positions[is_shared]
            increments = compute_incremental_weights(
                spans.before, positions, self.size, is_run_start(rows)
            )
            return rows, positions, np.bincount(rows, increments, len(spans.starts))

        (rows, positions, weights), starts, ends = (
            compute_overlap(windows, items),
            windows.ends.copy(),
            windows.starts.copy(),
        )
        np.minimum.at(starts, rows, positions)
        np.maximum.at(ends, rows, positions + self.size)
        return np.stack(
            [
                np.minimum(weights, compute_overlap(items, windows)[2]).astype(
                    np.int64
                ),
                starts,
                ends,
            ]
        )


class ItemIndex:
    """Benchmark items grouped by length, with an inverted index from each shingle to the groups that contain it."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, search: LeakSearchConfig
    ) -> None:
        items = WeightedWords(texts)
        lengths = distinct(items.words.counts[items.words.counts > 0])
        self._ids, self._totals = item_ids, items.totals
        self._by_length = {
            length: _ItemGroup(items, length, search) for length in lengths.tolist()
        }
        self._sizes = distinct(np.minimum(lengths, search.shingle_words)).tolist()
        span_positions = (
            (group.stretches, group.stretches.tagged(group.size)[1])
            for group in self._by_length.values()
        )
        group_shingles = [
            distinct(spans.shingles[positions]) for spans, positions in span_positions
        ]
        all_shingles = np.concatenate([np.empty(0, np.uint64), *group_shingles])
        order = np.argsort(all_shingles)
        self._known = all_shingles[order]
        self._lengths = np.repeat(lengths, list(map(len, group_shingles)) or 0)[order]
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self._known >> (64 - _PREFILTER_BITS)] = True

    def leaks(self, batch: pa.RecordBatch) -> Columns:
        """Return the matched span of the most similar window for each row and each item found in its text."""
        texts = WeightedWords(batch["text"])
        text_indices, item_indices, weights, *span = self._found(texts)
        starts, ends = texts.words.character_spans(*span)
        ids = {
            "doc_id": batch["doc_id"].take(text_indices),
            "item_id": self._ids.take(item_indices),
        }
        return ids | {
            "start": starts,
            "end": ends,
            "similarity": weights / self._totals[item_indices],
        }

    def is_clean(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the texts that contain none of the items."""
        return np.isin(
            np.arange(len(texts)), self._found(WeightedWords(texts))[0], invert=True
        )

    def _found(self, texts: WeightedWords) -> np.ndarray:
        matches = (
            group.found_in(texts, hits)
            for size in self._sizes
            for group, hits in self._hits(texts, size)
        )
        return np.hstack([np.empty((5, 0), np.int64), *matches])

    def _hits(
        self, texts: WeightedWords, shingle_size: int
    ) -> Iterator[tuple[_ItemGroup, np.ndarray]]:
        """Yield each item group with the positions where its shingles of ``shingle_size`` words occur in the texts."""
        words = texts.words
        shingles = texts.shingles(shingle_size)
        positions = np.flatnonzero(
            self._sieve[(shingles >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        positions = positions[
            positions + shingle_size <= words.offsets[words.text_of(positions) + 1]
        ]
        candidates, inverse = np.unique(shingles[positions], return_inverse=True)
        starts = np.searchsorted(self._known, candidates)
        counts = np.searchsorted(self._known, candidates, "right") - starts
        candidate_indices = np.repeat(np.arange(len(candidates)), counts)
        lengths = self._lengths[concat_ranges(starts, counts)]
        for length in distinct(lengths).tolist():
            yield self._by_length[length], positions[
                np.isin(inverse, candidate_indices[lengths == length], kind="table")
            ]


def _build_indexes(
    benchmark: DataFrame, search: LeakSearchConfig
) -> tuple[Iterator[ItemIndex], LeakScreen | None]:
    """Return a lazily built index per item block, plus a prefilter over all items if there are multiple blocks."""
    blocks = iter_item_blocks(
        benchmark.select("item_id", sanitize_utf8_text()), search.pass_bytes
    )
    first_blocks = list(islice(blocks, 2))
    indexes = (
        ItemIndex(item_ids, texts, search)
        for item_ids, texts in chain(first_blocks, blocks)
    )
    if len(first_blocks) < 2:
        return indexes, None
    return indexes, LeakScreen.of(
        benchmark, search.shingle_words, search.similarity, search.screen_bytes
    )


def _search_index(docs: DataFrame, index: ItemIndex) -> DataFrame:
    with lent(docs.sparkSession, index) as index_bc:
        texts = docs.select(F.col("doc_id").cast("long"), sanitize_utf8_text())
        return stage_to_storage(
            map_texts(texts, lambda batch: index_bc.value.leaks(batch), _LEAKS_SCHEMA)
        )


def _search_all_indexes(docs: DataFrame, indexes: Iterable[ItemIndex]) -> DataFrame:
    return union_all(
        [
            create_literal_df(docs.sparkSession, [], _LEAKS_SCHEMA).limit(0),
            *(_search_index(docs, index) for index in indexes),
        ]
    )


def _filter_candidates(docs: DataFrame, prefilter: LeakScreen) -> DataFrame:
    with lent(docs.sparkSession, prefilter) as prefilter_bc:
        return stage_to_storage(
            filter_by_text(docs, lambda texts: prefilter_bc.value.is_suspect(texts))
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``, with ``start``, ``end`` and ``similarity``.

    Span offsets are in code points. Matching ignores case, punctuation and whitespace. Items are processed in blocks
    of ``pass_bytes``. The documents are scanned once and never shuffled: with multiple blocks, only the documents
    that pass a prefilter over all items are searched.

    Null or empty texts and items without words never match. Duplicate items count once, while duplicate documents
    are each reported. If either input is empty, so is the result. Other columns are not read.
    """
    indexes, prefilter = _build_indexes(benchmark, search)
    return _search_all_indexes(
        (
            _filter_candidates(docs.select("doc_id", "text"), prefilter)
            if prefilter
            else docs
        ),
        indexes,
    )


def summarize_contamination(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items``, highest ``similarity`` and ``leaks``.

    Rows with the same id share their leaks, as do rows with a null id.
    """
    leaks = F.sort_array(
        F.collect_set(F.struct("item_id", "start", "end", "similarity"))
    ).alias("leaks")
    leaks_by_doc = find_leaks(docs, benchmark, search).groupBy("doc_id").agg(leaks)
    joined = match(docs.select("doc_id"), leaks_by_doc, ["doc_id"], "left").withColumn(
        "leaks", F.coalesce("leaks", F.array())
    )
    return joined.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        "leaks",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of ``docs``, with all columns unchanged, in whose own text ``find_leaks`` finds no match.

    With a single item block, rows are filtered without a shuffle. With multiple blocks, a prefilter over all items
    runs first. Only its candidates are searched, and the contaminated ones are dropped by an anti join on text hash.
    """
    indexes, prefilter = _build_indexes(benchmark, search)
    broadcast = docs.sparkSession.sparkContext.broadcast
    if prefilter is None:
        if (index := next(indexes, None)) is None:
            return docs
        filter_bc = broadcast(index)
        return filter_by_text(docs, lambda texts: filter_bc.value.is_clean(texts))

    candidates, filter_bc = _filter_candidates(docs, prefilter), broadcast(prefilter)
    leaks = _search_all_indexes(
        candidates.withColumn("doc_id", F.xxhash64("text")), indexes
    )
    leaked_hashes = select_join_keys(leaks, F.col("doc_id").alias("text_hash"))
    false_positives = candidates.join(
        leaked_hashes,
        F.xxhash64(candidates["text"]) == leaked_hashes["text_hash"],
        "anti",
    )
    return filter_by_text(docs, lambda texts: ~filter_bc.value.is_suspect(texts)).union(
        false_positives
    )
