"""Exact search across all documents that share a min-hash, for windows that the earliest of them did not match.

Comparing a window with every such document would be quadratic for a frequent line, so the search uses prefix
filtering. A similar subsequence can miss only a few of a window's tokens, so it must contain one of the rarest,
and only documents with one of those are compared. A frequent line surrounded by unique text yields no
candidates, because its rarest tokens occur nowhere else.

Each window has a ``doc_id``, a ``minhash`` located at ``centre``, and subsequence starts in ``[first, end)``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import (
    find_covered_intervals,
    distinct,
    concat_ranges,
    is_run_start,
)
from wardhouse.llm.jaccard import JaccardThreshold
from wardhouse.llm.tasks import (
    Columns,
    map_partitions,
    map_texts,
    stage_to_storage,
    join_item_lists,
)
from wardhouse.llm.words import TokenizedTexts
from wardhouse.operators.frames import match
from wardhouse.session import temporary_folder
from wardhouse.sources.folder import Folder

# Candidates are checked in rounds that grow by this factor until none remain, so a window with many sources exits early.
_ROUND_GROWTH_FACTOR = 32
_STARTS_PER_BATCH = 2048
_WINDOW_FIELDS = ("minhash", "centre", "first", "end")
# A class groups the documents that contain a token by minimum set size. A probe's size filter passes all of it or none.
_CLASS_KEYS = ["token", "least_size"]


@dataclass(frozen=True)
class DenseWindowSearch:
    """Similarity search over subsequences of ``width`` tokens, where a token is a shingle of ``shingle_words`` words."""

    shingle_words: int
    width: int
    threshold: JaccardThreshold

    def further_spans(
        self,
        texts: DataFrame,
        windows: DataFrame,
        known_spans: DataFrame,
        verify: Callable[[DataFrame], DataFrame],
    ) -> Iterator[DataFrame]:
        """Yield spans beyond ``known_spans`` until each window's centre is covered or no earlier candidate remains.

        ``verify`` takes candidate ranges with a ``source_id`` and a ``shift`` and returns the similar spans as word
        offsets. It must materialize its result before returning, because its input is deleted when the search ends.
        """
        with temporary_folder(texts.sparkSession) as work:
            unmatched = stage_to_storage(self._unexplained(windows, known_spans), work)
            if unmatched.isEmpty():
                return
            source_windows = match(
                windows.drop("first", "end"),
                unmatched.select("minhash").distinct(),
                ["minhash"],
                "semi",
            )
            source_windows = stage_to_storage(source_windows, work)
            with temporary_folder(texts.sparkSession) as scratch:
                tokens = stage_to_storage(
                    _count_repeated_tokens(
                        stage_to_storage(
                            self._tokens_around(texts, source_windows, scratch), scratch
                        )
                    ),
                    scratch,
                )
                probes, postings = _assign_classes(
                    stage_to_storage(self._probes(unmatched, tokens), scratch),
                    tokens,
                    work,
                )
            round_start, round_end = 0, 1
            while not probes.isEmpty():
                round_postings = postings.where(
                    (F.col("turn") >= round_start) & (F.col("turn") < round_end)
                )
                pairs = stage_to_storage(
                    self._pairs(probes, round_postings, source_windows), work
                )
                probes = probes.where(F.col("members") > round_end)
                if not pairs.isEmpty():
                    spans = verify(pairs)
                    probes = stage_to_storage(self._unexplained(probes, spans), work)
                    yield spans
                round_start, round_end = round_end, round_end * _ROUND_GROWTH_FACTOR

    def _unexplained(self, windows: DataFrame, spans: DataFrame) -> DataFrame:
        covered = spans.selectExpr(
            "doc_id AS holder",
            "start AS lowest",
            f"end - {self.shingle_words} AS highest",
        )
        return windows.join(
            covered,
            F.expr("doc_id = holder AND centre BETWEEN lowest AND highest"),
            "anti",
        )

    def _tokens_around(
        self, texts: DataFrame, windows: DataFrame, work: Folder
    ) -> DataFrame:
        """Return each ``token`` near a window centre, with its position and the minimum size of its token sets."""

        def extract_tokens(batch: pa.RecordBatch) -> Columns:
            words = TokenizedTexts.between_spaces(batch["text"])
            rows = batch["centre"].value_parent_indices().to_numpy()
            text_starts = words.offsets[rows]
            text_ends = words.offsets[rows + 1] - self.shingle_words + 1
            centres = text_starts + batch["centre"].flatten().to_numpy()
            starts = np.maximum(centres - self.width + 1, text_starts)
            ends = np.minimum(centres + self.width, text_ends)
            starts, ends = find_covered_intervals(
                starts[starts < ends], ends[starts < ends]
            )
            positions = concat_ranges(starts, ends - starts)
            tokens = words.shingles(self.shingle_words)[positions].view(np.int64)
            rows = words.text_of(positions)
            return {
                "doc_id": batch["doc_id"].take(rows),
                "place": positions - words.offsets[rows],
                "token": tokens,
                "least_size": _min_set_sizes(
                    tokens, positions + rows * self.width, self.width
                ),
            }

        texts_with_centres = join_item_lists(
            texts, windows.select("doc_id", "centre"), work
        )
        return map_texts(
            texts_with_centres,
            extract_tokens,
            "doc_id long, place int, token long, least_size int",
        )

    def _probes(self, unmatched: DataFrame, tokens: DataFrame) -> DataFrame:
        """Pair each window with each ``token`` that may be the rarest it shares with a similar set of up to ``size``."""

        def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield from self._rarest(batch)

        sorted_tokens = F.sort_array(
            F.collect_list(F.struct("place", "token", "count"))
        ).alias("tokens")
        windows = unmatched.groupBy("doc_id").agg(
            F.collect_list(F.struct(*_WINDOW_FIELDS)).alias("windows")
        )
        query_tokens = tokens.join(
            unmatched.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "semi"
        )
        documents = windows.join(
            query_tokens.groupBy("doc_id").agg(sorted_tokens), "doc_id"
        )
        schema = "doc_id long, minhash long, centre int, first long, end long, token long, size int"
        return map_partitions(documents, generate_probes, schema)

    def _rarest(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield each window's probes, ranking tokens rarest first. Unlisted tokens are unique and get negative ranks."""
        (token_rows, positions, tokens, counts), (window_rows, *window_columns) = (
            _flatten_struct_lists(batch["tokens"]),
            _flatten_struct_lists(batch["windows"]),
        )
        _, centres, window_starts, window_ends = window_columns
        keys = token_rows << 32 | positions
        width = self.width
        (counts, tokens), ranks = np.unique(
            np.stack([counts, tokens]), axis=1, return_inverse=True
        )

        def lookup_ranks(query_keys: np.ndarray) -> np.ndarray:
            indices = np.searchsorted(keys, query_keys)
            return np.where(
                keys.take(indices, mode="clip") == query_keys,
                ranks.take(indices, mode="clip"),
                -1 - query_keys,
            )

        window_ids = np.repeat(np.arange(len(window_rows)), window_ends - window_starts)
        starts = concat_ranges(
            window_rows << 32 | window_starts, window_ends - window_starts
        )
        n_repeated = np.searchsorted(keys, starts + width) - np.searchsorted(
            keys, starts
        )
        candidates = np.flatnonzero(
            self.threshold.is_reached(n_repeated, width, n_repeated)
        )
        # Every source window contains the centre token, so a more frequent token cannot be the rarest shared one.
        min_rank = np.count_nonzero(counts == 0)
        max_ranks = lookup_ranks(window_rows << 32 | centres)
        for chunk in (
            candidates[i : i + _STARTS_PER_BATCH]
            for i in range(0, len(candidates), _STARTS_PER_BATCH)
        ):
            sorted_ranks = np.sort(lookup_ranks(starts[chunk, None] + np.arange(width)))
            is_first = np.diff(sorted_ranks, prepend=sorted_ranks[:, :1] - 1) > 0
            suffix_sizes = np.cumsum(is_first[:, ::-1], axis=1)[:, ::-1]
            max_sizes = np.minimum(
                self.threshold.largest_other(suffix_sizes, suffix_sizes[:, :1]), width
            )
            is_probe = (
                is_first
                & (max_sizes >= suffix_sizes)
                & (sorted_ranks >= min_rank)
                & (sorted_ranks <= max_ranks[window_ids[chunk], None])
            )
            chunk_windows, local_ids = np.unique(window_ids[chunk], return_inverse=True)
            # Sort descending so that deduplicating by (window, rank) keeps the largest size.
            probes = distinct(
                (local_ids[:, None] << 44 | sorted_ranks << 12 | max_sizes)[is_probe]
            )[::-1]
            probes = probes[is_run_start(probes >> 12)]
            probe_windows, probe_ranks = (
                chunk_windows[probes >> 44],
                probes >> 12 & 0xFFFFFFFF,
            )
            yield {
                "doc_id": batch["doc_id"].take(window_rows[probe_windows]),
                **{
                    name: values[probe_windows]
                    for name, values in zip(_WINDOW_FIELDS, window_columns, strict=True)
                },
                "token": tokens[probe_ranks],
                "size": probes & 0xFFF,
            }

    def _pairs(
        self, probes: DataFrame, postings: DataFrame, source_windows: DataFrame
    ) -> DataFrame:
        """Return candidate pairs: each window with the earlier documents matching its probes, aligned at the centre."""
        # Adjacent windows overlap and usually share probes and shifts, so group them for both lookup and comparison.
        probes = probes.withColumn("area", F.expr(f"centre div {self.width}"))
        candidates = (
            probes.select("doc_id", "area", *_CLASS_KEYS)
            .distinct()
            .join(postings, _CLASS_KEYS)
        )
        candidates = (
            candidates.where("source_id < doc_id")
            .select("doc_id", "area", "source_id")
            .distinct()
        )
        windows = candidates.join(
            probes.select("doc_id", "area", *_WINDOW_FIELDS).distinct(),
            ["doc_id", "area"],
        )
        sources = source_windows.selectExpr(
            "minhash", "doc_id AS source_id", "centre AS source_centre"
        )
        aligned = windows.join(sources, ["minhash", "source_id"]).withColumn(
            "shift", F.expr("source_centre - centre")
        )
        bounds = F.min("first").alias("first"), F.max("end").alias("end")
        return (
            aligned.groupBy("doc_id", "area", "source_id", "shift")
            .agg(*bounds)
            .drop("area")
        )


def _count_repeated_tokens(tokens: DataFrame) -> DataFrame:
    """Return the tokens that occur at least twice, with their ``count``.

    The count is set to 0 in the first document that contains the token, since it has no earlier document to match.
    """
    counts = tokens.groupBy("token").agg(
        F.count("*").alias("count"), F.min("doc_id").alias("earliest")
    )
    count = F.when(F.col("earliest") < F.col("doc_id"), F.col("count")).otherwise(0)
    repeated = match(tokens, counts.where("count > 1").hint("shuffle_hash"), ["token"])
    return repeated.select(*tokens.columns, count.alias("count"))


def _assign_classes(
    probes: DataFrame, tokens: DataFrame, work: Folder
) -> tuple[DataFrame, DataFrame]:
    """Return the probes joined to their eligible classes and ``members`` counts, and the postings with their ``turn``.

    Postings are deduplicated by token and document, and ``turn`` is the order in which they are checked. The earliest
    document in a class gets turn 0, since it precedes every probing document and matches most of them. The others
    get pseudorandom turns below the member count.
    """
    probe_tokens = probes.select("token").distinct().hint("shuffle_hash")
    postings = match(tokens, probe_tokens, ["token"], "semi").groupBy(
        "token", F.col("doc_id").alias("source_id")
    )
    postings = stage_to_storage(
        postings.agg(F.min("least_size").alias("least_size")), work
    )
    classes = postings.groupBy(*_CLASS_KEYS).agg(
        F.count("*").alias("members"), F.min("source_id").alias("earliest")
    )
    eligible = match(probes, classes, ["token"]).where(
        "least_size <= size AND earliest < doc_id"
    )
    random_turn = 1 + F.floor(
        F.shiftrightunsigned(F.xxhash64("source_id"), 32)
        / 2**32
        * (F.col("members") - 1)
    )
    turn = (
        F.when(F.col("source_id") == F.col("earliest"), 0)
        .otherwise(random_turn)
        .alias("turn")
    )
    return (
        stage_to_storage(
            eligible.select("doc_id", *_WINDOW_FIELDS, *_CLASS_KEYS, "members"), work
        ),
        stage_to_storage(
            match(postings, classes, _CLASS_KEYS).select(
                *_CLASS_KEYS, "source_id", turn
            ),
            work,
        ),
    )


def _min_set_sizes(tokens: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    """For each token, return a lower bound on the distinct token count of any subsequence that contains it."""
    order = np.argsort(tokens, kind="stable")
    is_repeat = ~is_run_start(tokens[order]) & (
        np.diff(positions[order], prepend=0) < width
    )
    repeats = np.sort(positions[order[is_repeat]])
    n_nearby_repeats = np.searchsorted(repeats, positions + width) - np.searchsorted(
        repeats, positions - width, "right"
    )
    return np.maximum(width - n_nearby_repeats, 1)


def _flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten a list-of-struct column into an array of parent row indices, followed by one array per field."""
    columns = [lists.value_parent_indices(), *lists.flatten().flatten()]
    return [column.to_numpy().astype(np.int64) for column in columns]
