"""Find and remove exact and near-duplicate passages across documents.

Tokens are word shingles. A subsequence is a run of tokens as long as the minimum passage length.

1. Compute the compact windows of each text under several hash functions.
2. Sort all windows by min-hash and drop those that no other document shares.
3. Use an interval join to find subsequences where enough hashes match the same earlier document.
4. Verify each candidate against its source using the exact Jaccard similarity of their tokens.
5. Where verification fails, group all documents with that min-hash by exact content, so that
   a frequent min-hash cannot mask an exact duplicate.
6. Run an edit-tolerant search for still unmatched windows in the remaining documents with that min-hash.

Identical texts are deduplicated first. The remaining texts are shuffled once into buckets by id, which all later
steps reuse. A stretch is a half-open interval ``[first, end)`` of subsequence start positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.alignments import find_similar_spans
from wardhouse.llm.arrays import (
    isin_sorted,
    mix64,
    odd_multipliers,
    counts_to_offsets,
    to_binary_array,
    concat_ranges,
    is_run_start,
    unpack_binary,
)
from wardhouse.llm.compact_windows import agreeing, compact_windows, merge_intervals
from wardhouse.llm.crowded_windows import DenseWindowSearch
from wardhouse.llm.jaccard import JaccardThreshold
from wardhouse.llm.tasks import (
    Columns,
    map_batches,
    map_partitions,
    map_texts,
    stage_to_storage,
    stage_bucketed,
    estimate_num_tasks,
    rebatch_by_key,
    join_item_lists,
)
from wardhouse.llm.words import TokenizedTexts
from wardhouse.operators.frames import match, union_all
from wardhouse.session import overridden, temporary_folder
from wardhouse.sources.folder import Folder

# Tokens are shuffled in tiles of this many start positions, so a comparison never needs a whole document.
_TILE_SIZE = 128
# Tokens are only compared within an interval of one tile, where 32 bits of the hash are enough to distinguish them.
_TOKEN_DTYPE = np.dtype(np.uint32)
_SAMPLES_PER_PARTITION = 10
_PASSAGES_SCHEMA = "array<struct<start long, end long, source_id long>>"
# Disable broadcast joins: every table here grows with the corpus and takes many times its on-disk size as a hash table.
_NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for duplicate passages and recall settings for the near-duplicate search.

    Exact duplicates of ``min_words`` are always found. A near duplicate is found if ``agreeing`` of the
    ``hashes`` match; with the defaults, recall is 99.8% for a subsequence right at the ``similarity`` threshold.
    The first ``sources`` documents with a hash are compared directly, and the rest by an exact search. The two
    paths count matches separately, so a source whose hashes are split between them may need 3 (98.3% recall).
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    agreeing: int = 2
    sources: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.width < 4096 and 0 < self.agreeing <= self.hashes <= 256):
            raise ValueError(
                "a passage needs 1 to 4,095 shingles, and agreement of some of at most 256 hashes"
            )

    @property
    def width(self) -> int:
        return self.min_words - self.shingle_words + 1


def find_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end`` and ``source_id`` for passages that also occur in a document with a lower id.

    Spans are zero-based word offsets; text is split on ASCII whitespace and A-Z is lowercased. A passage is a
    union of overlapping matches, trimmed to words present in the source, and ``source_id`` is their lowest
    source id. The first occurrence of a passage is not reported, nor are repeats within a single document.
    Null or short texts and null ids yield no passages, and duplicate rows count as one document. An id with
    conflicting texts is ambiguous, so it yields no passages and is never a source. Empty input returns an
    empty result, and other columns are not read.
    """
    with temporary_folder(docs.sparkSession) as work, overridden(
        docs.sparkSession, _NO_BROADCAST_CONF
    ):
        texts, duplicate_spans = _deduplicate_texts(docs, work)
        with temporary_folder(docs.sparkSession) as temp_dir:
            stretches = stage_to_storage(
                _candidate_spans(
                    stage_to_storage(
                        _shared_windows(texts, matching, temp_dir), temp_dir
                    ),
                    matching,
                    temp_dir,
                ),
                work,
            )
        dense_windows = stretches.where("centre IS NOT NULL").select(
            "doc_id", "minhash", "centre", "first", "end"
        )
        shared_regions = _split_by_tile(
            stretches.where("is_late IS NOT NULL"), "tile", F.lit(0)
        )
        verify = partial(_compare_candidates, texts=texts, matching=matching, work=work)

        spans = verify(stretches.where("source_id IS NOT NULL"))
        spans = stage_to_storage(
            _merge_spans(
                union_all(
                    [
                        spans,
                        _find_missed_repeats(
                            shared_regions, spans, texts, matching, work
                        ),
                    ]
                )
            ),
            work,
        )
        search = DenseWindowSearch(
            matching.shingle_words,
            matching.width,
            JaccardThreshold.of(matching.similarity),
        )
        all_spans = union_all(
            [
                _merge_spans(
                    union_all(
                        [
                            spans,
                            *search.further_spans(texts, dense_windows, spans, verify),
                        ]
                    )
                ),
                duplicate_spans,
            ]
        )
        return stage_to_storage(
            all_spans.where(F.col("end") - F.col("start") >= matching.min_words)
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` with ``passages`` removed, their code point spans and ``removed_words``.

    Texts without passages, including nulls, are unchanged. ``is_source`` flags documents that are the source of a passage.
    """
    doc_spans = passages.select(
        "doc_id", F.struct("start", "end", "source_id").alias("span")
    )
    grouped = union_all(
        [doc_spans, passages.select(F.col("source_id").alias("doc_id")).distinct()]
    ).groupBy("doc_id")
    spans_by_doc = grouped.agg(
        F.sort_array(F.collect_list("span")).alias("passages"),
        F.expr("any(span IS NULL) AS is_source"),
    )
    joined = docs.select(F.col("doc_id").cast("long"), "text").join(
        spans_by_doc.hint("shuffle_hash"), "doc_id", "left"
    )
    text = F.when(F.array_size("passages") > 0, F.make_valid_utf8("text")).otherwise(
        F.col("text")
    )
    schema = f"doc_id long, text string, passages {_PASSAGES_SCHEMA}, removed_words long, is_source boolean"
    return map_texts(joined.withColumn("text", text), _remove_spans, schema)


def _deduplicate_texts(docs: DataFrame, work: Folder) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document for each text, bucketed by id, and a whole-document span for each duplicate."""
    valid_docs = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    fingerprint = F.struct(
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("size"),
    )
    fingerprints = (
        valid_docs.select("doc_id", fingerprint.alias("content"))
        .select("doc_id", "content.*")
        .distinct()
    )
    version_count = F.count("*").over(Window.partitionBy("doc_id"))
    unambiguous = stage_to_storage(
        fingerprints.withColumn("versions", version_count).where("versions = 1"), work
    )
    canonical = stage_to_storage(
        unambiguous.groupBy("digest", "size").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
        ),
        work,
    )

    num_buckets = estimate_num_tasks(
        docs.sparkSession, canonical.agg(F.sum("size")).first()[0] or 0
    )
    canonical_ids = (
        canonical.select("doc_id")
        .repartition(num_buckets, "doc_id")
        .hint("shuffle_hash")
    )
    texts = stage_bucketed(
        valid_docs.repartition(num_buckets, "doc_id").join(
            canonical_ids, "doc_id", "semi"
        ),
        work,
        num_buckets,
        "doc_id",
    )

    n_words = (
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("end")
    )
    duplicated_texts = texts.join(
        canonical.where("n > 1").hint("shuffle_hash"), "doc_id"
    )
    sources = stage_to_storage(
        duplicated_texts.select(
            "digest", F.col("doc_id").alias("source_id"), n_words
        ).distinct(),
        work,
    )
    duplicates = match(unambiguous, sources, ["digest"]).where("source_id < doc_id")
    return texts, duplicates.select(
        "doc_id", F.lit(0).cast("long").alias("start"), "end", "source_id"
    )


def _compute_windows(
    texts: DataFrame, matching: MatchConfig, hot_hashes: np.ndarray
) -> DataFrame:
    """Compute each text's compact windows. The low bit of ``minhash`` flags those in the sorted ``hot_hashes``."""

    def compute_batch_windows(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.between_spaces(batch["text"])
        results = []
        tokens = words.shingles(matching.shingle_words)
        starts = words.offsets[:-1]
        positions = concat_ranges(np.zeros_like(starts), words.counts)
        ends = words.offsets[1:] - matching.shingle_words + 1
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), words.counts)
        for hash_index, multiplier in enumerate(odd_multipliers(matching.hashes)):
            hashes = tokens * multiplier
            centres, firsts, stops = compact_windows(
                hashes, positions, starts, ends, matching.width
            )
            minhashes = mix64(hashes[centres]).view(np.int64) & ~1
            # Bit-packing the window into a single long halves the size of the largest shuffle.
            packed = (
                positions[centres] << 32
                | hash_index << 24
                | (centres - firsts) << 12
                | stops - firsts
            )
            results.append(
                [
                    minhashes | isin_sorted(minhashes, hot_hashes),
                    doc_ids[centres],
                    packed,
                ]
            )
        return dict(
            zip(("minhash", "doc_id", "window"), np.hstack(results), strict=True)
        )

    return map_texts(
        texts, compute_batch_windows, "minhash long, doc_id long, window long"
    )


def _estimate_hot_hashes(
    texts: DataFrame, matching: MatchConfig, work: Folder
) -> np.ndarray:
    """Return the skewed min-hashes that would fill over a quarter of a partition (fewer than four per partition).

    They are estimated from a sample and only affect partitioning, never the results.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    no_hot_hashes = np.empty(0, np.int64)
    fraction = min(1.0, _SAMPLES_PER_PARTITION * num_partitions / max(texts.count(), 1))
    sampled = stage_to_storage(
        _compute_windows(
            texts.sample(fraction, seed=0), matching, no_hot_hashes
        ).select("minhash"),
        work,
    )
    hot_hashes = (
        sampled.groupBy("minhash")
        .count()
        .where(F.col("count") * 4 * num_partitions > sampled.count())
    )
    return np.sort(np.array([row.minhash for row in hot_hashes.collect()], np.int64))


def _shared_windows(texts: DataFrame, matching: MatchConfig, work: Folder) -> DataFrame:
    """Return the windows whose ``minhash`` may occur in another document. ``leads`` flags candidate source windows.

    Hot hashes are salted with the document id to spread their windows across all partitions.
    """

    def keep_shared(batch: pa.RecordBatch) -> Columns:
        minhashes, doc_ids, packed = (column.to_numpy() for column in batch.columns)
        is_new_hash = is_run_start(minhashes)
        is_new_doc = is_run_start(minhashes, doc_ids)
        group_ids = np.cumsum(is_new_hash) - 1
        doc_ranks = np.cumsum(is_new_doc)
        is_candidate_source = is_new_doc & (
            doc_ranks - doc_ranks[is_new_hash][group_ids] < matching.sources
        )
        keep_mask = (
            (np.bincount(group_ids, is_new_doc)[group_ids] > 1)
            | (group_ids == 0)
            | (group_ids == group_ids[-1])
        )
        keep_mask |= minhashes & 1 == 1
        packed = packed[keep_mask]
        centre = packed >> 32
        first = centre - (packed >> 12 & 0xFFF)
        unpacked = {
            "function": packed >> 24 & 0xFF,
            "centre": centre,
            "first": first,
            "end": first + (packed & 0xFFF),
        }
        return {
            "minhash": minhashes[keep_mask],
            "doc_id": doc_ids[keep_mask],
            **unpacked,
            "leads": is_candidate_source[keep_mask],
        }

    windows = _compute_windows(
        texts, matching, _estimate_hot_hashes(texts, matching, work)
    )
    sorted_windows = windows.repartition(
        "minhash", F.expr("(minhash & 1) * doc_id")
    ).sortWithinPartitions(*windows.columns)
    schema = "minhash long, doc_id long, function int, centre int, first int, end int, leads boolean"
    return map_batches(sorted_windows, keep_shared, schema)


def _candidate_spans(
    shared_windows: DataFrame, matching: MatchConfig, work: Folder
) -> DataFrame:
    """Interval-join each document's windows and return three kinds of candidate intervals.

    Rows with a ``source_id`` are to be compared with that document at an offset of ``shift`` tokens. Rows with
    a ``centre`` are dense windows, where enough hashes already have their maximum number of earlier sources. The
    rest are regions where every hash is shared, keyed by ``minhash``; ``is_late`` if always with earlier documents.
    """
    rank_window = Window.partitionBy("minhash").orderBy("doc_id")
    ranked = shared_windows.where("leads").withColumn(
        "turn", F.dense_rank().over(rank_window)
    )
    sources = ranked.where(F.col("turn") <= matching.sources).selectExpr(
        "minhash AS source_hash",
        "doc_id AS source_id",
        "centre AS source_centre",
        "turn",
    )
    is_earlier = (F.col("minhash") == F.col("source_hash")) & (
        F.col("source_id") < F.col("doc_id")
    )
    joined = shared_windows.join(
        stage_to_storage(sources, work), is_earlier, "left"
    ).selectExpr(
        "doc_id",
        "function",
        "first",
        "end",
        "source_id",
        "source_centre - centre AS shift",
        "turn",
        f"if(function = 0 AND coalesce(turn, 1) = 1 OR turn = {matching.sources}, minhash, 0) AS minhash",
        f"if(turn = {matching.sources}, centre, 0) AS centre",
    )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "doc_id"):
            yield from _interval_joins(batch, matching)

    sorted_windows = (
        joined.fillna(0)
        .repartition("doc_id")
        .sortWithinPartitions("doc_id", "source_id", "shift")
    )
    schema = "doc_id long, first long, end long, source_id long, shift int, minhash long, is_late boolean, centre int"
    return map_partitions(sorted_windows, join_partition, schema)


def _interval_joins(batch: pa.RecordBatch, matching: MatchConfig) -> Iterator[Columns]:
    """Yield candidate intervals. Each window has one input row per earlier source (``turn`` from 1), or one with turn 0."""
    (
        doc_ids,
        hash_indices,
        firsts,
        ends,
        source_ids,
        shifts,
        source_ranks,
        minhashes,
        centres,
    ) = map(np.asarray, batch.columns)

    def build_columns(
        rows: np.ndarray, first: np.ndarray, end: np.ndarray, **overrides: np.ndarray
    ) -> Columns:
        null_columns = dict.fromkeys(
            ("source_id", "shift", "minhash", "is_late", "centre"), pa.nulls(len(rows))
        )
        return (
            {"doc_id": doc_ids[rows], "first": first, "end": end}
            | null_columns
            | overrides
        )

    def find_overlaps(
        rows: np.ndarray, min_count: int, *keys: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        group_ids = np.cumsum(is_run_start(*(key[rows] for key in keys)))
        matched, *bounds = agreeing(group_ids, firsts[rows], ends[rows], min_count)
        return rows[matched], *bounds

    rows, first, end = find_overlaps(
        np.flatnonzero(source_ranks), matching.agreeing, doc_ids, source_ids
    )
    is_new_alignment = is_run_start(doc_ids[rows], source_ids[rows], shifts[rows])
    alignments, first, end = merge_intervals(
        np.cumsum(is_new_alignment) - 1, first, end
    )
    rows = rows[is_new_alignment][alignments]
    yield build_columns(
        rows, first, end, source_id=source_ids[rows], shift=shifts[rows]
    )

    rows, first, end = find_overlaps(
        np.flatnonzero(source_ranks == matching.sources), matching.agreeing, doc_ids
    )
    yield build_columns(rows, first, end, minhash=minhashes[rows], centre=centres[rows])

    for is_late, window_mask in ((False, source_ranks <= 1), (True, source_ranks == 1)):
        overlaps = np.stack(
            find_overlaps(np.flatnonzero(window_mask), matching.hashes, doc_ids)
        )
        rows, first, end = overlaps[:, hash_indices[overlaps[0]] == 0]
        yield build_columns(
            rows,
            first,
            end,
            minhash=minhashes[rows],
            is_late=np.full(len(rows), is_late),
        )


def _split_by_tile(stretches: DataFrame, tile_col: str, shift: Column) -> DataFrame:
    """Split intervals at tile boundaries after applying ``shift``, dropping any part before the start of the text."""
    first = F.greatest(F.col("first") + shift, F.lit(0))
    last = F.col("end") + shift - 1
    tiles = F.sequence(F.floor(first / _TILE_SIZE), F.floor(last / _TILE_SIZE))
    tiled = stretches.where(first <= last).withColumn(tile_col, F.explode(tiles))
    tile_start = F.col(tile_col) * _TILE_SIZE - shift
    return tiled.withColumns(
        {
            "first": F.greatest("first", tile_start),
            "end": F.least("end", tile_start + _TILE_SIZE),
        }
    )


def _split_by_both_tiles(pairs: DataFrame) -> DataFrame:
    return _split_by_tile(
        _split_by_tile(pairs, "tile", F.lit(0)), "source_tile", F.col("shift")
    )


def _build_tiles(
    texts: DataFrame, tile_keys: DataFrame, matching: MatchConfig, work: Folder
) -> DataFrame:
    """Build the ``content`` of each requested ``doc_id`` and ``tile``: the tokens of all subsequences starting in it."""

    def extract_tiles(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.between_spaces(batch["text"])
        row_indices = batch["tiles"].value_parent_indices().to_numpy()
        tiles = batch["tiles"].flatten().to_numpy()
        starts = words.offsets[row_indices] + tiles * _TILE_SIZE
        sizes = np.clip(
            words.offsets[row_indices + 1] - matching.shingle_words + 1 - starts,
            0,
            _TILE_SIZE + matching.width - 1,
        )
        tokens = words.shingles(matching.shingle_words)[
            concat_ranges(starts, sizes)
        ].astype(_TOKEN_DTYPE)
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "tile": tiles,
            "content": to_binary_array(tokens, counts_to_offsets(sizes)),
        }

    texts_with_tiles = join_item_lists(texts, tile_keys.toDF("doc_id", "tiles"), work)
    return stage_to_storage(
        map_texts(
            texts_with_tiles, extract_tiles, "doc_id long, tile long, content binary"
        ),
        work,
    )


def _slice_tokens(tokens_col: str, first: Column, count: Column) -> Column:
    return F.substring(
        tokens_col,
        (_TOKEN_DTYPE.itemsize * first + 1).cast("int"),
        (_TOKEN_DTYPE.itemsize * count).cast("int"),
    )


def _with_tokens(
    stretches: DataFrame,
    tiles: DataFrame,
    join_keys: list[str],
    first: Column,
    matching: MatchConfig,
    output_col: str,
) -> DataFrame:
    size = F.col("end") - F.col("first") + matching.width - 1
    tokens = _slice_tokens("content", first % _TILE_SIZE, size)
    return (
        stretches.join(tiles.toDF(*join_keys, "content"), join_keys)
        .withColumn(output_col, tokens)
        .drop("content")
    )


def _compare_candidates(
    stretches: DataFrame, texts: DataFrame, matching: MatchConfig, work: Folder
) -> DataFrame:
    """Return the merged spans where candidates are similar to their sources, building only the tiles they need."""
    pairs = _split_by_both_tiles(stretches)
    with temporary_folder(texts.sparkSession) as temp_dir:
        tile_keys = pairs.selectExpr("stack(2, doc_id, tile, source_id, source_tile)")
        tiles = _build_tiles(texts, tile_keys, matching, temp_dir)
        source_first = F.col("first") + F.col("shift")
        pairs = _with_tokens(
            pairs, tiles, ["doc_id", "tile"], F.col("first"), matching, "tokens"
        )
        pairs = _with_tokens(
            pairs,
            tiles,
            ["source_id", "source_tile"],
            source_first,
            matching,
            "source_tokens",
        )
        token_pairs = pairs.select(
            "doc_id", "first", "source_id", "tokens", "source_tokens"
        )
        schema = "doc_id long, start long, end long, source_id long"
        return stage_to_storage(
            _merge_spans(
                map_texts(
                    token_pairs,
                    partial(_verify_batch, matching=matching),
                    schema,
                    "tokens",
                )
            ),
            work,
        )


def _verify_batch(batch: pa.RecordBatch, matching: MatchConfig) -> Columns:
    """Return the word spans where subsequences of ``tokens`` are similar to the aligned ``source_tokens``."""
    (tokens, offsets), (source_tokens, source_offsets) = (
        unpack_binary(batch[name], _TOKEN_DTYPE) for name in ("tokens", "source_tokens")
    )
    sizes = np.minimum(np.diff(offsets), np.diff(source_offsets))
    aligned = (
        tokens[concat_ranges(offsets[:-1], sizes)],
        source_tokens[concat_ranges(source_offsets[:-1], sizes)],
    )
    rows, first, end = find_similar_spans(
        *aligned, sizes, matching.width, JaccardThreshold.of(matching.similarity)
    )
    base_offsets = batch["first"].to_numpy()[rows]
    return {
        "doc_id": batch["doc_id"].take(rows),
        "start": base_offsets + first,
        "end": base_offsets + end + matching.shingle_words - 1,
        "source_id": batch["source_id"].take(rows),
    }


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.when(F.col("start") <= prev_max_end, 0).otherwise(1)
        )
        .withColumn("passage", F.sum("opens").over(doc_window))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("source_id").alias("source_id"),
        )
        .drop("passage")
    )


def _find_missed_repeats(
    shared_regions: DataFrame,
    passages: DataFrame,
    texts: DataFrame,
    matching: MatchConfig,
    work: Folder,
) -> DataFrame:
    """Find exact duplicates for each min-hash that has an ``is_late`` region not covered by any passage."""
    covered_ranges = passages.selectExpr(
        "doc_id AS holder",
        "start AS lowest",
        f"end - {matching.min_words - 1} AS highest",
    )
    is_covered = F.expr("doc_id = holder AND first >= lowest AND end <= highest")
    unresolved_hashes = (
        shared_regions.where("is_late")
        .join(covered_ranges, is_covered, "anti")
        .select("minhash")
        .distinct()
    )
    candidates = stage_to_storage(
        match(
            shared_regions.where("NOT is_late"), unresolved_hashes, ["minhash"], "semi"
        ),
        work,
    )
    tiles = _build_tiles(texts, candidates.select("doc_id", "tile"), matching, work)
    candidates = _with_tokens(
        candidates, tiles, ["doc_id", "tile"], F.col("first"), matching, "tokens"
    )
    offsets = F.explode(
        F.sequence(F.lit(0), (F.col("end") - F.col("first") - 1).cast("int"))
    )
    content_hash = F.xxhash64(
        _slice_tokens("tokens", F.col("step"), F.lit(matching.width))
    ).alias("content")
    subsequences = candidates.withColumn("step", offsets).select(
        "doc_id", "minhash", "first", "step", content_hash
    )
    earliest = subsequences.groupBy("minhash", "content").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")
    )
    repeats = match(
        subsequences, earliest.where("source_id < last"), ["minhash", "content"]
    ).where("source_id < doc_id")
    start = F.col("first") + F.col("step")
    return repeats.select(
        "doc_id",
        start.alias("start"),
        (start + matching.min_words).alias("end"),
        "source_id",
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    counts = batch["passages"].value_lengths().fill_null(0).to_numpy()
    # Move rows with passages to the front so that only their texts need tokenizing.
    order = np.argsort(counts == 0, kind="stable")
    n_changed = np.count_nonzero(counts)
    batch, offsets = batch.take(order), counts_to_offsets(counts[order])
    words = TokenizedTexts.between_spaces(batch["text"][:n_changed])
    row_indices = np.repeat(np.arange(len(order)), counts[order])
    first, end, source_ids = (
        column.to_numpy() for column in batch["passages"].flatten().flatten()
    )
    starts, ends = words.character_spans(
        words.offsets[row_indices] + first, words.offsets[row_indices] + end
    )
    texts = []
    for text, lo, hi in zip(
        batch["text"][:n_changed].to_pylist(), offsets, offsets[1:], strict=False
    ):
        retained_ranges = zip([0, *ends[lo:hi]], [*starts[lo:hi], None], strict=True)
        texts.append("".join(text[start:stop] for start, stop in retained_ranges))
    spans = pa.StructArray.from_arrays(
        [starts, ends, source_ids], ["start", "end", "source_id"]
    )
    return {
        "doc_id": batch["doc_id"],
        "text": pa.concat_arrays(
            [pa.array(texts, batch["text"].type), batch["text"][n_changed:]]
        ),
        "passages": pa.ListArray.from_arrays(offsets.astype(np.int32), spans),
        "removed_words": np.bincount(row_indices, end - first, batch.num_rows).astype(
            np.int64
        ),
        "is_source": batch["is_source"].fill_null(False),
    }
