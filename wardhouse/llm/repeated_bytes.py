"""Exact substring deduplication: remove byte strings found in an earlier document, using per-shard suffix arrays.

1. Texts are packed into shards in id order. They are shuffled once and are not moved again.
2. Each shard builds a suffix array. Adjacent suffixes with a long enough common prefix are duplicates in the shard.
3. Shards are merged by binary search: a substring is looked up in the suffix array of the previous shard containing
   its anchor. Only fragments with a shared anchor are shuffled, so the cost does not grow with the shard pair count.
4. A substring missing from that shard may still occur in an earlier shard with the same anchor. These few substrings
   are reprocessed with those of each anchor's first shard, each now its own anchor, until all are resolved.

Hashes only determine where to search. Every duplicate is verified by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.anchors import LINK_DTYPE, SHARD_KEYS, compute_anchors, links
from wardhouse.llm.arrays import (
    counts_to_offsets,
    to_binary_array,
    concat_ranges,
    is_run_start,
    unpack_binary,
)
from wardhouse.llm.compact_windows import merge_intervals
from wardhouse.llm.suffix_array import (
    build_lcp_array,
    contains_substrings,
    build_suffix_array,
)
from wardhouse.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    map_texts,
    stage_to_storage,
    stage_bucketed,
    estimate_num_tasks,
)
from wardhouse.operators.frames import union_all
from wardhouse.session import temporary_folder
from wardhouse.sources.folder import Folder

_TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]
# A fragment is a slice of a text: its ``content`` begins at byte offset ``start``.
_FRAGMENT_SCHEMA = "doc_id long, text_hash long, start long, content binary"
_ANCHORS_PER_BUCKET = 1 << 20


@dataclass(frozen=True)
class RepeatConfig:
    """Minimum duplicate length, plus two tuning sizes that affect performance but never the result.

    Longer anchors match by chance less often, but there are more of them. Sorting a shard takes about 50
    bytes of memory per input byte. Larger shards produce fewer files but cause more CPU cache misses.
    """

    min_bytes: int = 50
    anchor_bytes: int = 32
    shard_bytes: int = 2_000_000

    def __post_init__(self) -> None:
        if not 1 < self.anchor_bytes <= self.min_bytes <= self.shard_bytes <= 1 << 30:
            raise ValueError(
                "an anchor of 2 bytes or more must fit a repeat, and that a shard of at most 1 GiB"
            )


def find_repeated_spans(
    docs: DataFrame, config: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return byte spans ``[start, end)`` covering every ``min_bytes`` substring that also occurs under a lower id.

    Texts are keyed by ``doc_id`` and ``text_hash``, and a text's spans may overlap. Substrings never cross text
    boundaries. Rows with the same id are not deduplicated against each other, even if their texts differ. Null or
    short texts have no spans, and rows with a null id are ignored entirely. Other columns are not read.
    """
    full_texts = _select_content_bytes(docs).withColumn("start", F.lit(0).cast("long"))
    fragments = full_texts.where(
        F.col("doc_id").isNotNull() & (F.length("content") >= config.min_bytes)
    )
    span_dfs = []
    with temporary_folder(docs.sparkSession) as results_dir:
        for seed in count():
            search = _RepeatSearch(
                config.min_bytes,
                config.min_bytes if seed else config.anchor_bytes,
                seed,
            )
            spans, unresolved, first_occurrences = search.run(
                fragments, config.shard_bytes, results_dir
            )
            span_dfs.append(spans)
            if unresolved.isEmpty():
                return stage_to_storage(union_all(span_dfs))
            fragments = union_all([unresolved, first_occurrences])


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans from each row, returning ``doc_id``, ``n_bytes``, ``n_removed``, merged ``spans`` and ``kept`` bytes.

    A span may split a multi-byte character; ``text`` is ``kept`` with the resulting invalid UTF-8 replaced.
    Null text is treated as empty, duplicate rows are preserved, and empty input produces empty output.
    """
    span_lists = spans.groupBy(*_TEXT_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    docs_with_spans = (
        _select_content_bytes(docs)
        .join(span_lists.hint("shuffle_hash"), _TEXT_KEY_COLUMNS, "left")
        .select("doc_id", "content", "spans")
    )
    ddl = "doc_id long, n_bytes long, n_removed long, spans array<struct<start long, end long>>, kept binary"
    return map_texts(docs_with_spans, _remove_batch_spans, ddl, "content").withColumn(
        "text", F.expr("make_valid_utf8(string(kept))")
    )


def _select_content_bytes(docs: DataFrame) -> DataFrame:
    content = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(content).alias("text_hash"),
        content.alias("content"),
    )


class _FragmentBuffer:
    """Concatenated fragments, with a mask of the positions where a ``length``-byte substring fits in one fragment."""

    def __init__(self, rows: pa.Table, length: int) -> None:
        self.rows, self.length = rows, length
        self.data, self.offsets = unpack_binary(rows["content"].combine_chunks())
        self.starts_string = np.ones(len(self.data), bool)
        self.starts_string[(self.offsets[1:, None] - np.arange(1, length)).ravel()] = (
            False
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def stretches(
        self, first_pos: np.ndarray, last_pos: np.ndarray
    ) -> dict[str, object]:
        """Return fragments covering exactly the substrings that start in each range ``[first_pos, last_pos]``."""
        row_indices = self.owners(first_pos)
        data = self.data.tobytes()
        ends = last_pos + self.length
        starts = (
            self.rows["start"].to_numpy()[row_indices]
            + first_pos
            - self.offsets[row_indices]
        )
        content = [
            data[first:end]
            for first, end in zip(first_pos.tolist(), ends.tolist(), strict=True)
        ]
        return {
            name: self.rows[name].to_numpy()[row_indices] for name in _TEXT_KEY_COLUMNS
        } | {"start": starts, "content": content}


def _find_consecutive_runs(
    positions: np.ndarray, *labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last position of each run of consecutive positions with the same labels."""
    is_start = is_run_start(positions - np.arange(len(positions)), *labels)
    return positions[is_start], positions[np.roll(is_start, -1)]


@dataclass(frozen=True)
class _RepeatSearch:
    """A single search pass for duplicate substrings of ``length`` bytes, using anchors of ``piece`` bytes."""

    length: int
    piece: int
    seed: int

    def run(
        self, fragments: DataFrame, shard_bytes: int, results_dir: Folder
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return duplicate spans, unresolved fragments, and fragments from the first shard of each crowded anchor."""
        spark = fragments.sparkSession
        columns = [*_TEXT_KEY_COLUMNS, "start", "content"]
        n_fragments, n_bytes = fragments.selectExpr(
            "count(*)", "coalesce(sum(length(content)), 0)"
        ).first()
        # With n candidate anchors per substring, about 2 in every n + 1 substrings have a new anchor.
        n_anchors = (
            2
            * (n_bytes - n_fragments * (self.length - 1))
            // (self.length - self.piece + 2)
        )
        with temporary_folder(spark) as work_dir:
            n_tasks = estimate_num_tasks(spark, n_bytes)
            shards = stage_bucketed(
                self._sharded(fragments, n_tasks, shard_bytes),
                work_dir,
                n_tasks,
                *SHARD_KEYS,
            )
            anchor_links = stage_to_storage(
                links(shards, self._held, n_anchors // _ANCHORS_PER_BUCKET + 1),
                work_dir,
            )
            ddl = f"shard long, part int, is_first boolean, is_crowded boolean, {_FRAGMENT_SCHEMA}"
            routed = stage_to_storage(
                map_groups([shards, anchor_links], SHARD_KEYS, self._sent, ddl),
                results_dir,
            )
            queries = routed.where("NOT is_first")
            classified = stage_to_storage(
                map_groups(
                    [shards, queries],
                    SHARD_KEYS,
                    self._judged,
                    f"{_FRAGMENT_SCHEMA}, end long",
                ),
                results_dir,
            )
        return (
            classified.where("end IS NOT NULL").select(
                *_TEXT_KEY_COLUMNS, "start", "end"
            ),
            classified.where("end IS NULL").select(*columns),
            routed.where("is_first").select(*columns),
        )

    def _sharded(
        self, fragments: DataFrame, n_tasks: int, shard_bytes: int
    ) -> DataFrame:
        """Assign ``SHARD_KEYS`` to each fragment. An oversized id is split across dedicated, overlapping shards."""
        step = shard_bytes - self.length + 1

        def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            previous_id = None
            shard = 0
            part = 0
            free_bytes = 0
            for batch in batches:
                buffer = _FragmentBuffer(pa.table(batch), self.length)
                chunk_counts = (np.diff(buffer.offsets) - self.length) // step + 1
                row_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
                first_pos = buffer.offsets[row_indices] + step * concat_ranges(
                    0 * chunk_counts, chunk_counts
                )
                last_pos = np.minimum(
                    first_pos + step - 1, buffer.offsets[row_indices + 1] - self.length
                )
                doc_ids, doc_sizes = (
                    batch[name].to_numpy()[row_indices] for name in ("doc_id", "total")
                )
                shard_keys = []
                for doc_id, doc_size, chunk_size in np.column_stack(
                    [doc_ids, doc_sizes, last_pos - first_pos + self.length]
                ).tolist():
                    if doc_id != previous_id and (doc_size > free_bytes or part):
                        shard, part, free_bytes = doc_id, 0, shard_bytes
                    elif chunk_size > free_bytes:
                        part, free_bytes = part + 1, shard_bytes
                    previous_id = doc_id
                    free_bytes = free_bytes - chunk_size
                    shard_keys.append((shard, part))
                yield dict(
                    zip(SHARD_KEYS, np.array(shard_keys).T, strict=True)
                ) | buffer.stretches(first_pos, last_pos)

        total_bytes = F.sum(F.length("content")).over(Window.partitionBy("doc_id"))
        partitioned = fragments.repartitionByRange(n_tasks, "doc_id").withColumn(
            "total", total_bytes
        )
        return map_partitions(
            partitioned.sortWithinPartitions("doc_id"),
            assign_shards,
            f"shard long, part int, {_FRAGMENT_SCHEMA}",
        )

    def _anchored(
        self, shard: _FragmentBuffer
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, first position and last position of each run of substrings sharing an anchor."""
        anchors = compute_anchors(shard.data, self.length, self.piece, self.seed)
        first_pos = np.flatnonzero(
            is_run_start(anchors, shard.starts_string[: len(anchors)])
        )
        last_pos = np.append(first_pos[1:], len(anchors)) - 1
        is_valid = shard.starts_string[first_pos]
        return anchors[first_pos[is_valid]], first_pos[is_valid], last_pos[is_valid]

    def _held(self, rows: pa.Table) -> np.ndarray:
        return self._anchored(_FragmentBuffer(rows, self.length))[0]

    def _sent(self, rows: pa.Table, link_rows: pa.Table) -> Columns:
        """Return the fragments of a shard that must be looked up in another shard, keyed by that target shard."""
        shard, (shard_links, _) = _FragmentBuffer(rows, self.length), unpack_binary(
            link_rows["links"].combine_chunks(), LINK_DTYPE
        )
        shard_links = shard_links[~shard_links["is_first"] | shard_links["is_crowded"]]
        anchors, first_pos, last_pos = self._anchored(shard)
        link_indices = (
            pc.index_in(anchors, pa.array(shard_links["anchor"].copy()))
            .fill_null(-1)
            .to_numpy()
        )
        matched_links = shard_links[link_indices[link_indices >= 0]]
        first_pos = first_pos[link_indices >= 0]
        last_pos = last_pos[link_indices >= 0]
        routing_columns = {
            "shard": matched_links["source"] * ~matched_links["is_first"],
            "part": matched_links["part"] * ~matched_links["is_first"],
            "is_first": matched_links["is_first"],
            "is_crowded": matched_links["is_crowded"],
        }
        is_start = is_run_start(*routing_columns.values()) | (
            first_pos != np.roll(last_pos, 1) + 1
        )
        fragment_columns = shard.stretches(
            first_pos[is_start], last_pos[np.roll(is_start, -1)]
        )
        return {
            name: values[is_start] for name, values in routing_columns.items()
        } | fragment_columns

    def _judged(self, rows: pa.Table, query_rows: pa.Table) -> Columns:
        """Return duplicates in a shard and its queries (with ``end``) and unresolved fragments (with ``content``)."""
        shard = _FragmentBuffer(rows, self.length)
        queries = _FragmentBuffer(query_rows, self.length)
        suffix_array = build_suffix_array(shard.data)
        query_pos = np.flatnonzero(queries.starts_string)
        is_found = contains_substrings(
            shard.data,
            suffix_array[shard.starts_string[suffix_array]],
            queries.data,
            query_pos,
            self.length,
        )
        unmatched_pos = query_pos[~is_found]
        unresolved_pos = unmatched_pos[
            query_rows["is_crowded"].to_numpy()[queries.owners(unmatched_pos)]
        ]

        def build_table(
            fragments: _FragmentBuffer, positions: np.ndarray, is_repeat: bool
        ) -> pa.Table:
            first_pos, last_pos = _find_consecutive_runs(positions)
            columns = fragments.stretches(first_pos, last_pos)
            ends = columns["start"] + last_pos - first_pos + self.length
            nulls = pa.nulls(len(first_pos))
            return pa.table(
                columns
                | ({"content": nulls, "end": ends} if is_repeat else {"end": nulls})
            )

        parts = (
            (shard, self._inner(shard, suffix_array), True),
            (queries, query_pos[is_found], True),
            (queries, unresolved_pos, False),
        )
        result = pa.concat_tables(
            [build_table(*part) for part in parts], promote_options="default"
        )
        return dict(zip(result.column_names, result.columns, strict=True))

    def _inner(self, shard: _FragmentBuffer, suffix_array: np.ndarray) -> np.ndarray:
        """Return the sorted positions of substrings that also occur under a lower id in the same shard."""
        matches_previous = (
            build_lcp_array(shard.data, suffix_array, self.length) == self.length
        )
        ranks = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
        positions = suffix_array[ranks]
        group_ids = np.cumsum(~matches_previous[ranks])
        positions, group_ids = (
            positions[shard.starts_string[positions]],
            group_ids[shard.starts_string[positions]],
        )
        doc_ids = shard.rows["doc_id"].to_numpy()[shard.owners(positions)]
        is_start = is_run_start(group_ids)
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_start))
        return np.sort(positions[doc_ids > min_doc_ids[np.cumsum(is_start) - 1]])


def _remove_batch_spans(batch: pa.RecordBatch) -> Columns:
    (data, offsets), span_lists = unpack_binary(batch["content"]), batch["spans"]
    bounds = (column.to_numpy() for column in span_lists.flatten().flatten())
    row_indices, starts, ends = merge_intervals(
        span_lists.value_parent_indices().to_numpy(), *bounds
    )
    boundaries = np.column_stack(
        [offsets[row_indices] + starts, offsets[row_indices] + ends]
    ).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    n_removed = np.bincount(row_indices, ends - starts, batch.num_rows).astype(np.int64)
    span_offsets = counts_to_offsets(
        np.bincount(row_indices, minlength=batch.num_rows)
    ).astype(np.int32)
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(offsets),
        "n_removed": n_removed,
        "spans": pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        ),
        "kept": to_binary_array(
            data[keep_mask], offsets - counts_to_offsets(n_removed)
        ),
    }
