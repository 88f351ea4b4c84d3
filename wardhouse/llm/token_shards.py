"""Binary shards of token ids that can be decoded in full, or indexed, counted and searched without decoding.

A shard is one zstd-compressed Parquet file with a single row: the ``planes`` of a wavelet matrix over
its tokens, and the ``doc_ids`` and ``doc_lengths`` of its documents. Spark writes the files, so a
retried task leaves no duplicates. Each write partition is a ``part``, and each shard stores its
``start_in_part``; a small lookup table next to the shards holds the start position of each part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.arrays import counts_to_offsets, to_binary_array
from wardhouse.llm.tasks import (
    Columns,
    map_partitions,
    slice_batches,
    low_footprint_settings,
    sanitize_utf8_text,
)
from wardhouse.llm.tokenizing import TEXT_BYTES, Vocabulary
from wardhouse.llm.wavelet import WaveletMatrix
from wardhouse.sources.editions import get_latest_edition, new_edition
from wardhouse.sources.folder import Folder

# A task needs about 25 bytes of memory per token in a shard. Increase this if executors have memory to spare.
SHARD_TOKENS = 1 << 20

_SHARD_SCHEMA = "start_in_part long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, planes array<binary>"
_LOOKUP_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    def found_at(self, positions: np.ndarray, token_ids: np.ndarray) -> Columns:
        doc_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.offsets[doc_indices],
            "token_id": token_ids,
        }


@dataclass(frozen=True)
class TokenShards:
    """A persisted tokenized corpus. ``position`` is a token's index in the corpus, ``offset`` its index in a document."""

    edition: Folder

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        output: Folder,
        vocabulary: Vocabulary,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> TokenShards:
        """Encode each ``text`` in full, append ``end_id`` and write a new edition sorted by ``doc_id``.

        A shard is closed after the document that brings it to ``shard_tokens``, so no document is split. A null
        text is treated as empty. Duplicate rows are each written, and null ids sort first. Empty input gives no
        shards, and other columns are not read.
        """
        broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return _pack_shards(
                _encoded(batches, broadcast_vocab.value, end_id), shard_tokens
            )

        texts = docs.select("doc_id", sanitize_utf8_text())
        sort_keys = [F.col("doc_id"), F.xxhash64("text")]
        sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        shards_df = map_partitions(sorted_df, build_shards, _SHARD_SCHEMA).withColumn(
            "part", F.spark_partition_id()
        )
        with new_edition(output) as edition, low_footprint_settings(docs.sparkSession):
            corpus = cls(edition)
            shards_df.write.option("maxRecordsPerFile", 1).parquet(
                (edition / "shards").path, compression="zstd"
            )
            parts = (
                corpus._files().groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
            )
            part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col(
                "n_tokens"
            )
            parts.select("part", part_start.alias("part_start")).write.parquet(
                (edition / "parts").path
            )
        return corpus

    @classmethod
    def open(cls, output: Folder) -> TokenShards:
        """Open the latest complete edition under ``output``."""
        return cls(get_latest_edition(output))

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""

        def decode_shard(shard: _Shard) -> Iterator[Columns]:
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": to_binary_array(
                    shard.tokens.values().astype("<u4", copy=False), shard.offsets
                ),
            }

        return _map_shards(
            self._shards(),
            decode_shard,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``position``, ``doc_id``, ``offset`` and ``token_id`` of each token in ``[start, end)``."""

        def read_range(shard: _Shard) -> Iterator[Columns]:
            for positions in _stretches(
                max(start - shard.start, 0), min(end - shard.start, shard.tokens.length)
            ):
                yield shard.found_at(positions, shard.tokens.access(positions))

        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        # The filter on part is pushed down to the Parquet statistics, so the planes of other parts are never read.
        min_part, max_part = (
            self._shards().where(overlaps).agg(F.min("part"), F.max("part")).first()
        )
        matching_shards = self._shards().where(
            F.col("part").between(min_part, max_part) & overlaps
        )
        return _map_shards(
            matching_shards,
            read_range,
            "position long, doc_id long, offset long, token_id long",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id``, using two rank queries per plane of each shard."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_in_shard(shard: _Shard) -> Iterator[Columns]:
            yield {
                "token_id": unique_ids,
                "occurrences": shard.tokens.count(unique_ids),
            }

        shard_counts = _map_shards(
            self._shards(), count_in_shard, "token_id long, occurrences long"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the ``position``, ``doc_id``, ``offset`` and ``token_id`` of every occurrence of a token."""

        def find_in_shard(shard: _Shard) -> Iterator[Columns]:
            for ranks in _stretches(0, shard.tokens.count(np.array([token_id])).item()):
                yield shard.found_at(
                    shard.tokens.select(token_id, ranks), np.full(len(ranks), token_id)
                )

        return _map_shards(
            self._shards(),
            find_in_shard,
            "position long, doc_id long, offset long, token_id long",
        )

    def _files(self) -> DataFrame:
        return self.edition.spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(
            (self.edition / "shards").path
        )

    def _shards(self) -> DataFrame:
        parts = self.edition.spark.read.schema("part int, part_start long").parquet(
            (self.edition / "parts").path
        )
        # The parts table has one row per write task, so it is small enough to broadcast.
        joined_df = self._files().join(F.broadcast(parts), "part")
        return joined_df.withColumn(
            "start", F.col("part_start") + F.col("start_in_part")
        )


def _encoded(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in slice_batches(batches, "text", TEXT_BYTES):
        token_ids, offsets = vocabulary.encode(batch["text"])
        doc_tokens = np.split(
            np.insert(token_ids, offsets[1:], end_id),
            offsets[1:-1] + np.arange(1, batch.num_rows),
        )
        yield from zip(batch["doc_id"].to_pylist(), doc_tokens, strict=True)


def _pack_shards(
    documents: Iterable[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[Columns]:
    start, n_tokens, shard_docs = 0, 0, []
    for doc_id, token_ids in documents:
        shard_docs.append((doc_id, token_ids))
        n_tokens += len(token_ids)
        if n_tokens >= shard_tokens:
            yield _build_shard_row(start, shard_docs)
            start = start + n_tokens
            n_tokens = 0
            shard_docs = []
    if shard_docs:
        yield _build_shard_row(start, shard_docs)


def _build_shard_row(
    start: int, shard_docs: list[tuple[int | None, np.ndarray]]
) -> Columns:
    doc_ids, doc_tokens = zip(*shard_docs, strict=True)
    tokens = WaveletMatrix.of(np.concatenate(doc_tokens))
    return {
        "start_in_part": [start],
        "n_tokens": [tokens.length],
        "doc_ids": [doc_ids],
        "doc_lengths": [list(map(len, doc_tokens))],
        "planes": [[plane.data for plane in tokens.planes]],
    }


def _map_shards(
    shards: DataFrame, work: Callable[[_Shard], Iterable[Columns]], schema: str
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, doc_ids, doc_lengths, planes in zip(*batch.columns, strict=True):
                offsets = counts_to_offsets(doc_lengths.values.to_numpy())
                tokens = WaveletMatrix(planes.as_py(), int(offsets[-1]))
                yield from work(_Shard(start.as_py(), doc_ids.values, offsets, tokens))

    return map_partitions(
        shards.select("start", "doc_ids", "doc_lengths", "planes"),
        process_partition,
        schema,
    )


def _stretches(start: int, end: int) -> Iterator[np.ndarray]:
    for batch_start in range(start, end, _LOOKUP_BATCH_SIZE):
        yield np.arange(batch_start, min(batch_start + _LOOKUP_BATCH_SIZE, end))
