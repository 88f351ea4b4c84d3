"""Incremental exact deduplication using an index of cuckoo filters over document digests.

A text's SHA-256 ``digest`` determines its ``bucket`` and numeric ``key``. Each bucket stores its content
and a filter of its live keys. A text that misses the filter is definitely new and needs no further work.
Only filter hits are looked up in their bucket, and texts are compared only if their key really exists.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.arrays import distinct
from wardhouse.llm.cuckoo import CuckooFilter, FilterFullError
from wardhouse.llm.tasks import (
    Columns,
    map_partitions,
    low_footprint_settings,
    stage_to_storage,
)
from wardhouse.operators.frames import (
    select_join_keys,
    create_literal_df,
    match,
    union_all,
)
from wardhouse.operators.skew import HotKeySalting
from wardhouse.session import create_scratch_folder
from wardhouse.sources.editions import get_latest_edition, new_edition
from wardhouse.sources.folder import Folder

KEYS_PER_BUCKET = 1_000_000

_TABLE_SCHEMAS = {
    "content": "doc_id long, text string, digest string, key long, bucket int",
    "filters": "bucket int, filter binary",
    "repeats": "key long",
}


@dataclass(frozen=True)
class DigestIndex:
    """An index of the live ``content``, a filter per bucket, and ``repeats`` (keys that were ever duplicated).

    Updates return a new index that lasts for the lifetime of the Spark application; ``save`` persists it.
    Null text is treated as empty, and texts are duplicates only if they are identical.
    """

    buckets: int
    content: DataFrame
    filters: DataFrame
    repeats: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, buckets: int) -> DigestIndex:
        """Create an empty index. Aim for ``KEYS_PER_BUCKET`` per bucket: a resize loads all its keys in one task."""
        return cls(
            buckets,
            **{
                name: create_literal_df(spark, [], schema).limit(0)
                for name, schema in _TABLE_SCHEMAS.items()
            },
        )

    @classmethod
    def load(cls, folder: Folder) -> DigestIndex:
        snapshot = get_latest_edition(folder)
        tables = {
            name: folder.spark.read.schema(schema).parquet((snapshot / name).path)
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(int(snapshot.read_text("buckets")), **tables)

    def save(self, folder: Folder) -> None:
        with new_edition(folder) as snapshot:
            _write_content(self.content, snapshot / "content")
            self.filters.write.parquet((snapshot / "filters").path)
            self.repeats.distinct().write.parquet((snapshot / "repeats").path)
            snapshot.publish_text("buckets", str(self.buckets))

    def insert(self, docs: DataFrame) -> DigestIndex:
        """Insert the rows of ``docs``. A filter that overflows is rebuilt from its stored keys at twice the size."""
        new_rows = _write_content(
            self._digested(docs), create_scratch_folder(docs.sparkSession) / "content"
        )
        keys = self._looked_up(
            new_rows.groupBy("bucket", "key").agg(F.count("*").alias("copies"))
        )
        updated = replace(
            self,
            content=union_all([self.content, new_rows]),
            filters=stage_to_storage(
                _update_filters(
                    self.filters, keys.where("NOT is_live"), _try_insert_keys
                )
            ),
            repeats=union_all(
                [self.repeats, keys.where("is_live OR copies > 1").select("key")]
            ),
        )
        overflowed = updated.filters.where("filter IS NULL")
        if overflowed.isEmpty():
            return updated
        resized = _update_filters(
            overflowed,
            updated._content_in(overflowed),
            lambda _, keys: CuckooFilter.of(keys, room=2).to_bytes(),
        )
        return replace(
            updated,
            filters=stage_to_storage(
                union_all([updated.filters.where("filter IS NOT NULL"), resized])
            ),
        )

    def delete(self, docs: DataFrame) -> DigestIndex:
        """Delete the rows that match ``docs`` on ``doc_id`` and ``text``. Rows that are not indexed are ignored."""
        deletes = stage_to_storage(self._digested(docs).drop("text"))
        deletes = select_join_keys(deletes, *deletes.columns)
        same_key_rows = match(
            self._content_in(deletes), deletes.select("key"), ["key"], "semi"
        )
        flagged = match(
            same_key_rows.drop("text"),
            deletes.withColumn("leaves", F.lit(True)),
            deletes.columns,
            "left",
        )
        removed_keys = (
            flagged.groupBy("bucket", "key")
            .agg(F.every(F.col("leaves").isNotNull()).alias("dead"))
            .where("dead")
        )
        filters = _update_filters(
            self.filters,
            removed_keys,
            lambda stored, keys: CuckooFilter(stored).delete(keys).to_bytes(),
        )
        return replace(
            self,
            content=match(self.content, deletes, deletes.columns, "anti"),
            filters=stage_to_storage(filters),
        )

    def groups(self) -> DataFrame:
        """Return each live row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` flag, ``digest`` and ``text``.

        Among identical texts, the largest id is kept. Duplicate rows each count toward the group size and are kept
        or dropped together. A null id is kept only if all ids in its group are null. Hot keys are salted so that
        large groups are compared across many tasks.
        """
        duplicate_keys = select_join_keys(self.repeats, "key")
        unique_rows = self.content.join(duplicate_keys, "key", "anti").withColumns(
            {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
        )
        candidates = stage_to_storage(self.content.join(duplicate_keys, "key", "semi"))
        text_groups = candidates.groupBy("key", "text").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        all_rows = union_all(
            [
                unique_rows,
                HotKeySalting.of(candidates, ["key"], "doc_id").match(
                    candidates, text_groups, "text"
                ),
            ]
        )
        return all_rows.select(
            "doc_id", "keep_id", "group_size", is_kept, "digest", "text"
        )

    def _digested(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
        key, bucket_hash = (
            F.conv(F.substring("digest", start, 15), 16, 10).cast("long")
            for start in (1, 16)
        )
        hashed = texts.withColumn("digest", F.sha2("text", 256))
        return hashed.withColumns(
            {"key": key, "bucket": (bucket_hash % self.buckets).cast("int")}
        )

    def _looked_up(self, keys: DataFrame) -> DataFrame:
        """Add ``is_live`` to distinct keys with their ``copies``: true for filter hits confirmed by the content."""

        def probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for bucket, bucket_keys, stored in zip(*batch.columns, strict=True):
                    key, copies = (
                        column.to_numpy() for column in bucket_keys.values.flatten()
                    )
                    hits = (
                        CuckooFilter(stored.as_py()).may_hold(key)
                        if stored.is_valid
                        else np.zeros(len(key), bool)
                    )
                    yield {
                        "bucket": np.full(len(key), bucket.as_py()),
                        "key": key,
                        "copies": copies,
                        "is_hit": hits,
                    }

        if self.filters.isEmpty():
            return stage_to_storage(keys.withColumn("is_live", F.lit(False)))
        keys_by_bucket = keys.groupBy("bucket").agg(
            F.collect_list(F.struct("key", "copies"))
        )
        schema = "bucket int, key long, copies long, is_hit boolean"
        probed = stage_to_storage(
            map_partitions(
                keys_by_bucket.join(self.filters, "bucket", "left"),
                probe_filters,
                schema,
            )
        )
        hits = probed.where("is_hit")
        live_keys = (
            self._content_in(hits)
            .join(select_join_keys(hits, "key"), "key", "semi")
            .select("key")
            .distinct()
        )
        verified = stage_to_storage(
            hits.join(live_keys.withColumn("is_live", F.lit(True)), "key", "left")
        )
        return union_all([probed.where("NOT is_hit"), verified]).fillna(
            {"is_live": False}
        )

    def _content_in(self, df: DataFrame) -> DataFrame:
        """Return the content of the buckets referenced by ``df``. Partition pruning skips all other buckets."""
        return self.content.where(
            F.col("bucket").isin(df.agg(F.collect_set("bucket")).first()[0])
        )


def find_exact_duplicates(docs: DataFrame, num_batches: int = 2) -> DataFrame:
    """Return the duplicate ``groups`` of a table, inserting ``num_batches`` id ranges in turn to limit shuffle size.

    Empty input gives an empty result. Only the ``doc_id`` and ``text`` columns are read.
    """
    spark, doc_id = docs.sparkSession, F.col("doc_id")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    row_count, bounds = docs.agg(
        F.count("*"), F.approx_percentile(doc_id, quantiles)
    ).first()
    buckets = max(
        math.ceil(row_count / KEYS_PER_BUCKET),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    index = DigestIndex.empty(spark, buckets)
    predicates = [
        F.lit(False),
        *(doc_id.isNull() | (doc_id <= bound) for bound in (bounds or [])[:-1]),
        F.lit(True),
    ]
    for up_to_previous, up_to_current in pairwise(predicates):
        index = index.insert(docs.where(up_to_current & ~up_to_previous))
    return index.groups()


def _write_content(content: DataFrame, folder: Folder) -> DataFrame:
    """Write rows partitioned by bucket and sorted by key. Range partitioning spreads a hot key over several tasks."""
    ordered = content.repartitionByRange(
        "bucket", "key", "doc_id"
    ).sortWithinPartitions("bucket", "key")
    with low_footprint_settings(folder.spark):
        ordered.write.partitionBy("bucket").parquet(folder.path)
    return folder.spark.read.schema(_TABLE_SCHEMAS["content"]).parquet(folder.path)


def _try_insert_keys(stored: bytes | None, keys: np.ndarray) -> bytes | None:
    try:
        return (
            CuckooFilter(stored).insert(keys) if stored else CuckooFilter.of(keys)
        ).to_bytes()
    except FilterFullError:
        return None


def _update_filters(
    filters: DataFrame,
    keys: DataFrame,
    update_fn: Callable[[bytes | None, np.ndarray], bytes | None],
) -> DataFrame:
    """Apply ``update_fn`` to each bucket's filter (None if missing) and distinct ``keys``, and return all filters."""

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for bucket, stored, bucket_keys in zip(*batch.columns, strict=True):
                updated = (
                    update_fn(stored.as_py(), distinct(bucket_keys.values.to_numpy()))
                    if bucket_keys.is_valid
                    else stored
                )
                yield {"bucket": [bucket], "filter": [updated]}

    keys_by_bucket = keys.groupBy("bucket").agg(F.collect_set("key"))
    return map_partitions(
        filters.join(keys_by_bucket, "bucket", "full"),
        update_partition,
        _TABLE_SCHEMAS["filters"],
    )
