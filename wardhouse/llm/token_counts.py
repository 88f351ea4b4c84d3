"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.numbers import zero_if_null, sum_columns
from wardhouse.llm.tasks import (
    Columns,
    map_partitions,
    slice_batches,
    sanitize_utf8_text,
)
from wardhouse.llm.tokenizing import TEXT_BYTES, Vocabulary
from wardhouse.operators.frames import create_literal_df, union_all
from wardhouse.sources.folder import Folder

GROUP_KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_documents", "n_tokens", "n_bytes")
# The sign each change type applies to the totals. An update is a ``before`` row plus an ``after`` row.
SIGN_BY_CHANGE_TYPE = {"insert": 1, "delete": -1, "before": -1, "after": 1}

_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents long, n_tokens long, n_bytes long"


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``lang``, ``n_bytes``, ``n_tokens`` and ``tokenizer_version``.

    Texts are encoded without truncation. A null text has zero tokens and bytes, and duplicate rows are each counted.
    Empty input gives an empty result, and other columns are not read.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        _, offsets = broadcast_vocab.value.encode(batch["text"])
        return {
            name: batch[name] for name in ("doc_id", "source", "lang", "n_bytes")
        } | {"n_tokens": np.diff(offsets)}

    input_df = docs.select(
        "doc_id",
        "source",
        "lang",
        sanitize_utf8_text(),
        zero_if_null(F.octet_length("text")).alias("n_bytes"),
    )
    schema = "doc_id long, source string, lang string, n_bytes long, n_tokens long"
    counts = map_partitions(
        input_df,
        lambda batches: map(count_batch, slice_batches(batches, "text", TEXT_BYTES)),
        schema,
    )
    return counts.withColumn("tokenizer_version", F.lit(vocabulary.version))


def build_insert_changes(counts: DataFrame) -> DataFrame:
    """Build the deltas that add the given document counts to the totals."""
    return _to_signed_deltas(counts, 1)


def build_delete_changes(counts: DataFrame) -> DataFrame:
    """Build the deltas that remove documents. ``counts`` must match what the totals currently include for them."""
    return _to_signed_deltas(counts, -1)


def build_update_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build the deltas that replace old counts with new ones. An update may also change the source or language."""
    return union_all([build_delete_changes(before), build_insert_changes(after)])


def _to_signed_deltas(counts: DataFrame, sign: int | Column) -> DataFrame:
    signed_measures = (
        (sign * zero_if_null(name)).cast("long").alias(name) for name in MEASURES
    )
    return counts.withColumn("n_documents", F.lit(1)).select(
        *GROUP_KEYS, *signed_measures
    )


@dataclass(frozen=True)
class TokenTotals:
    """Persisted totals with a single writer at a time. A commit scans only its deltas and the small totals table.

    A commit writes a new totals table, then a numbered commit file that references the table and the batch.
    Publishing that file is the commit point. The batch's receipt is written when the next commit begins, so
    wherever a job fails, a batch is committed if and only if it is the latest or has a receipt.
    """

    folder: Folder

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply signed ``changes`` unless ``batch_id`` was already committed. Return whether they were applied."""
        batch_hash = hashlib.sha256(batch_id.encode()).hexdigest()
        receipts_dir = self.folder / "receipts"
        commit_number, latest_hash, _ = self._latest()
        if batch_hash == latest_hash or (receipts_dir / batch_hash).exists():
            return False
        if latest_hash and not (receipts_dir / latest_hash).exists():
            receipts_dir.publish_text(latest_hash, "")
        table = f"totals-{uuid.uuid4().hex}"
        totals = (
            union_all([self.read(), changes.select(*GROUP_KEYS, *MEASURES)])
            .groupBy(*GROUP_KEYS)
            .agg(*sum_columns(*MEASURES))
        )
        totals.where(" OR ".join(f"{name} <> 0" for name in MEASURES)).write.parquet(
            (self.folder / table).path
        )
        (self.folder / "commits").publish_text(
            f"{commit_number + 1:012d}", f"{batch_hash} {table}"
        )
        return True

    def follow(self, change_feed: DataFrame) -> int:
        """Commit the batches of a change feed in id order and return the number of newly committed batches.

        Each row has a ``batch_id``, a ``change`` from ``SIGN_BY_CHANGE_TYPE`` and the columns of ``count_tokens``.
        An unknown change type fails its batch. Rows with a null batch id form one batch, and an empty feed is a no-op.
        """
        change_type = F.col("change")
        batch_id = F.col("batch_id")
        unknown_type_error = F.raise_error(
            F.concat_ws(" ", F.lit("no such kind of change:"), change_type)
        )
        sign = F.coalesce(
            *(
                F.when(change_type == key, value)
                for key, value in SIGN_BY_CHANGE_TYPE.items()
            ),
            unknown_type_error,
        )
        batch_ids = (
            change_feed.select(batch_id).distinct().orderBy(batch_id).toLocalIterator()
        )
        return sum(
            self.commit(
                str(current_id),
                _to_signed_deltas(
                    change_feed.where(batch_id.eqNullSafe(current_id)), sign
                ),
            )
            for (current_id,) in batch_ids
        )

    def read(self) -> DataFrame:
        """Return the current ``MEASURES`` by ``GROUP_KEYS``. Null is a valid key, and all-zero groups are omitted."""
        _, _, table = self._latest()
        if table is None:
            return create_literal_df(self.folder.spark, [], _TOTALS_SCHEMA)
        return self.folder.spark.read.schema(_TOTALS_SCHEMA).parquet(
            (self.folder / table).path
        )

    def rollups(self) -> DataFrame:
        """For each tokenizer version, the totals at each ``level``: source and lang, source, lang, and all."""
        levels = F.array(*map(F.lit, ("source and lang", "source", "lang", "all")))
        grouping_sets = [
            [*keys, "tokenizer_version"]
            for keys in (["source", "lang"], ["source"], ["lang"], [])
        ]
        level = levels[2 * F.grouping("source") + F.grouping("lang")].alias("level")
        return (
            self.read()
            .groupingSets(grouping_sets, *GROUP_KEYS)
            .agg(level, *sum_columns(*MEASURES))
        )

    def _latest(self) -> tuple[int, str | None, str | None]:
        """Return the latest commit's number, batch hash and totals table name."""
        commits_dir = self.folder / "commits"
        filename = commits_dir.last_match("[0-9]*")
        return (
            (int(filename), *commits_dir.read_text(filename).split())
            if filename
            else (0, None, None)
        )
