"""Copies of the four largest tables bucketed by ``visit_id``, so that joins between them need no shuffle.

The store partitions these tables by id range, which suits small batches that look up a few visits. Full-table
joins instead need each visit in the same bucket of every table. A copy costs one shuffle and stays valid until
its source table changes; readers then fall back to the source table until the copy is rebuilt.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.frames import is_small
from wardhouse.schema import (
    DIAGNOSIS,
    DISEASE,
    MEDICINE,
    OUTCOME,
    TREATMENT,
    VISIT,
    Table,
)
from wardhouse.session import run_concurrently
from wardhouse.sources.buckets import (
    bucketed_table_clauses,
    read_bucketed,
    write_bucketed,
)
from wardhouse.sources.editions import get_latest_edition, new_edition
from wardhouse.sources.folder import Folder
from wardhouse.sources.footers import count_rows
from wardhouse.sources.store import Snapshot
from wardhouse.sources.tables import Hospital

VISIT_TABLES = (VISIT, DIAGNOSIS, TREATMENT, OUTCOME)
ROWS_PER_BUCKET = 1 << 22

_BUCKET_KEYS = ("visit_id",)
_ORIGIN_FILE = "_origin.json"


@dataclass(frozen=True)
class BucketedCopy:
    folder: Folder
    buckets: int

    @property
    def layout(self) -> str:
        return bucketed_table_clauses(self.folder, self.buckets, _BUCKET_KEYS)


def bucketed_copies_folder(snapshot: Snapshot) -> Folder:
    return snapshot.root / "_bucketed"


def get_current_copy(snapshot: Snapshot, table: Table) -> BucketedCopy | None:
    """Return a table's bucketed copy, or None if there is none matching the table's version in the snapshot."""
    base_folder = bucketed_copies_folder(snapshot) / table.name
    if (
        table not in VISIT_TABLES
        or (edition := get_latest_edition(base_folder)) == base_folder
    ):
        return None
    metadata = json.loads(edition.read_text(_ORIGIN_FILE))
    return (
        BucketedCopy(edition, metadata["buckets"])
        if metadata["version"] == snapshot.last_written(table)
        else None
    )


def bucket_by_visit(snapshot: Snapshot, num_buckets: int | None = None) -> list[Table]:
    """Write a bucketed copy of each table that lacks a current one with ``num_buckets``, and return those tables.

    The default bucket count is based on the largest table and rounded up to a power of two so that it rarely changes.
    """
    if num_buckets is None:
        min_buckets = max(count_rows(snapshot, VISIT_TABLES)) // ROWS_PER_BUCKET + 1
        num_buckets = (
            1
            << (
                max(min_buckets, snapshot.spark.sparkContext.defaultParallelism) - 1
            ).bit_length()
        )

    def needs_rebuild(table: Table) -> bool:
        existing = get_current_copy(snapshot, table)
        return existing is None or existing.buckets != num_buckets

    def write_copy(table: Table) -> None:
        with new_edition(bucketed_copies_folder(snapshot) / table.name) as edition:
            write_bucketed(
                snapshot.read(table).repartition(num_buckets, *_BUCKET_KEYS),
                edition,
                num_buckets,
                _BUCKET_KEYS,
            )
            edition.publish_text(
                _ORIGIN_FILE,
                json.dumps(
                    {"version": snapshot.last_written(table), "buckets": num_buckets}
                ),
            )

    stale_tables = list(filter(needs_rebuild, VISIT_TABLES))
    run_concurrently(
        snapshot.spark, [partial(write_copy, table) for table in stale_tables]
    )
    return stale_tables


def read_bucketed_hospital(snapshot: Snapshot) -> Hospital:
    """Return a catalog of the snapshot's tables that reads from bucketed copies where current. The rows are identical."""

    def read(table: Table) -> DataFrame:
        if bucketed_copy := get_current_copy(snapshot, table):
            return read_bucketed(
                table.stored_ddl,
                bucketed_copy.folder,
                bucketed_copy.buckets,
                _BUCKET_KEYS,
            )
        df = snapshot.read(table)
        # Broadcast small lookup tables, since a shuffle join would lose the bucket partitioning.
        return F.broadcast(df) if table in (DISEASE, MEDICINE) and is_small(df) else df

    return Hospital(read)
