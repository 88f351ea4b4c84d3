"""A versioned store of partitioned Parquet tables with copy-on-write updates and atomic commits.

Overwriting Parquet in place exposes partial writes to readers, and a job that fails between two writes
leaves an admission with a visit but no bed. Instead, a job writes new folders and commits a small versioned
manifest listing each table's folders; a job that fails before the commit has no effect and can be rerun.
Only one application may write to a store at a time, and its transactions run serially. Files are never deleted.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.operators.frames import select_join_keys, union_all
from wardhouse.operators.membership import flag_membership
from wardhouse.schema import DATABASE_TABLES, INPUT_TABLES, Table
from wardhouse.session import run_concurrently, create_scratch_folder
from wardhouse.sources.folder import Folder
from wardhouse.sources.tables import conform_to_schema, table_path

# Streams append continuously, so a partition is compacted into one folder once it spans this many.
MOST_FOLDERS = 32

_writer_locks: dict[str, threading.RLock] = {}
_listing_lock = threading.Lock()


@dataclass
class _TableFiles:
    """A table's manifest entry: data locations, last modified version, and maximum id as of version ``measured``."""

    attached: str | None = None
    folders: list[str] = field(default_factory=list)
    version: int = 0
    highest_id: int = 0
    measured: int = 0


def _numbers(folder: str, names: Sequence[str]) -> tuple[int, ...]:
    """Parse the named integer values from a path such as ``oltp/visit/write=3-f00d/visit_id_range=7/route=kept``."""
    return tuple(int(re.search(rf"/{name}=(-?\d+)", folder)[1]) for name in names)


class Snapshot:
    """A read-only view of the store at one version, isolated from later commits."""

    def __init__(self, root: Folder) -> None:
        self.spark, self.root = root.spark, root
        manifest_path = root.last_match("_versions/[0-9]*.json")
        manifest = json.loads(root.read_text(manifest_path)) if manifest_path else {}
        self.version: int = manifest.get("version", 0)
        self.last_reset: int = manifest.get("last_reset", 0)
        # The id of the last committed batch for each stream or delivery.
        self.applied: dict[str, int] = manifest.get("applied", {})
        self._files = {
            name: _TableFiles(**files)
            for name, files in manifest.get("tables", {}).items()
        }

    def tables(self) -> list[Table]:
        """Return the operational and warehouse tables present in this store."""
        return [table for table in DATABASE_TABLES if table.full_name in self._files]

    def is_blank(self, table: Table) -> bool:
        """Return whether a table has no files, using only the manifest."""
        return not (self._files_of(table).attached or self._files_of(table).folders)

    def is_attached(self, table: Table) -> bool:
        return self._files_of(table).attached is not None

    def locations(self, table: Table) -> dict[str, dict[str, int]]:
        """Map each of a table's absolute data paths to its partition values."""
        files = self._files_of(table)
        root = self.root.absolute()
        names = [part.name for part in table.partitions]
        paths = {
            f"{root}/{folder}": dict(zip(names, _numbers(folder, names), strict=True))
            for folder in files.folders
        }
        return paths | ({files.attached: {}} if files.attached else {})

    def last_written(self, table: Table) -> int:
        return self._files_of(table).version

    def unused_folders(self) -> list[str]:
        """Return the folders this version does not reference. They can be deleted once no job reads or writes them."""
        referenced = {
            folder for files in self._files.values() for folder in files.folders
        }
        on_disk = (
            folder
            for depth in range(3)
            for folder in self.root.matches(f"*/*/write=*/{'*/' * depth}route=*")
        )
        return sorted(
            (self.root / folder).path for folder in on_disk if folder not in referenced
        )

    def read(self, table: Table, only: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally semi-joined to ``only`` on all of its columns with partition pruning."""
        if only is None or self.is_blank(table):
            return self._rows(table, self._files_of(table).folders)
        pruned_df = self._rows(table, self._folders_with(table, only))
        return pruned_df.join(
            select_join_keys(only, *only.columns), only.columns, "semi"
        ).select(*pruned_df.columns)

    def read_partitions(self, table: Table, chosen: Callable[..., bool]) -> DataFrame:
        """Read the partitions whose values satisfy the ``chosen`` predicate."""
        return self._rows(table, self._chosen_folders(table, chosen), attached=False)

    def look_up(
        self, batch_df: DataFrame, join_keys: Mapping[Table, str]
    ) -> dict[str, DataFrame]:
        """Return each table's rows that match the batch on that table's join key, keyed by table name."""
        dfs = run_concurrently(
            self.spark,
            [
                partial(self.read, table, batch_df.select(key))
                for table, key in join_keys.items()
            ],
        )
        return {table.name: df for table, df in zip(join_keys, dfs, strict=True)}

    def _files_of(self, table: Table) -> _TableFiles:
        return self._files.get(table.full_name, _TableFiles())

    def _chosen_folders(self, table: Table, chosen: Callable[..., bool]) -> list[str]:
        names = [part.name for part in table.partitions]
        return [
            folder
            for folder in self._files_of(table).folders
            if chosen(*_numbers(folder, names))
        ]

    def _folders_with(self, table: Table, keys_df: DataFrame) -> list[str]:
        """Return the folders of the partitions that may contain the given keys."""
        folders = self._files_of(table).folders
        partition_exprs = {
            part.name: F.expr(part.sql)
            for part in table.partitions
            if part.column in keys_df.columns
        }
        partition_values = (
            set(keys_df.select(*partition_exprs.values()).distinct().collect())
            if partition_exprs and folders
            else {()}
        )
        return [
            folder
            for folder in folders
            if _numbers(folder, list(partition_exprs)) in partition_values
        ]

    def _rows(
        self, table: Table, folders: list[str], attached: bool = True
    ) -> DataFrame:
        """Read the given folders of a table, plus its attached files if ``attached`` is true."""
        dfs = []
        if folders:
            base_path = (self.root / table.database / table.name).path
            has_column_in_path = any(
                part.name in table.stored_columns for part in table.partitions
            )
            read_options = (
                {"basePath": base_path}
                if has_column_in_path
                else {"recursiveFileLookup": True}
            )
            paths = ((self.root / folder).path for folder in folders)
            dfs.append(
                self.spark.read.schema(table.stored_ddl)
                .options(**read_options)
                .parquet(*paths)
            )
        if attached and (path := self._files_of(table).attached):
            dfs.append(self.spark.read.schema(table.ddl).parquet(path))
        empty_df = (
            self.spark.range(1)
            .selectExpr(*(f"NULL AS `{name}`" for name in table.stored_columns))
            .limit(0)
        )
        return union_all(conform_to_schema(df, table) for df in dfs or [empty_df])


class Transaction(Snapshot):
    """A set of writes that commit atomically. Reads within the transaction see its own writes."""

    def reset(self, tables: tuple[Table, ...]) -> None:
        """Reset the store to contain only the given tables, all empty. Stream progress is reset too."""
        self.last_reset, self.applied = self.version + 1, {}
        self._files = {
            table.full_name: _TableFiles(version=self.version + 1) for table in tables
        }

    def truncate(self, table: Table) -> None:
        self._files[table.full_name] = _TableFiles(version=self.version + 1)

    def attach(self, table: Table, path: str) -> None:
        """Initialize a table from input files without copying them. The files are unpartitioned and never modified."""
        self._files[table.full_name] = _TableFiles(
            Folder(self.spark, path).absolute(), version=self.version + 1
        )

    def replace(self, table: Table, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite a table. Set ``arranged`` to skip the shuffle if ``df`` is already partitioned for writing."""
        folders = self._write(table, conform_to_schema(df, table), arranged=arranged)
        self._files[table.full_name] = _TableFiles(
            folders=folders, version=self.version + 1
        )

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        chosen: Callable[..., bool],
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions whose values satisfy ``chosen`` with ``df``. Other partitions are not read."""
        old_folders = self._chosen_folders(table, chosen)
        self._switch(
            table,
            old_folders,
            self._write(table, conform_to_schema(df, table), arranged=arranged),
        )

    def append(self, table: Table, df: DataFrame, arranged: bool = False) -> None:
        self._switch(
            table,
            [],
            self._write(table, conform_to_schema(df, table), arranged=arranged),
        )

    def append_or_divert(
        self, table: Table, df: DataFrame, divert_condition: Column, divert_table: Table
    ) -> None:
        """Append rows to ``table``, routing those that match ``divert_condition`` to ``divert_table`` instead.

        ``divert_table`` must be unpartitioned or have the same partitioning as ``table``.
        """
        folders = self._write(
            table, df, F.when(divert_condition, "diverted").otherwise("kept")
        )
        for target, route in ((table, "kept"), (divert_table, "diverted")):
            self._switch(
                target, [], [folder for folder in folders if folder.endswith(route)]
            )

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        delete_where: Column | None = None,
        key: Sequence[str] = (),
    ) -> None:
        """Insert, update or delete rows by ``key`` (default: the primary key), rewriting only affected partitions."""
        keys_df = df.select(*(key or table.primary_key))
        can_derive_partitions = not table.partitions or any(
            part.column in keys_df.columns for part in table.partitions
        )
        affected_folders = self._folders_with(
            table, keys_df if can_derive_partitions else self._holders(table, keys_df)
        )
        unchanged_df = self._rows(table, affected_folders).join(
            keys_df, keys_df.columns, "anti"
        )
        upserts_df = conform_to_schema(
            df if delete_where is None else df.where(~delete_where), table
        )
        new_folders = self._write(table, union_all([unchanged_df, upserts_df]))
        self._files_of(table).attached = None
        self._switch(table, affected_folders, new_folders)

    def next_id(self, table: Table) -> int:
        """Return the smallest positive id above all existing ids, scanning only data written since the last call."""
        files = self._files_of(table)
        recent_folders = [
            folder
            for folder in files.folders
            if _numbers(folder, ["write"])[0] >= files.measured
        ]
        if recent_folders or (files.attached and not files.measured):
            max_id = (
                self._rows(table, recent_folders, attached=not files.measured)
                .agg(F.max(table.id))
                .first()[0]
            )
            files.highest_id, files.measured = (
                max(files.highest_id, max_id or 0),
                self.version + 1,
            )
        return files.highest_id + 1

    def commit(self) -> None:
        tables = {name: asdict(files) for name, files in sorted(self._files.items())}
        manifest = {
            "version": self.version + 1,
            "last_reset": self.last_reset,
            "applied": self.applied,
            "tables": tables,
        }
        (self.root / "_versions").publish_text(
            f"{self.version + 1:012d}.json", json.dumps(manifest, indent=1)
        )

    def _holders(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows matching ``keys_df``, possibly with duplicates. Single-column keys use a bitmap."""
        if len(keys_df.columns) > 1:
            return self.read(table, only=keys_df)
        return flag_membership(
            self.read(table), keys_df, keys_df.columns[0], "is_held"
        ).where("is_held")

    def _switch(
        self, table: Table, old_folders: list[str], new_folders: list[str]
    ) -> None:
        files = self._files.setdefault(table.full_name, _TableFiles())
        with _listing_lock:
            files.folders, files.version = (
                sorted({*files.folders, *new_folders} - set(old_folders)),
                self.version + 1,
            )
        partition_by_folder = {
            folder: _numbers(folder, [part.name for part in table.partitions])
            for folder in files.folders
        }
        folder_counts = Counter(partition_by_folder.values())
        if to_compact := [
            folder
            for folder, partition in partition_by_folder.items()
            if folder_counts[partition] >= MOST_FOLDERS
        ]:
            self._switch(
                table,
                to_compact,
                self._write(table, self._rows(table, to_compact, attached=False)),
            )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        route: Column | None = None,
        arranged: bool = False,
    ) -> list[str]:
        partition_exprs = {part.name: F.expr(part.sql) for part in table.partitions}
        partition_exprs["route"] = F.lit("kept") if route is None else route
        df = df.withColumns(
            {
                name: expr
                for name, expr in partition_exprs.items()
                if name not in df.columns
            }
        )
        if table.partitions and not arranged:
            df = df.hint("rebalance", *partition_exprs).sortWithinPartitions(
                *partition_exprs, table.partitions[0].column
            )
        folder = f"{table.database}/{table.name}/write={self.version + 1}-x{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*partition_exprs).parquet((self.root / folder).path)
        return self.root.matches(f"{folder}/{'*/' * len(table.partitions)}route=*")


class Store:
    """The operational database, the warehouse and internal job tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, Folder(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the cluster's shared folder for a single run."""
        return cls(spark, create_scratch_folder(spark).path)

    @classmethod
    def scratch_over(cls, spark: SparkSession, data_dir: str) -> Store:
        """Create a scratch store with the input tables in ``data_dir`` attached, without validating them."""
        store = cls.scratch(spark)
        with store.transaction() as transaction:
            for table in INPUT_TABLES:
                transaction.attach(table, table_path(data_dir, table))
        return store

    def snapshot(self) -> Snapshot:
        return Snapshot(self.root)

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an exception."""
        with _writer_locks.setdefault(self.root.absolute(), threading.RLock()):
            transaction = Transaction(self.root)
            yield transaction
            transaction.commit()
