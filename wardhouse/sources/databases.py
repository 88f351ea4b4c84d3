"""Register a store in the Spark catalog as the ``oltp`` and ``dw`` databases, for SQL and catalog browsing tools.

The 17 tables are external and point at the store's files, so registering them copies no data and dropping them
deletes none. They persist in a metastore; with Spark's in-memory catalog, each application must register them
again. They reflect the store's snapshot at registration time.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.text import sql_literal
from wardhouse.operators.frames import union_all
from wardhouse.schema import DATABASE_TABLES, Table
from wardhouse.session import run_concurrently
from wardhouse.sources.store import Snapshot, Store
from wardhouse.sources.visit_buckets import get_current_copy

# A table spans many folders, each registered as one catalog partition. This partition column numbers them.
SEGMENT = "segment"

_OWNERSHIP_MARKER = "Kept by wardhouse"
_PARTITION_BATCH_SIZE = 500
_registration_lock = threading.Lock()


class TableNameConflict(RuntimeError):
    """Raised when the catalog already has a table of the same name that wardhouse does not manage."""


@dataclass(frozen=True)
class CatalogDatabases:
    """The catalog databases of one store. A database name ``prefix`` lets several stores share a catalog."""

    store: Store
    prefix: str = ""

    @classmethod
    @contextmanager
    def scratch(cls, store: Store) -> Iterator[CatalogDatabases]:
        """Register temporary databases under a unique prefix and drop them on exit."""
        databases = cls(store, f"wardhouse_{uuid.uuid4().hex}_")
        try:
            databases.register()
            yield databases
        finally:
            for name in databases.names:
                store.spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")

    @property
    def names(self) -> list[str]:
        return list(
            dict.fromkeys(self.prefix + table.database for table in DATABASE_TABLES)
        )

    def name_of(self, table: Table) -> str:
        return f"`{self.prefix}{table.database}`.{table.name}"

    def read(self, table: Table) -> DataFrame:
        return self.store.spark.table(self.name_of(table)).drop(SEGMENT)

    def create(self, reset: bool = False) -> None:
        """Create missing store tables as empty, then register all tables. ``reset`` also empties existing ones."""
        with self.store.transaction() as transaction:
            if reset:
                transaction.reset(DATABASE_TABLES)
            for table in set(DATABASE_TABLES) - set(transaction.tables()):
                transaction.truncate(table)
        self.register()

    def register(self) -> None:
        """Register all 17 tables at the store's current version. On a name conflict, fail before changing any."""
        spark = self.store.spark
        with _registration_lock:
            for name in filter(
                spark.catalog.tableExists, map(self.name_of, DATABASE_TABLES)
            ):
                if not (spark.catalog.getTable(name).description or "").startswith(
                    _OWNERSHIP_MARKER
                ):
                    raise TableNameConflict(
                        f"{name} exists and is not a store's table; choose a prefix"
                    )
            for name in self.names:
                spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
            snapshot = self.store.snapshot()
            run_concurrently(
                spark,
                [partial(self._register, snapshot, table) for table in DATABASE_TABLES],
            )

    def describe(self) -> DataFrame:
        """Return the column count, partition columns, bucket columns and row count of each catalog table."""
        spark = self.store.spark

        def summarize(database: str, name: str) -> DataFrame:
            columns = [
                column
                for column in spark.catalog.listColumns(f"`{database}`.{name}")
                if column.name != SEGMENT
            ]
            metadata = {
                "database_name": database.removeprefix(self.prefix),
                "table_name": name,
                "column_count": len(columns),
                "partitioned_by": ", ".join(
                    column.name for column in columns if column.isPartition
                ),
                "bucketed_by": ", ".join(
                    column.name for column in columns if column.isBucket
                ),
            }
            metadata_cols = (F.lit(value).alias(key) for key, value in metadata.items())
            return spark.table(f"`{database}`.{name}").select(
                *metadata_cols, F.count("*").alias("row_count")
            )

        tables_df = union_all(
            spark.sql(f"SHOW TABLES IN `{name}`") for name in self.names
        ).where("NOT isTemporary")
        return union_all(
            run_concurrently(
                spark, [partial(summarize, *table[:2]) for table in tables_df.collect()]
            )
        )

    def _register(self, snapshot: Snapshot, table: Table) -> None:
        sql = snapshot.spark.sql
        name = self.name_of(table)
        comment = sql_literal(
            f"{_OWNERSHIP_MARKER}: version {snapshot.version} of {snapshot.root.absolute()}"
        )
        sql(f"DROP TABLE IF EXISTS {name}")
        if bucketed_copy := get_current_copy(snapshot, table):
            sql(
                f"CREATE TABLE {name} ({table.stored_ddl}) {bucketed_copy.layout} COMMENT {comment}"
            )
            return
        if snapshot.is_attached(table):
            *added_paths, src_path = snapshot.locations(table)
            if added_paths:
                raise ValueError(
                    f"{table.name} lies partly in delivered files; load it before registering it"
                )
            sql(
                f"CREATE TABLE {name} ({table.ddl}) USING parquet LOCATION {sql_literal(src_path)} COMMENT {comment}"
            )
            return
        partition_cols = [
            part.name for part in table.partitions if part.name in table.stored_columns
        ]
        location = sql_literal((snapshot.root / table.database / table.name).absolute())
        layout = f"USING parquet PARTITIONED BY ({', '.join([*partition_cols, SEGMENT])}) LOCATION {location}"
        sql(
            f"CREATE TABLE {name} ({table.stored_ddl}, {SEGMENT} int) {layout} COMMENT {comment}"
        )
        partition_specs = [
            f"PARTITION ({''.join(f'{col} = {partition_values[col]}, ' for col in partition_cols)}{SEGMENT} = {segment}) "
            f"LOCATION {sql_literal(path)}"
            for segment, (path, partition_values) in enumerate(
                snapshot.locations(table).items()
            )
        ]
        for start in range(0, len(partition_specs), _PARTITION_BATCH_SIZE):
            sql(
                f"ALTER TABLE {name} ADD {' '.join(partition_specs[start : start + _PARTITION_BATCH_SIZE])}"
            )
        # Without statistics, Spark assumes a partitioned table is huge and never broadcasts it. NOSCAN only lists files.
        sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")
