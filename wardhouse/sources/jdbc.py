"""Parallel JDBC reads and idempotent writes for relational database tables.

Spark may retry a task after it has committed, so tasks never write directly to a target table. They load a staging
table, which the database merges into the target by key, in batches small enough for its transaction log. Any part
of a write can therefore be retried without creating duplicates.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cache
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.schema import Table
from wardhouse.session import checkpoint
from wardhouse.sources.statements import ATTEMPT, SLICE, Statements
from wardhouse.sources.tables import Reader

ROWS_PER_TRANSACTION = 100_000
SETTINGS_PREFIX = "spark.wardhouse.jdbc."
_FETCH_SIZE = "10000"
_PROBES_PER_CONNECTION = 4

# Inclusive lower and upper bounds of an id range.
KeyRange = tuple[int, int]


@dataclass(frozen=True)
class JdbcDatabase:
    """A database connection, configured with Spark JDBC options such as ``url``, ``user`` and ``password``.

    ``numPartitions`` sets the number of concurrent connections and defaults to one per core.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> JdbcDatabase:
        """Create an instance from the session's ``spark.wardhouse.jdbc.*`` settings."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise LookupError(
                f"set {SETTINGS_PREFIX}url to the address of the database"
            )
        return cls(spark, options)

    @property
    def _properties(self) -> dict[str, str]:
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        return {
            "fetchsize": _FETCH_SIZE,
            "batchsize": _FETCH_SIZE,
            "numPartitions": parallelism,
            **self.options,
        }

    def insert(self, table: Table, df: DataFrame) -> int:
        """Insert rows with new primary keys, creating the table if needed, and return the number inserted.

        Rows are deduplicated by primary key, using the database's comparison rules.
        """
        statements = self._statements(table)
        if not self._has(table.name):
            self._run(statements.create())
        return self._merge(statements, df.select(*table.columns), Statements.insert)

    def update(self, table: Table, df: DataFrame) -> int:
        """Update the rows that match ``df`` on the primary key, and return the number updated."""
        return self._merge(
            self._statements(table), df.select(*table.columns), Statements.update
        )

    def delete(self, table: Table, df: DataFrame) -> int:
        """Delete the rows that match ``df`` on the primary key, and return the number deleted."""
        return self._merge(
            self._statements(table), df.select(*table.primary_key), Statements.delete
        )

    def refill(self, tables: Sequence[Table], reader: Reader) -> None:
        """Fully refresh ``tables``, ordered parents first, with the rows from ``reader`` and recreate their keys.

        Data is loaded into shadow tables, where row counts and foreign keys are validated, while queries continue
        against the old tables. One transaction then swaps them in. A failed run leaves the targets unchanged, and
        the next run drops its leftovers. On databases that auto-commit DDL, such as MySQL, the tables are briefly
        missing. Grants and indexes added manually to the old tables are lost.
        """
        shadows = {table: f"wardhouse_next_{table.name}" for table in tables}
        for table, name in shadows.items():
            statements = self._statements(table, name)
            df = reader(table).select(*table.columns)
            self._run(*self._dropping([name]), statements.create())
            self._merge(statements, df, Statements.insert)
            if (actual := self._count(name)) != (expected := df.count()):
                raise RuntimeError(
                    f"the database's {table.name} would hold {actual} rows instead of {expected}"
                )
            for key in table.foreign_keys:
                if orphans := self._count(
                    statements.orphans(key, shadows.get(key.parent, key.parent.name))
                ):
                    raise RuntimeError(
                        f"{orphans} rows of {table.name} have a {key.name} that {key.parent.name} lacks"
                    )
        self._run(
            *self._dropping([table.name for table in reversed(tables)]),
            *(self._renaming(name, table.name) for table, name in shadows.items()),
            *(
                self._statements(table).add_reference(key)
                for table in tables
                for key in table.foreign_keys
            ),
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, range-partitioned across connections if its id is an integer.

        The ranges are contiguous and the first and last are unbounded, so every row is read exactly once.
        """
        predicates = None
        if table.fields[0].type in ("int", "bigint"):
            key = self._quoted_id(table)
            if bounds := self._even_cuts(table, key):
                inner = (
                    f"{key} >= {low} AND {key} < {high}"
                    for low, high in pairwise(bounds)
                )
                predicates = [
                    f"{key} < {bounds[0]} OR {key} IS NULL",
                    *inner,
                    f"{key} >= {bounds[-1]}",
                ]
        return self._load(table.name, predicates, customSchema=table.ddl).select(
            *table.columns
        )

    def _load(
        self, source: str, predicates: list[str] | None = None, **options: str
    ) -> DataFrame:
        properties = {**self._properties, **options}
        return self.spark.read.jdbc(
            self.options["url"], source, predicates=predicates, properties=properties
        )

    @property
    def _jdbc(self):
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    @property
    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )

    def _options_for(self, name: str):
        properties = self.spark._jvm.PythonUtils.toScalaMap(self._properties)
        return self._jdbc.JdbcOptionsInWrite(self.options["url"], name, properties)

    def _connect(self):
        """Open a connection with the same connection factory that Spark tasks use."""
        return self._dialect.createConnectionFactory(self._options_for("any")).apply(-1)

    def _statements(self, table: Table, name: str | None = None) -> Statements:
        """Return a SQL builder for ``table`` using the dialect's type mapping. ``name`` overrides the table name."""
        dialect = self._dialect
        data_type = self.spark._jvm.org.apache.spark.sql.types.DataType

        def to_db_type(ddl_type: str) -> str:
            return self._jdbc.JdbcUtils.getJdbcType(
                data_type.fromDDL(ddl_type), dialect
            ).databaseTypeDefinition()

        return Statements(
            table, name or table.name, cache(dialect.quoteIdentifier), cache(to_db_type)
        )

    def _run(self, *statements: str) -> int:
        """Execute statements in one transaction and return the number of affected rows."""
        with closing(self._connect()) as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                affected_rows = sum(
                    jdbc_statement.executeUpdate(statement) for statement in statements
                )
                connection.commit()
                return affected_rows
            finally:
                connection.rollback()

    def _has(self, name: str) -> bool:
        with closing(self._connect()) as connection:
            return self._jdbc.JdbcUtils.tableExists(connection, self._options_for(name))

    def _count(self, source: str) -> int:
        with closing(self._connect()) as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            result_set = jdbc_statement.executeQuery(f"SELECT COUNT(*) FROM {source}")
            result_set.next()
            return result_set.getLong(1)

    def _dropping(self, names: Sequence[str]) -> list[str]:
        return [f"DROP TABLE {name}" for name in names if self._has(name)]

    def _renaming(self, *names: str) -> str:
        """Build a table rename statement. The dialect quotes both names, so match the case of unquoted identifiers."""
        with closing(self._connect()) as connection:
            fold_case = (
                str.upper
                if connection.getMetaData().storesUpperCaseIdentifiers()
                else str
            )
        jvm = self.spark._jvm
        empty_namespace = self.spark.sparkContext._gateway.new_array(jvm.String, 0)
        identifier = jvm.org.apache.spark.sql.connector.catalog.Identifier
        return self._dialect.renameTable(
            *(identifier.of(empty_namespace, fold_case(name)) for name in names)
        )

    def _merge(
        self,
        statements: Statements,
        df: DataFrame,
        step: Callable[[Statements, str, int], str],
    ) -> int:
        """Stage ``df`` in slices range-partitioned by key, and run ``step`` on each in its own transaction."""
        if not (row_count := df.count()):
            return 0
        key = statements.table.primary_key
        num_batches = row_count // int(_FETCH_SIZE) + 1
        num_slices = max(
            -(-row_count // ROWS_PER_TRANSACTION),
            min(num_batches, int(self._properties["numPartitions"])),
        )
        sorted_df = df.repartitionByRange(num_slices, *key).sortWithinPartitions(*key)
        sliced_df = checkpoint(sorted_df.withColumn(SLICE.name, F.spark_partition_id()))
        with self._staging(statements, df.columns) as staging_table:
            self._send(sliced_df, staging_table)
            return sum(
                self._run(step(statements, staging_table, slice_id))
                for slice_id in range(num_slices)
            )

    @contextmanager
    def _staging(self, statements: Statements, columns: Sequence[str]) -> Iterator[str]:
        name = f"wardhouse_stage_{uuid.uuid4().hex[:12]}"
        self._run(statements.create_staging(name, columns))
        try:
            yield name
        finally:
            self._run(f"DROP TABLE {name}")

    def _send(self, df: DataFrame, staging_table: str) -> None:
        # Spark's built-in random functions would produce the same values when a task is retried.
        attempt = F.xxhash64(
            F.java_method(F.lit("java.util.UUID"), F.lit("randomUUID"))
        )
        df.withColumn(ATTEMPT.name, attempt).write.jdbc(
            self.options["url"], staging_table, "append", self._properties
        )

    def _quoted_id(self, table: Table) -> str:
        """Return the id column name with the database's casing and quoting."""
        db_columns = {
            column.lower(): column for column in self._load(table.name).columns
        }
        return self._dialect.quoteIdentifier(db_columns.get(table.id, table.id))

    def _even_cuts(self, table: Table, key: str) -> list[int]:
        """Return partition boundaries that split the populated id ranges evenly across connections."""
        num_partitions = int(self._properties["numPartitions"])
        key_ranges = self._stretches(table, key, num_partitions)
        stride = sum(map(_range_size, key_ranges)) // num_partitions + 1
        bounds, offset = [], 0
        for low, high in key_ranges:
            bounds += range(low + (len(bounds) + 1) * stride - offset, high + 1, stride)
            offset += _range_size((low, high))
        return bounds

    def _stretches(self, table: Table, key: str, num_partitions: int) -> list[KeyRange]:
        """Find the populated id ranges, excluding large gaps that would skew nearly all rows into one partition.

        Repeatedly bisects the widest range and trims both halves to their actual min and max, until no range is
        much wider than the partition stride. The database answers each probe query from the key's index.
        """

        def probe(*specs: tuple[str, str]) -> list[int]:
            query = " UNION ALL ".join(
                f"SELECT {agg}({key}) AS id FROM {table.name} {where}"
                for agg, where in specs
            )
            return sorted(
                int(value)
                for (value,) in self._load(f"({query}) probed").collect()
                if value is not None
            )

        min_max = probe(("MIN", ""), ("MAX", ""))
        key_ranges = [tuple(min_max)] if min_max else []
        while key_ranges and len(key_ranges) < num_partitions * _PROBES_PER_CONNECTION:
            low, high = widest = max(key_ranges, key=_range_size)
            if low == high or _range_size(widest) * num_partitions <= 3 * sum(
                map(_range_size, key_ranges)
            ):
                break
            midpoint = (low + high) // 2
            left_max, right_min = probe(
                ("MAX", f"WHERE {key} <= {midpoint}"),
                ("MIN", f"WHERE {key} > {midpoint}"),
            )
            key_ranges.remove(widest)
            key_ranges += [(low, left_max), (right_min, high)]
        return sorted(key_ranges)


def _range_size(stretch: KeyRange) -> int:
    low, high = stretch
    return high - low + 1
