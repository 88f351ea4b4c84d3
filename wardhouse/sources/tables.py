"""Read the hospital's tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from wardhouse.schema import TABLES_BY_NAME, Table

Reader = Callable[[Table], DataFrame]


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of an input table, the Parquet file or folder ``<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema. No file is opened until an action runs."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_as_delivered(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with the schema inferred from its files, preserving column order and types."""
    return spark.read.parquet(table_path(data_dir, table))


def read_verified(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table after validating its files' schema against the declared schema.

    Load jobs use this because the Parquet reader would silently fill a missing column with nulls.
    """
    actual_types = dict(read_as_delivered(spark, data_dir, table).dtypes)
    mismatches = [
        f"{field.name} should be {field.type} but is {actual_types.get(field.name, 'missing')}"
        for field in table.fields
        if actual_types.get(field.name) != field.type
    ]
    if mismatches:
        raise SchemaMismatch(f"{table.name}: {'; '.join(mismatches)}")
    return read_table(spark, data_dir, table)


def conform_to_schema(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Select and cast columns to match a table's stored schema, followed by any ``extra_columns``.

    A missing column is filled with its default, or with null if it is nullable. Explicit nulls are preserved.
    """
    input_columns = set(df.columns)
    select_exprs = []
    for field in table.stored_fields:
        if field.name not in input_columns and not (field.default or field.nullable):
            raise SchemaMismatch(
                f"{table.name}: {field.name} is required and has no default"
            )
        value = (
            f"`{field.name}`"
            if field.name in input_columns
            else field.default or "NULL"
        )
        select_exprs.append(f"CAST({value} AS {field.type}) AS `{field.name}`")
    return df.selectExpr(*select_exprs, *extra_columns)


class Hospital:
    """A catalog of the operational tables and feeds, loaded lazily on attribute access, as in ``hospital.visit``."""

    def __init__(self, reader: Reader) -> None:
        self.read = cache(reader)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, verify: bool = False
    ) -> Hospital:
        return cls(partial(read_verified if verify else read_table, spark, data_dir))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES_BY_NAME:
            raise AttributeError(name)
        return self.read(TABLES_BY_NAME[name])

    def replacing(self, **tables: DataFrame) -> Hospital:
        """Return a copy of this catalog with the given tables overridden."""
        return Hospital(
            lambda table: (
                tables[table.name] if table.name in tables else self.read(table)
            )
        )
