"""Table and column metadata, row counts and column profiling."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.numbers import zero_if_null, sum_columns
from wardhouse.operators.bitmaps import bit_mask, block_index
from wardhouse.operators.frames import create_literal_df, union_all
from wardhouse.schema import Field, Table
from wardhouse.session import run_concurrently
from wardhouse.sources.footers import count_rows, read_footer_stats
from wardhouse.sources.store import Snapshot
from wardhouse.sources.tables import Reader


def get_row_counts(snapshot: Snapshot, tables: Sequence[Table]) -> DataFrame:
    """Return the exact row count of each given table, read from its file footers."""
    counts = zip(tables, count_rows(snapshot, tables), strict=True)
    rows = (
        {"database_name": table.database, "table_name": table.name, "row_count": count}
        for table, count in counts
    )
    return create_literal_df(
        snapshot.spark,
        rows,
        "database_name string, table_name string, row_count bigint",
    )


def get_table_stats(snapshot: Snapshot, tables: Sequence[Table]) -> DataFrame:
    """Return each table's row count and the min/max of its numeric id and first date column, using only file footers."""

    def collect_stats(table: Table) -> dict:
        fields_by_role = {
            "id": table.fields[0],
            "date": next(
                (field for field in table.fields if field.type == "date"), None
            ),
        }
        min_max_exprs = (
            agg_func(field.name).alias(f"{prefix}_{role}")
            for role, field in fields_by_role.items()
            if field and field.type != "string"
            for prefix, agg_func in (("first", F.min), ("last", F.max))
        )
        stats = (
            read_footer_stats(snapshot, table, *min_max_exprs)
            .fillna({"row_count": 0})
            .collect()[0]
            .asDict()
        )
        date_strings = {
            name: str(value) for name, value in stats.items() if isinstance(value, date)
        }
        return {"table_name": table.name} | stats | date_strings

    ddl = "table_name string, row_count bigint, first_id bigint, last_id bigint, first_date date, last_date date"
    return create_literal_df(
        snapshot.spark,
        run_concurrently(
            snapshot.spark, [partial(collect_stats, table) for table in tables]
        ),
        ddl,
    )


def list_tables(snapshot: Snapshot) -> DataFrame:
    """Return row counts per stored table, with database subtotals and a grand total as null-named rollup rows."""
    return (
        get_row_counts(snapshot, snapshot.tables())
        .rollup("database_name", "table_name")
        .agg(F.count("*").alias("table_count"), *sum_columns("row_count"))
        .orderBy("database_name", "table_name")
    )


def search_tables(snapshot: Snapshot, text: str) -> DataFrame:
    """Return the tables whose name or any column name contains ``text``, with row counts and totals.

    The search is case-insensitive and ignores surrounding whitespace. Only matching tables are counted.
    """
    search_term = text.strip().lower()
    names_by_table = {
        table: (table.name, *table.stored_columns) for table in snapshot.tables()
    }
    matching_tables = [
        table
        for table in names_by_table
        if any(search_term in name for name in names_by_table[table])
    ]
    # Both windows are small: the input has only one row per table.
    database_window = Window.partitionBy("database_name")
    global_window = Window.partitionBy()
    return get_row_counts(snapshot, matching_tables).withColumns(
        {
            "database_tables": F.count("*").over(database_window),
            "database_rows": F.sum("row_count").over(database_window),
            "total_rows": F.sum("row_count").over(global_window),
        }
    )


def _get_key_type(table: Table, field: Field) -> str:
    """Return the information schema key type: PRI (primary), UNI (unique), MUL (foreign) or an empty string."""
    if field.name in table.primary_key:
        return "PRI"
    if field.name in table.unique:
        return "UNI"
    return "MUL" if field.parent else ""


def list_columns(
    spark: SparkSession, read_table: Reader, tables: Sequence[Table]
) -> DataFrame:
    """Return each column's position and data type as read, with its declared nullability and key type.

    Columns missing from the declared schema are reported as nullable non-key columns.
    """
    column_metadata = []
    for table, df in zip(
        tables,
        run_concurrently(spark, [partial(read_table, table) for table in tables]),
        strict=True,
    ):
        fields_by_name = {
            name: Field(name, dtype, nullable=True) for name, dtype in df.dtypes
        }
        fields_by_name |= {field.name: field for field in table.stored_fields}
        column_metadata += [
            {
                "table_name": table.name,
                "column_name": name,
                "position": position,
                "column_type": dtype,
                "is_nullable": fields_by_name[name].nullable,
                "column_key": _get_key_type(table, fields_by_name[name]),
                "column_count": len(df.columns),
            }
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        ]
    return create_literal_df(
        spark,
        column_metadata,
        "table_name string, column_name string, position int, column_type string, is_nullable boolean, "
        "column_key string, column_count int",
    )


def profile_columns(read_table: Reader, tables: Sequence[Table]) -> DataFrame:
    """Return row, null and exact distinct counts per column. Empty tables return zeros.

    High-cardinality id columns are packed into bitmaps so that adjacent ids are combined before the shuffle.
    """

    def profile_table(table: Table) -> DataFrame:
        # One grouping set per column preserves each column's data type through the shuffle.
        column_name = F.coalesce(
            *(F.when(F.grouping(column) == 0, column) for column in table.columns)
        )
        mask_cols = {
            field.name: f"_bit_{field.name}"
            for field in table.fields
            if field.type == "bigint"
        }
        bit_counts = (
            F.when(F.grouping(column) == 0, F.bit_count(F.bit_or(mask_col)))
            for column, mask_col in mask_cols.items()
        )
        value_counts_df = (
            read_table(table)
            .withColumns(
                {mask_col: bit_mask(column) for column, mask_col in mask_cols.items()}
            )
            .withColumns({column: block_index(column) for column in mask_cols})
            .groupingSets([[column] for column in table.columns], *table.columns)
            .agg(
                column_name.alias("column_name"),
                F.count("*").alias("occurrences"),
                F.coalesce(*bit_counts, F.lit(1)).alias("members"),
            )
            .select(
                "column_name",
                "occurrences",
                "members",
                _all_null(table.columns).alias("is_null"),
            )
        )
        column_names_df = create_literal_df(
            value_counts_df.sparkSession,
            ({"column_name": c} for c in table.columns),
            "column_name string",
        )
        return union_all([value_counts_df, column_names_df]).withColumn(
            "table_name", F.lit(table.name)
        )

    return (
        union_all(map(profile_table, tables))
        .groupBy("table_name", "column_name")
        .agg(
            zero_if_null(F.sum("occurrences")).alias("row_count"),
            zero_if_null(F.sum(F.when(F.col("is_null"), F.col("occurrences")))).alias(
                "null_count"
            ),
            zero_if_null(F.sum(F.when(~F.col("is_null"), F.col("members")))).alias(
                "distinct_count"
            ),
        )
    )


def _all_null(columns: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"`{column}` IS NULL" for column in columns))
