"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wardhouse.schema import DELIVERED_TABLES
from wardhouse.sources.tables import table_path


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in DELIVERED_TABLES:
            path = Path(table_path(data_dir, table))
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        return conn.sql(sql).to_arrow_table()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_sorted(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted by non-float columns and then float columns, with nulls first."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    sort_keys = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return collect_tuples(
        table.sort_by(
            [(field.name, "ascending") for field in sort_keys],
            null_placement="at_start",
        )
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted


def assert_same_rows(found: DataFrame | pa.Table, wanted: DataFrame | pa.Table) -> None:
    """Assert that columns and rows are equal, ignoring row order and floating-point rounding error."""
    found, wanted = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (found, wanted)
    )
    assert (
        found.column_names == wanted.column_names
    ), f"{found.column_names} != {wanted.column_names}"
    assert (
        found.num_rows == wanted.num_rows
    ), f"{found.num_rows} rows instead of {wanted.num_rows}"
    for found_row, wanted_row in zip(
        collect_sorted(found), collect_sorted(wanted), strict=True
    ):
        assert all(
            map(_values_match, found_row, wanted_row)
        ), f"{found_row} != {wanted_row}"
