"""Read row counts and min/max statistics of stored tables from Parquet footers, without scanning rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.schema import Table
from wardhouse.session import run_concurrently, clone_session
from wardhouse.sources.store import Snapshot

# Aggregate pushdown requires the V2 Parquet source, which does not support bucketing, so it runs in a cloned session.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def read_footer_stats(
    snapshot: Snapshot, table: Table, *min_max_exprs: Column
) -> DataFrame:
    """Return one row with the table's ``row_count`` and the given min/max of non-nullable numeric or date columns.

    Collect the result before combining it with other DataFrames, whose session would plan it as a full scan.
    Attached source files may lack statistics, so they are scanned if ``min_max_exprs`` are given.
    """
    agg_exprs = F.count("*").alias("row_count"), *min_max_exprs
    if snapshot.is_blank(table) or (min_max_exprs and snapshot.is_attached(table)):
        return snapshot.read(table).agg(*agg_exprs)
    reader = clone_session(snapshot.spark, _AGGREGATE_PUSHDOWN_CONF).read.schema(
        table.ddl
    )
    return reader.parquet(*snapshot.locations(table), recursiveFileLookup=True).agg(
        *agg_exprs
    )


def count_rows(snapshot: Snapshot, tables: Sequence[Table]) -> list[int]:
    """Return the exact row count of each table."""

    def count(table: Table) -> int:
        return read_footer_stats(snapshot, table).collect()[0].row_count or 0

    return run_concurrently(snapshot.spark, [partial(count, table) for table in tables])
