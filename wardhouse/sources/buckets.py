"""Read and write bucketed Parquet folders, which Spark can join and group by the bucket key without a shuffle.

Spark keeps bucketing metadata only in the catalog. The tables created here are external, so dropping them leaves
the files in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardhouse.functions.text import sql_literal
from wardhouse.sources.folder import Folder


def write_bucketed(
    df: DataFrame, folder: Folder, num_buckets: int, keys: Sequence[str]
) -> DataFrame:
    """Write ``df`` to a new folder, bucketed and sorted by ``keys``, and return a DataFrame over the result.

    Each task writes one file for every bucket it has rows for, so repartition by ``keys`` first
    unless each task holds only a few keys.
    """
    table_name = f"wardhouse_{uuid.uuid4().hex}"
    df.write.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(
        table_name, "parquet", path=folder.absolute()
    )
    return _read_and_drop_table(df.sparkSession, table_name)


def read_bucketed(
    ddl: str, folder: Folder, num_buckets: int, keys: Sequence[str]
) -> DataFrame:
    """Read a folder written by ``write_bucketed`` in any session. The bucket count and keys must match the write."""
    table_name = f"wardhouse_{uuid.uuid4().hex}"
    folder.spark.sql(
        f"CREATE TABLE {table_name} ({ddl}) {bucketed_table_clauses(folder, num_buckets, keys)}"
    )
    return _read_and_drop_table(folder.spark, table_name)


def bucketed_table_clauses(
    folder: Folder, num_buckets: int, keys: Sequence[str]
) -> str:
    """Return the ``CREATE TABLE`` clauses for an external table over a bucketed folder."""
    cols = ", ".join(keys)
    location = sql_literal(folder.absolute())
    return f"USING parquet CLUSTERED BY ({cols}) SORTED BY ({cols}) INTO {num_buckets} BUCKETS LOCATION {location}"


def _read_and_drop_table(spark: SparkSession, table_name: str) -> DataFrame:
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
