"""Helpers for creating, unioning, joining and ranking DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.session import checkpoint

# Assumes narrow rows of a few numeric columns; this many take tens of megabytes on an executor.
MOST_BROADCAST_ROWS = 500_000


def create_literal_df(spark: SparkSession, rows: Iterable[dict], ddl: str) -> DataFrame:
    """Embed a few literal rows in the query plan. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.sql("SELECT 1").select(
        F.inline(F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{ddl}>>"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def match(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in a ``groupBy``.

    Also use this to join per-key aggregates back to their rows. A plain join would reuse the aggregates'
    partitioning, which prevents adaptive query execution from splitting a skewed key. This join reshuffles
    the aggregates, so Spark can measure them and then broadcast or split them according to their size.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def is_small(rows: DataFrame, weight: int = 1) -> bool:
    """Return whether ``rows`` is small enough to broadcast, counting each row as ``weight`` narrow rows."""
    return rows.count() * weight <= MOST_BROADCAST_ROWS


def join_side(rows: DataFrame) -> DataFrame:
    """Add a join hint to a narrow stored table: broadcast if its row count is small, otherwise sort-merge.

    Spark would estimate the size from the files, where millions of ids compress to a few megabytes.
    """
    return F.broadcast(rows) if is_small(rows) else rows.hint("merge")


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup DataFrame and add a broadcast hint if it is small enough."""
    checkpointed = checkpoint(rows)
    return F.broadcast(checkpointed) if is_small(checkpointed) else checkpointed


def select_join_keys(batch: DataFrame, *columns: Column | str) -> DataFrame:
    """Select a batch's numeric keys for filtering a large table with a semi join.

    This triggers a count of the batch. The keys of a small batch are broadcast, so the table is filtered
    during the scan and never shuffled. The keys of a large batch go through a regular shuffle join.
    """
    keys = batch.select(*columns)
    return F.broadcast(keys) if is_small(keys) else keys.distinct()


def explode_cases(cases: Iterable[tuple[Column, Column]]) -> Column:
    """Return a generator expression that emits one row per ``(condition, struct)`` whose condition is true."""
    return F.inline(
        F.concat(
            *(
                F.when(condition, F.array(row)).otherwise(F.array())
                for condition, row in cases
            )
        )
    )


def repartition_by_step(
    rows: DataFrame, step: Column, num_steps: int, *salt_cols: str
) -> DataFrame:
    """Range-partition rows by a zero-based ``step``, giving each step an equal share of the partitions.

    Unlike a sort, this does not sample its input and so avoids computing it twice. Rows within a step are
    distributed by ``salt_cols``. Null and negative steps go to the first partition, and steps of
    ``num_steps`` or more go to the last.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.floor(
        (
            step.cast("long") * num_partitions
            + F.pmod(F.xxhash64(*salt_cols), F.lit(num_partitions))
        )
        / num_steps
    )
    return rows.repartitionById(
        num_partitions,
        F.least(F.greatest(partition_id, F.lit(0)), F.lit(num_partitions - 1)).cast(
            "int"
        ),
    )


def top(rows: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the top ``count`` rows with a 1-based ``position``. Each task emits only its local top rows."""
    top_rows = (
        rows.orderBy(*order).limit(count).coalesce(1).sortWithinPartitions(*order)
    )
    return top_rows.withColumn(
        "position", (F.monotonically_increasing_id() + 1).cast("int")
    )
