"""Helpers for broadcasting queries or benchmark items to executors in size-bounded blocks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.tasks import stage_to_storage
from wardhouse.operators.ordered import OrderedGroups, sum_of

T = TypeVar("T")

# Added to each item's text size so that the number of items per block is bounded even when they are very short.
_ITEM_OVERHEAD_BYTES = 32


def iter_item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield ids and texts of distinct items with non-null text, in blocks of at most ``block_bytes`` plus one item."""
    items = (
        items.select(F.col("item_id").cast("long"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    global_order = OrderedGroups.of(
        items.withColumn("block", F.lit(0)), ["block"], ["item_id", "text"]
    )
    with_offsets = global_order.before(
        earlier=sum_of(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)
    ).rows
    items = stage_to_storage(
        with_offsets.withColumn("block", F.floor(F.col("earlier") / block_bytes))
    )
    for block in sorted(items.agg(F.collect_set("block")).first()[0]):
        ids, texts = (
            items.where(F.col("block") == block)
            .select("item_id", "text")
            .toArrow()
            .columns
        )
        yield ids.combine_chunks(), texts.combine_chunks()


@contextmanager
def lent(spark: SparkSession, value: T) -> Iterator[Broadcast[T]]:
    """Broadcast a value for the duration of a ``with`` block and destroy the broadcast on exit."""
    value_bc = spark.sparkContext.broadcast(value)
    try:
        yield value_bc
    finally:
        value_bc.destroy()
