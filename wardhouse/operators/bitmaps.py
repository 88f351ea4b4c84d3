"""Exact id sets as sparse bitmaps of 64-bit words, which can be stored, merged, intersected and counted.

The row with ``block`` b encodes ids 64b to 64b + 63 in its ``bits`` column, and empty blocks are omitted. A set
therefore never has more rows than ids, and dense ids need 64 times fewer. Merging is a bitwise OR, which allows
partial aggregation before the shuffle, and blocks distribute even the largest set across all tasks. Spark's built-in
bitmap functions use 4 KB per block, too much for small sets such as the patients one doctor sees in a month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.numbers import zero_if_null


def block_index(id_col: str) -> Column:
    return F.shiftright(F.col(id_col).cast("long"), 6)


def bit_mask(id_col: str) -> Column:
    """Return a 64-bit mask with only the id's bit set, relative to its block."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.col(id_col).cast("long").bitwiseAND(63).cast("int"),
    )


def build_bitmaps(
    df: DataFrame, keys: Sequence[str], id_col: str, *extra_aggs: Column
) -> DataFrame:
    """Build a bitmap of the non-null ``id_col`` values per group of ``keys``, computing ``extra_aggs`` per block."""
    blocks = df.where(F.col(id_col).isNotNull()).groupBy(
        *keys, block_index(id_col).alias("block")
    )
    return blocks.agg(F.bit_or(bit_mask(id_col)).alias("bits"), *extra_aggs)


def union(condition: Column | None = None) -> Column:
    """Aggregate the bitmaps of one block with a bitwise OR, optionally only for rows matching ``condition``."""
    return zero_if_null(
        F.bit_or("bits" if condition is None else F.when(condition, F.col("bits")))
    )


def bitmap_and_not(bits: Column, other_bits: Column) -> Column:
    """Return the bits set in ``bits`` but not in ``other_bits``, treating a null ``other_bits`` as empty."""
    return bits.bitwiseAND(F.bitwise_not(zero_if_null(other_bits)))


def size(bits: Column) -> Column:
    """Aggregate the bitmaps of distinct blocks into their total cardinality."""
    return zero_if_null(F.sum(F.bit_count(bits)))
