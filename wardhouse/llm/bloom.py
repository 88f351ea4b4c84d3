"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) as a DataFrame, built and probed with column expressions.

Each value hashes to one block of eight 64-bit words and sets one bit per word, so a probe reads a single row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.frames import MOST_BROADCAST_ROWS, union_all
from wardhouse.session import create_scratch_folder, written

_WORDS_PER_BLOCK = 8


@dataclass(frozen=True)
class BlockedBloomFilter:
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, column: str, bits_per_value: int = 16
    ) -> BlockedBloomFilter:
        """Build a filter from one column. The default 16 bits per value gives a false positive rate of about 0.1%."""
        n_blocks = max(
            1, math.ceil(df.count() * bits_per_value / (64 * _WORDS_PER_BLOCK))
        )
        one = F.lit(1).cast("long")
        words = F.array(
            *(
                F.bit_or(F.call_function("shiftleft", one, bit))
                for bit in _bits(F.col(column))
            )
        )
        blocks_df = df.groupBy(_block(F.col(column), n_blocks).alias("block")).agg(
            words.alias("words")
        )
        return cls(
            written(
                blocks_df.orderBy("block")
                if n_blocks > MOST_BROADCAST_ROWS
                else blocks_df
            ),
            n_blocks,
        )

    def probe(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false only where ``column`` is definitely not in the filter.

        The filter is broadcast one slice at a time, each of up to ``MOST_BROADCAST_ROWS`` blocks. If there are several
        slices, the input is first written partitioned by slice, so each row joins only one slice, without a shuffle.
        """
        if self.n_blocks <= MOST_BROADCAST_ROWS:
            return written(self._probed(df, self.blocks, column, output_col))
        block = _block(F.col(column), self.n_blocks)
        partition_col = f"{output_col}_from"
        partitioned_df = df.withColumn(
            partition_col, block - block % MOST_BROADCAST_ROWS
        )
        path = create_scratch_folder(df.sparkSession).path
        partitioned_df.write.parquet(path, "append", partitionBy=partition_col)
        partitioned_df = df.sparkSession.read.schema(partitioned_df.schema).parquet(
            path
        )

        def probe_slice(start: int) -> DataFrame:
            blocks_df = self.blocks.where(
                F.col("block").between(start, start + MOST_BROADCAST_ROWS - 1)
            )
            return written(
                self._probed(
                    partitioned_df.where(F.col(partition_col) == start).drop(
                        partition_col
                    ),
                    blocks_df,
                    column,
                    output_col,
                )
            )

        return union_all(map(probe_slice, range(0, self.n_blocks, MOST_BROADCAST_ROWS)))

    def _probed(
        self, df: DataFrame, blocks_df: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        blocks_df = F.broadcast(blocks_df.toDF(f"{output_col}_block", output_col))
        joined_df = df.join(
            blocks_df,
            _block(df[column], self.n_blocks) == blocks_df[f"{output_col}_block"],
            "left",
        )
        bit_checks = (
            F.bit_get(F.col(output_col)[word], bit) == 1
            for word, bit in enumerate(_bits(F.col(column)))
        )
        return joined_df.withColumn(
            output_col, F.coalesce(reduce(and_, bit_checks), F.lit(False))
        ).drop(f"{output_col}_block")


def _block(value: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(n_blocks))


def _bits(value: Column) -> list[Column]:
    hashed = F.xxhash64(F.lit("bits"), value)
    return [
        F.shiftright(hashed, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS_PER_BLOCK)
    ]
