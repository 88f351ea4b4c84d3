"""Salted joins for skewed data, where a few hot keys have too many rows for a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.frames import match

SALT_BUCKET_COLUMN = "_lane"

_MAX_HOT_KEYS = 1000
_SALT_BUCKETS_PER_PARTITION = 2
_MIN_ROWS_PER_SALT_BUCKET = 32


@dataclass(frozen=True)
class HotKeySalting:
    """Spreads each hot key's rows across salt buckets by ``salt``. ``counts`` maps a key's hash to its bucket count.

    A bucket holds about half a shuffle partition's share of the rows. The lookup table's rows for a hot key are
    replicated to every bucket, so replication scales with the partition count rather than the data volume.
    Salting affects only partitioning, never the join result, and is deterministic across task retries.
    """

    keys: Sequence[str]
    salt: str
    counts: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], salt: str) -> HotKeySalting:
        """Detect hot keys, including null, in one scan of ``keys`` using a bounded-size top-k sketch.

        A key that the sketch misses accounts for at most about 0.1% of the rows and gets a single bucket.
        """
        top_k_expr = f"approx_top_k(key, {_MAX_HOT_KEYS}, {3 * _MAX_HOT_KEYS})"
        total_rows, frequent_keys = (
            df.select(F.xxhash64(*keys).alias("key"))
            .selectExpr("count(*)", top_k_expr)
            .first()
        )
        num_buckets = _SALT_BUCKETS_PER_PARTITION * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        rows_per_bucket = max(total_rows / num_buckets, _MIN_ROWS_PER_SALT_BUCKET)
        return cls(
            keys,
            salt,
            {
                key_hash: math.ceil(row_count / rows_per_bucket)
                for key_hash, row_count in frequent_keys
                if row_count > rows_per_bucket
            },
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets, stored in ``SALT_BUCKET_COLUMN``."""
        return df.withColumn(
            SALT_BUCKET_COLUMN,
            F.pmod(F.hash(self.salt), self._count()) if self.counts else F.lit(0),
        )

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key. Key types must match those of the salted DataFrame."""
        return lookup.withColumn(
            SALT_BUCKET_COLUMN,
            (
                F.explode(F.sequence(F.lit(0), self._count() - 1))
                if self.counts
                else F.lit(0)
            ),
        )

    def match(
        self, df: DataFrame, lookup: DataFrame, *extra_keys: str, how: str = "inner"
    ) -> DataFrame:
        """Run a salted, null-safe join against a ``lookup`` with few rows per key. Right and full joins are unsupported."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a {how} join would return the copies that lanes make")
        return match(
            self.deal(df),
            self.copy(lookup),
            [*self.keys, *extra_keys, SALT_BUCKET_COLUMN],
            how,
        ).drop(SALT_BUCKET_COLUMN)

    def _count(self) -> Column:
        """Return the bucket count for each row's key. The ``IN`` check lets non-hot keys skip the map lookup."""
        hash_expr = f"xxhash64({', '.join(self.keys)})"
        hot_key_hashes = ", ".join(f"{key_hash}L" for key_hash in self.counts)
        map_entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.counts.items()
        )
        return F.expr(
            f"if({hash_expr} IN ({hot_key_hashes}), map({map_entries})[{hash_expr}], 1)"
        )
