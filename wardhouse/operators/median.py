"""Exact per-key median without sorting or collecting all of a key's values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.numbers import sum_columns, integer_divide
from wardhouse.operators.frames import match


def exact_median(
    df: DataFrame, key_col: str, value_col: str, bucket_width: int
) -> DataFrame:
    """Compute the ``median`` of a decimal column per key, averaging the two middle values for an even count.

    Equal values are pre-aggregated into counts before the shuffle. A coarse histogram of those counts
    locates the buckets containing the middle ranks, and only their values are sorted. A task processes one
    row per bucket of a key, then one row per distinct value in a bucket; the column's type bounds both.
    """
    bucket = F.floor(F.col(value_col).cast("double") / bucket_width)
    value_counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(key_col, value_col)
        .count()
        .withColumn("bucket", bucket)
    )
    contains_rank = (F.col("below") < F.col("rank")) & (
        F.col("rank") <= F.col("below") + F.col("count")
    )

    key_window = Window.partitionBy(key_col)
    middle_ranks = F.array(
        integer_divide(F.col("size") + 1, 2), integer_divide(F.col("size") + 2, 2)
    )
    middle_buckets = (
        value_counts.groupBy(key_col, "bucket")
        .agg(*sum_columns("count"))
        .withColumn("size", F.sum("count").over(key_window))
        .withColumn(
            "below", F.sum("count").over(key_window.orderBy("bucket")) - F.col("count")
        )
        .select("*", F.posexplode(middle_ranks).alias("side", "rank"))
        .where(contains_rank)
        .select(
            key_col, "bucket", "side", (F.col("rank") - F.col("below")).alias("rank")
        )
    )

    bucket_window = Window.partitionBy(key_col, "side").orderBy(value_col)
    return (
        match(value_counts, middle_buckets, [key_col, "bucket"])
        .withColumn("below", F.sum("count").over(bucket_window) - F.col("count"))
        .where(contains_rank)
        .groupBy(key_col)
        .agg(F.avg(value_col).alias("median"))
    )
