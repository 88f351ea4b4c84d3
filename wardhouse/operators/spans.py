"""As-of join: match each dated row to the validity intervals (spans) of its key that contain that date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.frames import union_all

VALID_FROM = "valid_from"
VALID_UNTIL = "valid_until"

# A hot key's rows are salted by week across this many buckets.
NUM_SALT_BUCKETS = 128
BUSY_ROWS = 2000
_MAX_HOT_KEYS = 1000


def busy_keys(key: str, *tables: DataFrame) -> list:
    """Return the hot keys in ``tables`` that are worth salting, using a top-k sketch that avoids shuffling the rows.

    The result affects only the join strategy, never the join output. A key that the sketch misses
    accounts for at most about 0.1% of the rows and is joined without salting.
    """
    keys = union_all(table.select(key) for table in tables).dropna()
    frequent_keys = keys.selectExpr(
        f"approx_top_k({key}, {_MAX_HOT_KEYS}, {3 * _MAX_HOT_KEYS})"
    ).first()[0]
    return [value for value, row_count in frequent_keys if row_count > BUSY_ROWS]


def join_spans(
    df: DataFrame,
    spans: DataFrame,
    key: str,
    day: str,
    busy: Sequence,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``spans`` on ``key`` where ``valid_from <= day < valid_until``.

    A null bound is unbounded. Joining on the key alone would send each hot key in ``busy`` to one task,
    which would compare all of its rows with all of its spans. Its rows are therefore salted by week, and
    its spans are replicated only to the salt buckets of the weeks they overlap.
    """
    is_hot_key = F.col(key).isin(list(busy))
    salted_df = df.withColumn(
        "_lane",
        F.when(
            is_hot_key, F.pmod(_week_number(day), F.lit(NUM_SALT_BUCKETS))
        ).otherwise(0),
    )
    salted_spans = (
        spans.withColumn(
            "_span_lane",
            F.explode(
                F.when(is_hot_key, _span_week_numbers()).otherwise(F.array(F.lit(0)))
            ),
        )
        .withColumn("_span_lane", F.pmod("_span_lane", F.lit(NUM_SALT_BUCKETS)))
        .withColumnRenamed(key, "_span_key")
    )
    join_condition = F.expr(
        f"{key} = _span_key AND _lane = _span_lane "
        f"AND ({VALID_FROM} IS NULL OR {VALID_FROM} <= {day}) AND ({VALID_UNTIL} IS NULL OR {day} < {VALID_UNTIL})"
    )
    return salted_df.join(salted_spans, join_condition, how).drop(
        "_lane", "_span_lane", "_span_key", VALID_FROM, VALID_UNTIL
    )


def _week_number(day: str) -> Column:
    return F.floor(F.unix_date(day) / 7).cast("int")


def _span_week_numbers() -> Column:
    """Return week numbers that cover each of a span's salt buckets exactly once."""
    first_week = _week_number(VALID_FROM)
    last_week = _week_number(VALID_UNTIL)
    all_buckets = F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1))
    return F.when(
        (last_week - first_week).between(0, NUM_SALT_BUCKETS - 1),
        F.sequence(first_week, last_week),
    ).otherwise(all_buckets)
