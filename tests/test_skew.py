"""Test that salted joins match unsalted joins and distribute hot keys without adaptive query execution."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_tuples
from wardhouse.operators.frames import repartition_by_step, match
from wardhouse.operators.skew import HotKeySalting
from wardhouse.session import overridden

NUM_PARTITIONS = 16
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
}


@pytest.fixture(autouse=True)
def unaided(spark):
    with overridden(spark, NO_AQE_OR_BROADCAST_CONF):
        yield


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return a skewed DataFrame where a third of the rows share one key and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark) -> DataFrame:
    return spark.range(-3, 500).selectExpr(
        "CASE WHEN id > -3 THEN greatest(id, -1) END AS key", "id AS value"
    )


def max_partition_size(df: DataFrame) -> int:
    return max(
        size
        for _, size in collect_tuples(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    assert_same_rows(
        HotKeySalting.of(rows, ["key"], "id").match(rows, lookup, how=how),
        match(rows, lookup, ["key"], how),
    )


def test_salting_distributes_hot_keys_with_bounded_replication(rows):
    counts_df = rows.groupBy("key").count()
    salting = HotKeySalting.of(rows, ["key"], "id")
    assert max_partition_size(match(rows, counts_df, ["key"])) >= 10_000
    assert (
        max_partition_size(salting.match(rows, counts_df)) < 3 * 30_000 / NUM_PARTITIONS
    )
    assert salting.copy(counts_df).count() <= counts_df.count() + 2 * NUM_PARTITIONS


def test_uniform_or_empty_input_is_not_salted(rows, lookup):
    for unskewed_df in (rows.where("key > 0"), rows.limit(0)):
        salting = HotKeySalting.of(unskewed_df, ["key"], "id")
        assert not salting.counts
        assert_same_rows(
            salting.match(unskewed_df, lookup, how="left"),
            match(unskewed_df, lookup, ["key"], "left"),
        )


def test_salted_join_rejects_full_outer_join(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        HotKeySalting.of(rows, ["key"], "id").match(rows, lookup, how="full")


@pytest.mark.parametrize("steps", [1, 3, 40])
def test_repartition_by_step_is_ordered_and_balanced_with_out_of_range_steps(
    spark, steps
):
    step_expr = f"CASE WHEN id >= 9 THEN id % {steps} WHEN id > 0 THEN (id - 4) * 50 END AS step"
    repartitioned_df = repartition_by_step(
        spark.range(32_000).selectExpr("id", step_expr), F.col("step"), steps, "id"
    )
    actual = [
        value
        for _, value in collect_tuples(repartitioned_df.sortWithinPartitions("step"))
    ]
    assert (
        len(actual) == 32_000 and actual[0] is None and actual[1:] == sorted(actual[1:])
    )
    assert max_partition_size(repartitioned_df) < 1.2 * 32_000 / NUM_PARTITIONS
