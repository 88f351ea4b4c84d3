"""Test that a load does not collect a table's IDs on the driver for a broadcast just because its files are small."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.hospitals import SMALL_TABLES, write
from tests.plans import get_broadcast_row_counts
from wardhouse.operators import frames
from wardhouse.operators.membership import flag_membership
from wardhouse.schema import IDS_PER_RANGE, OUTCOME, VISIT
from wardhouse.session import measured_broadcasts, overridden


@pytest.mark.parametrize("kind", ["bigint", "string"])
@pytest.mark.parametrize("most_rows", [8, frames.MOST_BROADCAST_ROWS])
def test_flag_membership_is_exact_with_and_without_broadcast(
    spark, monkeypatch, most_rows, kind
):
    members = [-(2**63), -513, -512, -1, 0, 63, 64, 511, 512, 2**32 + 7, 2**63 - 1]
    non_members = [
        None,
        1 - 2**63,
        -511,
        -64,
        1,
        7,
        65,
        127,
        448,
        513,
        1024,
        2**40,
        2**63 - 2,
    ]

    def make_keys_df(values: list):
        return spark.createDataFrame(
            [(value,) for value in values], "key bigint"
        ).selectExpr(f"{kind}(key) AS key")

    monkeypatch.setattr(frames, "MOST_BROADCAST_ROWS", most_rows)
    lookup_keys = members + non_members + [0, None]
    flagged_df = flag_membership(
        make_keys_df(lookup_keys), make_keys_df([*members, None]), "key", "found"
    ).selectExpr("bigint(key)", "found")
    assert Counter(map(tuple, flagged_df.collect())) == Counter(
        (key, key in members) for key in lookup_keys
    )
    assert bool(get_broadcast_row_counts(flagged_df)) == (most_rows > 8)


@pytest.mark.parametrize(
    ("limit", "keys", "broadcasts"),
    [("10m", 200_000, []), ("10m", 1000, [1000]), ("1k", 1000, []), ("-1", 1000, [])],
)
def test_join_keys_are_broadcast_only_within_row_and_size_limits(
    spark, limit, keys, broadcasts
):
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": limit}
    ), measured_broadcasts(spark):
        unmatched_df = frames.match(
            spark.range(keys + 1), spark.range(keys), ["id"], "anti"
        )
        assert unmatched_df.collect() == [(keys,)]
    assert get_broadcast_row_counts(unmatched_df) == broadcasts


def test_upsert_moves_rows_across_partitions_without_broadcasting_all_ids(
    spark, store, monkeypatch
):
    updates_df = spark.range(20_000).selectExpr(
        "id AS outcome_id",
        f"id + {IDS_PER_RANGE} AS visit_id",
        "'Recovered' AS status",
        "'2022-06-01' AS outcome_date",
    )
    broadcast_row_counts = []
    original_collect = type(updates_df).collect

    def collect_and_record_broadcasts(df):
        rows = original_collect(df)
        broadcast_row_counts.extend(get_broadcast_row_counts(df))
        return rows

    with store.transaction() as transaction:
        transaction.append(
            OUTCOME,
            updates_df.where("outcome_id = 7").withColumn(
                "visit_id", updates_df.outcome_id
            ),
        )
        monkeypatch.setattr(type(updates_df), "collect", collect_and_record_broadcasts)
        transaction.upsert(OUTCOME, updates_df)
    assert max(broadcast_row_counts) < 50
    assert sorted(
        row.visit_id - IDS_PER_RANGE for row in store.read(OUTCOME).collect()
    ) == list(range(20_000))
