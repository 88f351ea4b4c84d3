"""Test DataFrame operators against brute-force results, with keys that span multiple partitions."""

from __future__ import annotations

import random
import statistics
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted, collect_tuples
from wardhouse.operators.frames import match, top
from wardhouse.operators.graph import connected_components, page_rank
from wardhouse.operators.median import exact_median
from wardhouse.operators.ordered import (
    OrderedGroups,
    max_of,
    min_of,
    number_rows,
    rank_rows,
    sum_of,
)
from wardhouse.operators.spans import NUM_SALT_BUCKETS, busy_keys, join_spans
from wardhouse.quality.rules import has_repeats


def test_rows_are_numbered_in_order_without_gaps(spark):
    df = spark.range(500).select((F.col("id") * 37 % 500).alias("value"))
    numbered_df = number_rows(df, [F.desc("value")], "number", start=2**40)
    assert collect_sorted(numbered_df) == [
        (value, 2**40 + 499 - value) for value in range(500)
    ]


def test_ties_share_rank_across_partitions(spark):
    scores = [9] + [5] * 200 + [3, 3, 1]
    df = spark.createDataFrame(list(enumerate(scores)), "id int, score int")
    ranked_df = rank_rows(df, ["score"], [F.desc("score")], "rank")
    assert [rank for _, _, rank in collect_sorted(ranked_df)] == [1] + [2] * 200 + [
        202,
        202,
        204,
    ]


def test_running_totals_continue_across_hot_key_partitions(spark):
    rng = random.Random(1)
    rows = [
        (
            time,
            rng.choice([None, "a", "hot", "hot", "hot", "hot", "z"]),
            rng.choice([None, *range(-50, 50)]),
        )
        for time in range(400)
    ]
    groups = OrderedGroups.of(
        spark.createDataFrame(rows, "time int, key string, value int"),
        ["key"],
        ["time"],
    )
    value_col = F.col("value")
    result_df = (
        groups.before(total=sum_of(value_col), low=min_of(value_col))
        .before(peak=max_of(F.col("total")))
        .rows
    )

    expected = []
    for time, key, value in rows:
        preceding_rows = [row for row in expected if row[1] == key]
        values = [row[2] for row in preceding_rows if row[2] is not None]
        peak = max((row[3] for row in preceding_rows), default=None)
        expected.append(
            (time, key, value, sum(values), min(values, default=None), peak)
        )
    assert collect_sorted(result_df) == expected


@pytest.mark.parametrize("busy", [[], [1], [1, 2, 3]])
def test_range_join_result_is_independent_of_hot_keys(spark, busy):
    def offset_to_date(offset: int | None) -> date | None:
        return None if offset is None else date(1969, 6, 1) + timedelta(offset)

    bounds = [
        None,
        0,
        1,
        300,
        300 + 7 * (NUM_SALT_BUCKETS - 1),
        300 + 7 * (2 * NUM_SALT_BUCKETS - 1),
        2100,
        None,
    ]
    spans = [
        (key, name, offset_to_date(start), offset_to_date(end))
        for key in (1, 2)
        for name, (start, end) in enumerate(pairwise(bounds))
    ]
    spans = [*spans[:-2], (1, 99, offset_to_date(5), offset_to_date(5))]
    points = [
        (key, offset_to_date(offset)) for key in (1, 2, 3) for offset in range(-3, 3100)
    ]
    joined_df = join_spans(
        spark.createDataFrame(points, "key int, day date"),
        spark.createDataFrame(
            spans, "key int, name int, valid_from date, valid_until date"
        ),
        "key",
        "day",
        busy,
    )

    def find_active_span(key: int, as_of: date) -> int | None:
        names = (
            name
            for span_key, name, start, end in spans
            if span_key == key and (start or date.min) <= as_of < (end or date.max)
        )
        return next(names, None)

    assert collect_sorted(joined_df) == [
        (key, as_of, find_active_span(key, as_of)) for key, as_of in points
    ]


def test_detects_hot_key_with_one_third_of_rows(spark):
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    )
    assert busy_keys("key", df) == [-1]


def test_median_is_exact_within_and_between_buckets(spark):
    rng = random.Random(2)
    groups = {
        "single": ["3.33"],
        "apart": ["0.01", "999999.98"],
        "edge": ["19.99", "19.99", "20.00", "20.00"],
        "equal": ["7.00"] * 100,
        "odd": [f"{rng.uniform(-90, 90):.2f}" for _ in range(301)],
        "even": [f"{rng.uniform(0, 900):.2f}" for _ in range(300)],
    }
    rows = [
        (key, Decimal(value)) for key, values in groups.items() for value in values
    ] + [("single", None)]
    medians_df = exact_median(
        spark.createDataFrame(rows, "key string, value decimal(8,2)"),
        "key",
        "value",
        20,
    )
    assert dict(collect_tuples(medians_df)) == {
        key: statistics.median(map(Decimal, values)) for key, values in groups.items()
    }


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(100, 220), 120)
    star = [(-1, leaf) for leaf in range(-30, -1)]
    edges = [*pairwise(chain), *star, (1, 2), (2, 3), (3, 1), (2, 1), (9, 9)]
    actual = dict(
        collect_tuples(
            connected_components(spark.createDataFrame(edges, "src bigint, dst bigint"))
        )
    )
    assert actual == dict.fromkeys(chain, 100) | dict.fromkeys(
        range(-30, 0), -30
    ) | dict.fromkeys((1, 2, 3), 1)


def test_connected_components_converges_on_long_chain(spark):
    components_df = connected_components(
        spark.range(20000).selectExpr("id AS src", "id + 1 AS dst")
    )
    assert collect_tuples(components_df.groupBy("component").count()) == [(0, 20001)]


def exact_pagerank(
    nodes: list[int], edges: list[tuple[int, int, int]]
) -> dict[int, float]:
    """Compute exact PageRank scores by solving for the random walk's stationary distribution."""
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def test_page_rank_is_within_tolerance_on_slowly_mixing_graph(spark):
    nodes = list(range(40))
    chain = [(n, n + 1, 1) for n in range(15)]
    cycle = [(15, 16, 1), (16, 15, 1)]
    dangling_branch = [(20, 21, 5), (20, 0, 1)]
    edges = chain + cycle + dangling_branch
    scores_df = page_rank(
        spark.range(40).toDF("node"),
        spark.createDataFrame(edges, "src long, dst long, weight long"),
    )
    actual = dict(collect_tuples(scores_df))
    assert actual == pytest.approx(exact_pagerank(nodes, edges), rel=0.01)
    assert sum(actual.values()) == pytest.approx(1)


def test_match_uses_null_safe_equality(spark):
    left_df = spark.createDataFrame([(None, "a"), (1, "b")], "key int, left string")
    right_df = spark.createDataFrame([(None, "c"), (2, "d")], "key int, right string")
    assert collect_sorted(match(left_df, right_df, ["key"], "full")) == [
        (None, "a", "c"),
        (1, "b", None),
        (2, None, "d"),
    ]


def test_top_returns_rows_with_positions(spark):
    assert collect_sorted(top(spark.range(100), [F.desc("id")], 3)) == [
        (97, 3),
        (98, 2),
        (99, 1),
    ]


def test_detects_duplicates_among_boundary_ids(spark):
    ids = [None, None, -(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in ids], "id bigint")
    assert not has_repeats(df, ["id"])
    for duplicate_id in (-(2**63), -1, 63):
        assert has_repeats(df.union(df.where(df.id == duplicate_id)), ["id"])
