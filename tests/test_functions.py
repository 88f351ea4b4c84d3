from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import collect_tuples
from wardhouse.functions.dates import (
    Period,
    date_key,
    date_from_key,
    month_key,
    month_label,
    utc_literal,
)
from wardhouse.functions.numbers import rounded_percent, rounded_ratio
from wardhouse.functions.text import contains_ignore_case, default_if_empty, zero_pad


def reference_ratio(numerator: Decimal, denominator: int) -> Decimal | None:
    if denominator == 0:
        return None
    hundredths = Fraction(numerator) * 100 / denominator
    return Decimal(
        math.floor(abs(hundredths) + Fraction(1, 2)) * (1 if hundredths > 0 else -1)
    ).scaleb(-2)


def compute_ratios(spark, pairs: list[tuple[Decimal, int]]) -> list[Decimal | None]:
    df = spark.createDataFrame(pairs, "n decimal(38,4), d bigint")
    return [
        ratio
        for (ratio,) in collect_tuples(df.select(rounded_ratio(F.col("n"), F.col("d"))))
    ]


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = {
        ("2.675", 1): "2.68",
        ("-0.125", 1): "-0.13",
        ("0.25", -2): "-0.13",
        ("49.9999", 10000): "0.00",
        ("999999999999999999995", 10**6): "1000000000000000.00",
    }
    assert compute_ratios(spark, [(Decimal(n), d) for n, d in cases]) == [
        Decimal(ratio) for ratio in cases.values()
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.decimals(-(10**15), 10**15, places=4), st.integers(-999, 10**15)),
        min_size=40,
    )
)
def test_ratio_matches_exact_arithmetic(spark, pairs):
    assert compute_ratios(spark, pairs) == [reference_ratio(*pair) for pair in pairs]


def test_percentages(spark):
    df = spark.createDataFrame(
        [(23, 126), (247, 310), (168, 224), (1, 0)], "part bigint, whole bigint"
    )
    actual = collect_tuples(df.select(rounded_percent(F.col("part"), F.col("whole"))))
    assert actual == [
        (Decimal("18.25"),),
        (Decimal("79.68"),),
        (Decimal("75.00"),),
        (None,),
    ]


@pytest.mark.parametrize(
    "bound",
    [
        "2022-1-01",
        "20220101",
        "2022-01-01 ",
        "2022-01-01\n",
        "2022-02-30",
        "",
        "2022-W01-1",
    ],
)
def test_period_rejects_malformed_bound(bound):
    with pytest.raises(ValueError):
        Period.parse(bound, "2023-01-01")


def test_period_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        Period.parse("2023-01-02", "2023-01-01")


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        ("2022-01-02", "2022-01-03", [2, 3]),
        (None, "2022-01-02", [1, 2]),
        ("2022-01-04", None, [4]),
        (None, None, [1, 2, 3, 4]),
    ],
)
def test_period_bounds_are_inclusive_and_optional(spark, start, end, days):
    period = Period.parse(start, end)
    df = (
        spark.range(1, 5)
        .selectExpr("id", "make_date(2022, 1, id) AS day")
        .withColumn("key", date_key("day"))
    )
    for condition in (period.covers("day"), period.covers_key("key")):
        assert [row.id for row in df.where(condition).collect()] == days


def test_calendar_keys(spark):
    day = F.lit(date(2024, 2, 29))
    result_df = spark.range(1).select(
        date_key(day), date_from_key(date_key(day)), month_label(month_key(day))
    )
    assert collect_tuples(result_df) == [(20240229, date(2024, 2, 29), "2024-02")]


def test_utc_literal_converts_timestamp_to_utc(spark):
    local_time = datetime(2024, 3, 10, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    assert collect_tuples(spark.range(1).select(utc_literal(local_time))) == [
        (datetime(2024, 3, 10, 2, 30),)
    ]


def test_text_helpers(spark):
    result_df = spark.range(1).select(
        zero_pad(F.lit(42), 4),
        zero_pad(F.lit(12345), 4),
        default_if_empty(F.lit(""), "none"),
        default_if_empty(F.lit(" "), "none"),
        contains_ignore_case(F.lit("Stayed 15"), "STAYED 1"),
        contains_ignore_case(F.lit("Stayed 15"), "s%5"),
        contains_ignore_case(F.lit("Stayed 15"), " stayed"),
    )
    assert collect_tuples(result_df) == [
        ("0042", "12345", "none", " ", True, False, False)
    ]
