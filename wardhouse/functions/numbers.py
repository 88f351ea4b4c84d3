"""Column helpers for exact ratios, sums and bucketing by threshold."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return ``numerator / denominator`` rounded once, half away from zero, or null if the denominator is zero.

    The denominator must be an integer. Decimal division rounds to an intermediate scale first, and
    double rounding can be off by a cent, so the quotient is computed in half units of the last decimal
    place instead. This uses 64-bit arithmetic unless the scaled numerator would overflow.
    """
    divisor = F.when(denominator != 0, denominator)
    scaled = numerator * (2 * 10**places)
    half_units = F.coalesce(
        integer_divide(scaled.try_cast("bigint"), divisor),
        integer_divide(scaled, divisor),
    )
    half_unit_size = Decimal(5).scaleb(-places - 1)
    return (half_units * F.lit(half_unit_size)).cast(f"decimal(18,{places})")


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded exactly to two decimal places, or null if ``total`` is 0."""
    return rounded_ratio(part.cast("decimal(30,0)") * 100, total)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part.cast("double") * 100, total.cast("double"))


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def bucketize(
    value: Column, thresholds: Sequence[tuple[int, str]], default: str
) -> Column:
    """Return the label of the first threshold that ``value`` meets, or ``default`` if it meets none or is null."""
    return F.coalesce(
        *(F.when(value >= threshold, label) for threshold, label in thresholds),
        F.lit(default),
    )
