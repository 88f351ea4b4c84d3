"""Fact table measures shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.numbers import (
    zero_if_null,
    rounded_percent,
    rounded_ratio,
    sum_columns,
)

CASE_COUNT_COLUMNS = ("total_cases", "recovered_cases", "readmitted_cases")


def sum_case_counts() -> list[Column]:
    return sum_columns(*CASE_COUNT_COLUMNS)


def total_spend() -> Column:
    """Return the sum of stored average costs multiplied by case counts. Null costs are treated as zero."""
    return F.sum(zero_if_null("avg_treatment_cost") * F.col("total_cases")).cast(
        "decimal(28,2)"
    )


def weighted_cost() -> Column:
    """Return spend per case, rounded to two decimals. Cases without a cost still count in the denominator."""
    return rounded_ratio(total_spend(), F.sum("total_cases"))


def total_bed_days() -> Column:
    return F.sum(zero_if_null("total_bed_days"))


def outcome_rates() -> dict[str, Column]:
    """Return recovery and readmission rates of aggregated cases, to two decimals. The denominator includes cases without an outcome."""
    return {
        "recovery_rate_pct": rounded_percent(
            F.col("recovered_cases"), F.col("total_cases")
        ),
        "readmission_rate_pct": rounded_percent(
            F.col("readmitted_cases"), F.col("total_cases")
        ),
    }
