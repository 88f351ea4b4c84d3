"""Disease reports: resource usage and readmission rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.dates import month_start, year_and_month
from wardhouse.functions.numbers import rounded_percent, sum_columns
from wardhouse.operators.frames import union_all
from wardhouse.reports.measures import (
    sum_case_counts,
    outcome_rates,
    total_bed_days,
    total_spend,
)
from wardhouse.warehouse.facts import StarSchema

# Minimum sample size for a disease's rates to be meaningful.
MIN_DISEASE_CASES = 25

_RESOURCE_COLUMNS = (
    "total_cases",
    "readmitted_cases",
    "total_bed_days",
    "total_treatment_spend",
)


def _resource_sums() -> list[Column]:
    *count_columns, spend_column = _RESOURCE_COLUMNS
    return [
        *sum_columns(*count_columns),
        F.sum(spend_column).cast("decimal(28,2)").alias(spend_column),
    ]


def _aggregate_monthly_resources(star: StarSchema, label_column: str) -> DataFrame:
    totals_by_code = star.facts.groupBy("month_id", "disease_sk").agg(
        *sum_case_counts(),
        total_bed_days().alias("total_bed_days"),
        total_spend().alias("total_treatment_spend"),
    )
    return star.dimensions.label(totals_by_code, label_column)


def resource_trend(star: StarSchema) -> DataFrame:
    """Return monthly cases, bed-days and spend per disease name, combining codes that share a name.

    The moving average covers each name's last three months with facts; months without facts are skipped.
    """
    moving_avg_window = (
        Window.partitionBy("disease_name")
        .orderBy("month_id")
        .rowsBetween(-2, Window.currentRow)
    )
    return (
        _aggregate_monthly_resources(star, "disease_name")
        .groupBy("month_id", "disease_name")
        .agg(*_resource_sums())
        .select(
            *year_and_month(),
            "disease_name",
            "total_cases",
            "total_bed_days",
            "total_treatment_spend",
            F.avg("total_treatment_spend")
            .over(moving_avg_window)
            .cast("decimal(28,2)")
            .alias("spend_3m_moving_avg"),
        )
        .orderBy(
            "year_num", "month_num", F.desc("total_treatment_spend"), "disease_name"
        )
    )


def readmission_rates(
    star: StarSchema, min_cases: int = MIN_DISEASE_CASES
) -> DataFrame:
    """Return readmission and recovery rates per disease name with at least ``min_cases``, highest readmission rate first."""
    counts_by_code = star.facts.groupBy("disease_sk").agg(*sum_case_counts())
    return (
        star.dimensions.label(counts_by_code, "disease_name")
        .groupBy("disease_name")
        .agg(*sum_case_counts())
        .where(F.col("total_cases") >= min_cases)
        .withColumns(outcome_rates())
        .select(
            "disease_name",
            "total_cases",
            "readmitted_cases",
            "recovered_cases",
            "readmission_rate_pct",
            "recovery_rate_pct",
        )
        .orderBy(F.desc("readmission_rate_pct"), F.desc("total_cases"), "disease_name")
    )


def build_category_rollup(star: StarSchema) -> DataFrame:
    """Roll up resource usage by month, quarter, year and all time, per category and overall. Null marks a subtotal."""
    date_levels = ["year_num", "quarter", "month_num"]
    monthly_totals = _aggregate_monthly_resources(star, "category").select(
        *year_and_month(),
        F.quarter(month_start()).alias("quarter"),
        "category",
        *_RESOURCE_COLUMNS,
    )
    grouping_sets = [
        date_levels[:depth] + category
        for depth in range(len(date_levels) + 1)
        for category in (["category"], [])
    ]
    return monthly_totals.groupingSets(grouping_sets, *date_levels, "category").agg(
        *_resource_sums()
    )


def compare_periods(
    star: StarSchema, period_filter: Column, earlier_filter: Column
) -> DataFrame:
    """Compare cases, spend and readmission rate per disease code between two periods.

    Both filters are predicates on the date dimension. Only the month partitions they match are read.
    """
    filters_by_prefix = {"": period_filter, "earlier_": earlier_filter}
    totals = union_all(
        star.on(date_filter)
        .facts.groupBy("disease_sk")
        .agg(*sum_case_counts(), total_spend().alias("spend"))
        .select(
            "disease_sk",
            F.col("total_cases").alias(f"{prefix}cases"),
            F.col("spend").alias(f"{prefix}spend"),
            outcome_rates()["readmission_rate_pct"].alias(
                f"{prefix}readmission_rate_pct"
            ),
        )
        for prefix, date_filter in filters_by_prefix.items()
    )
    metric_columns = totals.columns[1:]
    comparison = totals.groupBy("disease_sk").agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )
    comparison = comparison.fillna(
        0, [name for name in metric_columns if not name.endswith("_pct")]
    )
    change_pct = rounded_percent(
        F.col("cases") - F.col("earlier_cases"), F.col("earlier_cases")
    ).alias("cases_change_pct")
    labels = ("disease_code", "disease_name")
    return (
        star.dimensions.label(comparison, *labels)
        .select(*labels, *metric_columns, change_pct)
        .orderBy(F.desc("cases"), *labels)
    )
