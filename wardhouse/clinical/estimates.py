"""Approximate distinct counts and percentiles using compact sketches that are merged before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import DEFAULT_CALENDAR, Period, month_key, month_label
from wardhouse.functions.hospital import LONG_STAY_DAYS, stay_length
from wardhouse.sources.tables import Hospital
from wardhouse.warehouse.cases import diseases_per_visit, treatment_costs

PERCENTILES = (50, 90, 99)
# The rank error of an approximate percentile is at most the group's row count divided by this value.
_RANK_ACCURACY = 2000
# 2^14 registers give a standard error under 1%.
_HLL_PRECISION_BITS = 14


def _approx_percentiles(column: Column | str) -> Column:
    return F.percentile_approx(
        column, [percentile / 100 for percentile in PERCENTILES], _RANK_ACCURACY
    ).alias("percentiles")


def estimate_distinct_patients(
    hospital: Hospital, period: Period = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate distinct patients per month and disease category, with subtotals marked by nulls.

    Builds one HyperLogLog sketch per month and category, then unions the sketches for the subtotals.
    """
    sketches_df = (
        hospital.visit.where(period.covers("visit_date"))
        .join(
            diseases_per_visit(hospital.diagnosis, hospital.disease, "category"),
            "visit_id",
        )
        .withColumn("category", F.explode("diseases"))
        .groupBy(month_key("visit_date").alias("month_id"), "category")
        .agg(F.hll_sketch_agg("patient_id", _HLL_PRECISION_BITS).alias("sketch"))
    )
    return (
        sketches_df.withColumn("month_label", month_label())
        .cube("month_label", "category")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"))
    )


def stay_percentiles(
    hospital: Hospital,
    period: Period = DEFAULT_CALENDAR,
    threshold_days: int = LONG_STAY_DAYS,
) -> DataFrame:
    """Estimate length-of-stay percentiles for completed stays per ward type and quarter.

    Also returns the exact count of stays longer than ``threshold_days``.
    """
    completed_df = hospital.bed_allocation.where(
        period.covers("admit_date") & (stay_length() >= 0)
    )
    return (
        completed_df.join(hospital.ward, "ward_id")
        .groupBy(
            "ward_type",
            F.year("admit_date").alias("year_num"),
            F.quarter("admit_date").alias("quarter"),
        )
        .agg(
            F.count("*").alias("stays"),
            F.count_if(stay_length() > threshold_days).alias("long_stays"),
            _approx_percentiles(stay_length()),
        )
        .withColumns(
            {
                f"p{percentile}_days": F.col("percentiles")[index]
                for index, percentile in enumerate(PERCENTILES)
            }
        )
        .drop("percentiles")
    )


def cost_percentiles(
    hospital: Hospital, period: Period = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate monthly cost percentiles for priced visits, a trend robust to outliers such as a mistyped dosage."""
    monthly_df = (
        hospital.visit.where(period.covers("visit_date"))
        .join(treatment_costs(hospital), "visit_id")
        .groupBy(month_key("visit_date").alias("month_id"))
        .agg(
            F.count("*").alias("visits"),
            F.min("treatment_cost").alias("lowest"),
            F.max("treatment_cost").alias("highest"),
            _approx_percentiles("treatment_cost"),
        )
    )
    # Clamp to the observed min and max: floating-point rounding in the sketch could push a very large amount out of range.
    estimates = (
        F.least(F.greatest(F.col("percentiles")[index], "lowest"), "highest").alias(
            f"p{percentile}_cost"
        )
        for index, percentile in enumerate(PERCENTILES)
    )
    return monthly_df.select(month_label().alias("month_label"), "visits", *estimates)
