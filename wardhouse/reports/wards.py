"""Ward reports: monthly utilization and chronic overload."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.dates import month_label, month_start, year_and_month
from wardhouse.functions.numbers import (
    bucketize,
    zero_if_null,
    rounded_percent,
    integer_divide,
)
from wardhouse.warehouse.facts import StarSchema

# Utilization bands with their inclusive lower bounds in percent. Lower values fall into LOWEST_BAND.
CRITICAL_BAND = "Critical Over-Utilization"
HIGH_BAND = "High Utilization"
UTILIZATION_BANDS = ((90, CRITICAL_BAND), (75, HIGH_BAND), (50, "Moderate Utilization"))
LOWEST_BAND = "Low Utilization"


def _compute_monthly_utilization(star: StarSchema) -> DataFrame:
    daily_peaks = star.facts.groupBy("ward_sk", "month_id", "date_id").agg(
        F.max(zero_if_null("total_bed_days")).alias("peak")
    )
    monthly_totals = (
        daily_peaks.where(F.col("ward_sk").isNotNull())
        .groupBy("ward_sk", "month_id")
        .agg(F.sum("peak").alias("month_occupied_bed_days"))
    )
    occupied = F.col("month_occupied_bed_days")
    available = F.nullif(
        F.col("capacity").cast("bigint") * F.dayofmonth(F.last_day(month_start())),
        F.lit(0),
    )
    return star.dimensions.label(
        monthly_totals, "ward_id", "ward_name", "ward_type", "capacity"
    ).withColumns(
        {
            "utilization_pct": rounded_percent(occupied, available),
            "utilization_band": bucketize(
                integer_divide(occupied * 100, available),
                UTILIZATION_BANDS,
                LOWEST_BAND,
            ),
        }
    )


def utilization(star: StarSchema) -> DataFrame:
    """Return each ward's monthly utilization and band. The band is based on the unrounded value.

    This is a proxy metric that can exceed 100%: each day uses the ward's maximum ``total_bed_days``, and fact
    rows attribute entire stays to the visit date. See ``wardhouse.flow.census`` for actual bed occupancy.
    """
    return (
        _compute_monthly_utilization(star)
        .select(
            *year_and_month(),
            "ward_id",
            "ward_name",
            "ward_type",
            "capacity",
            "month_occupied_bed_days",
            "utilization_pct",
            "utilization_band",
        )
        .orderBy(
            "year_num", "month_num", F.desc_nulls_last("utilization_pct"), "ward_id"
        )
    )


def find_chronic_overload(star: StarSchema, min_months: int = 3) -> DataFrame:
    """Return each ward's streaks of at least ``min_months`` consecutive months in the high or critical band."""
    month_index = F.year(month_start()) * 12 + F.month(month_start())
    # Gaps and islands: month index minus row number is constant across consecutive months, so it identifies the streak.
    streak_id = month_index - F.row_number().over(
        Window.partitionBy("ward_id").orderBy("month_id")
    )
    return (
        _compute_monthly_utilization(star)
        .where(F.col("utilization_band").isin(HIGH_BAND, CRITICAL_BAND))
        .withColumn("run", streak_id)
        .groupBy("ward_id", "run")
        .agg(
            month_label(F.min("month_id")).alias("first_month"),
            month_label(F.max("month_id")).alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.count_if(F.col("utilization_band") == CRITICAL_BAND)
            .cast("int")
            .alias("critical_months"),
            F.max("utilization_pct").alias("peak_utilization_pct"),
        )
        .where(F.col("months") >= min_months)
        .drop("run")
    )
