"""Daily census of actual bed occupancy per ward."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.dates import DEFAULT_CALENDAR, Period
from wardhouse.functions.hospital import is_open, stay_length
from wardhouse.functions.numbers import zero_if_null, percent, sum_columns
from wardhouse.operators.frames import union_all


def daily_census(
    wards_df: DataFrame, stays_df: DataFrame, period: Period = DEFAULT_CALENDAR
) -> DataFrame:
    """Return occupied beds, admissions and discharges for every ward and day in a bounded period.

    A stay occupies a bed from admission (inclusive) to discharge (exclusive). Stays are never exploded
    into days: occupancy is a running sum of net changes per ward and day, forward-filled in the last step.
    """
    occupies_bed = (is_open() | (stay_length() > 0)).cast("int")

    def build_events(date_col: str, bed_delta: Column, count_col: str) -> DataFrame:
        """Build bed change events. Those before the period affect only its opening occupancy, not the daily counts."""
        return stays_df.where(F.col(date_col) <= period.end).select(
            "ward_id",
            F.greatest(date_col, F.lit(period.start)).alias("since"),
            bed_delta.alias("beds"),
            period.covers(date_col).cast("int").alias(count_col),
        )

    baseline_df = wards_df.select(
        "ward_id", F.lit(period.start).alias("since"), F.lit(0).alias("beds")
    )
    net_changes_df = (
        union_all(
            [
                baseline_df,
                build_events("admit_date", occupies_bed, "admissions"),
                build_events("discharge_date", -occupies_bed, "discharges"),
            ]
        )
        .groupBy("ward_id", "since")
        .agg(*sum_columns("beds", "admissions", "discharges"))
        .join(wards_df, "ward_id")
    )
    ward_window = Window.partitionBy("ward_id").orderBy("since")
    intervals_df = net_changes_df.withColumns(
        {
            "occupied_beds": F.sum("beds").over(ward_window),
            "through": F.coalesce(
                F.date_sub(F.lead("since").over(ward_window), 1), F.lit(period.end)
            ),
        }
    )

    def get_daily_count(count_col: str) -> Column:
        return zero_if_null(
            F.when(F.col("day") == F.col("since"), F.col(count_col))
        ).alias(count_col)

    return intervals_df.withColumn(
        "day", F.explode(F.sequence("since", "through"))
    ).select(
        "ward_id",
        "day",
        "occupied_beds",
        get_daily_count("admissions"),
        get_daily_count("discharges"),
        F.when(
            F.col("capacity") > 0, percent(F.col("occupied_beds"), F.col("capacity"))
        ).alias("occupancy_pct"),
    )
