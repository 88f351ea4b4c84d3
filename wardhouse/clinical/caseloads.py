"""Doctor panels (distinct patients seen in a rolling year), stored as one exact bitmap per doctor and month.

Distinct patient counts are not additive across months, so a rolling count would have to rescan a year of visits
every month. Bitmaps can be merged instead, so each month is loaded incrementally from its own visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.dates import (
    DEFAULT_CALENDAR,
    Period,
    month_key,
    month_label,
    month_index,
    month_key_from_index,
)
from wardhouse.functions.numbers import zero_if_null, sum_columns
from wardhouse.operators.bitmaps import build_bitmaps, bitmap_and_not
from wardhouse.schema import DOCTOR, DOCTOR_PATIENTS
from wardhouse.sources.store import Snapshot, Transaction

PANEL_MONTHS = 12

_COUNT_COLUMNS = ("visits", "patients", "joined", "lapsed")


def load_months(
    transaction: Transaction, visits_df: DataFrame, months: Period = Period()
) -> None:
    """Write or overwrite the partition for every month that overlaps ``months``.

    ``visits_df`` must contain all visits in those months; any other visits are ignored.
    """
    filtered_df = visits_df.where(
        months.whole_months().covers("visit_date")
    ).withColumn("month_id", month_key("visit_date"))
    bitmaps_df = build_bitmaps(
        filtered_df,
        ["month_id", "doctor_id"],
        "patient_id",
        F.count("*").alias("visits"),
    )
    transaction.replace_partitions(DOCTOR_PATIENTS, bitmaps_df, months.has_month)


def panels(
    snapshot: Snapshot, period: Period = DEFAULT_CALENDAR, span: int = PANEL_MONTHS
) -> DataFrame:
    """Return one row per stored doctor and month of a bounded period, including doctors with no visits.

    ``visits`` and ``patients`` are monthly counts. ``panel_patients`` counts distinct patients in the last ``span``
    months. ``joined`` and ``lapsed`` count those who entered and left the panel since the previous month.
    """
    first_month, last_month = (
        month_index(month_key(F.lit(day))) for day in (period.start, period.end)
    )
    partition_filter = F.col("month_id").between(
        month_key_from_index(first_month - span), month_key_from_index(last_month)
    )
    deltas_df = _monthly_deltas(
        snapshot.read(DOCTOR_PATIENTS).where(partition_filter), span
    ).where(F.col("month") <= last_month)
    # Collapse all deltas before the period into the preceding month to seed the running total.
    monthly_df = deltas_df.groupBy(
        "doctor_id", F.greatest("month", first_month - 1).alias("month")
    ).agg(*sum_columns(*_COUNT_COLUMNS))
    spine_df = snapshot.read(DOCTOR).select(
        "doctor_id", F.explode(F.sequence(first_month - 1, last_month)).alias("month")
    )
    counts_df = spine_df.join(monthly_df, ["doctor_id", "month"], "left").withColumns(
        {name: zero_if_null(name) for name in _COUNT_COLUMNS}
    )
    panel_size = F.sum(F.col("joined") - F.col("lapsed")).over(
        Window.partitionBy("doctor_id").orderBy("month")
    )
    label = month_label(month_key_from_index(F.col("month"))).alias("month_label")
    in_period_df = counts_df.withColumn("panel_patients", panel_size).where(
        F.col("month") >= first_month
    )
    return in_period_df.select(
        "doctor_id", label, "visits", "patients", "panel_patients", "joined", "lapsed"
    )


def _monthly_deltas(bitmaps_df: DataFrame, span: int) -> DataFrame:
    """Return each bitmap word's contribution to its own month and to the month in which its patients would lapse.

    Each window partition holds one word per month, regardless of how many patients a doctor has.
    """
    month, bits = F.col("month"), F.col("bits")
    month_window = Window.partitionBy("doctor_id", "block").orderBy("month")

    def count_absent_in_range(start: int, end: int) -> Column:
        return F.bit_count(
            bitmap_and_not(
                bits, F.bit_or(bits).over(month_window.rangeBetween(start, end))
            )
        )

    counts_df = bitmaps_df.withColumn(
        "month", month_index(F.col("month_id"))
    ).withColumns(
        {
            "patients": F.bit_count(bits),
            "joined": count_absent_in_range(-span, -1),
            "lapsed": count_absent_in_range(1, span),
        }
    )
    is_lapse_row = F.col("delay") > 0
    delta_columns = {
        name: F.when(is_lapse_row == (name == "lapsed"), F.col(name))
        for name in _COUNT_COLUMNS
    }
    exploded_df = counts_df.withColumn("delay", F.explode(F.lit([0, span])))
    return exploded_df.withColumns({**delta_columns, "month": month + F.col("delay")})
