"""Patient journeys: prior stays, readmissions and episodes of care.

Stays are aggregated to one row per patient and day before any window function runs, so window
partition size is bounded by the number of calendar days, even for a heavily skewed patient id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from wardhouse.functions.hospital import is_open, stay_length
from wardhouse.functions.numbers import zero_if_null, percent
from wardhouse.operators.frames import match
from wardhouse.operators.spans import VALID_FROM, VALID_UNTIL, busy_keys, join_spans
from wardhouse.sources.tables import Hospital

# An admission within this many days of the previous stay belongs to the same episode of care.
READMISSION_WINDOW_DAYS = 30


def _admission_window() -> WindowSpec:
    return Window.partitionBy("patient_id").orderBy("admit_date")


def with_latest_stay(visits_df: DataFrame, stays_df: DataFrame) -> DataFrame:
    """Return the patient's stay count, latest stay and whether that stay is ongoing, as of each visit."""
    last_stay_of_day = F.max(F.struct("allocation_id", "ward_id", "discharge_date"))
    intervals_df = (
        stays_df.groupBy("patient_id", "admit_date")
        .agg(F.count("*").alias("stays"), last_stay_of_day.alias("stay"))
        .select(
            "patient_id",
            "stay.*",
            F.sum("stays").over(_admission_window()).alias("stays"),
            F.col("admit_date").alias(VALID_FROM),
            F.lead("admit_date").over(_admission_window()).alias(VALID_UNTIL),
        )
    )
    is_admitted = F.col("allocation_id").isNotNull() & (
        is_open() | (F.col("discharge_date") >= F.col("visit_date"))
    )
    return join_spans(
        visits_df,
        intervals_df,
        "patient_id",
        "visit_date",
        busy_keys("patient_id", visits_df),
    ).select(
        "visit_id",
        zero_if_null("stays").alias("prior_stays"),
        "allocation_id",
        "ward_id",
        is_admitted.alias("in_bed"),
    )


def _with_next_admission(
    df: DataFrame, date_col: str, stays_df: DataFrame, skewed_keys: list[int]
) -> DataFrame:
    """Add the patient's first admission after ``date_col`` and the number of days until it as ``gap_days``."""
    intervals_df = (
        stays_df.groupBy("patient_id", "admit_date")
        .agg(F.min("allocation_id").alias("next_allocation_id"))
        .select(
            "patient_id",
            "next_allocation_id",
            F.col("admit_date").alias("next_admit_date"),
            F.lag("admit_date").over(_admission_window()).alias(VALID_FROM),
            F.col("admit_date").alias(VALID_UNTIL),
        )
    )
    return join_spans(df, intervals_df, "patient_id", date_col, skewed_keys).withColumn(
        "gap_days", F.datediff("next_admit_date", date_col)
    )


def with_next_stay(
    stays_df: DataFrame, within_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Return each completed stay with the patient's next admission, excluding transfers on the discharge date."""
    completed_df = stays_df.where(stay_length() >= 0)
    return _with_next_admission(
        completed_df, "discharge_date", stays_df, busy_keys("patient_id", stays_df)
    ).select(
        "allocation_id",
        "patient_id",
        "discharge_date",
        "next_allocation_id",
        "gap_days",
        F.coalesce(F.col("gap_days") <= within_days, F.lit(False)).alias("readmitted"),
    )


def readmissions_by_status(
    hospital: Hospital, within_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Count the visits per outcome status that had a new admission within ``within_days`` after the outcome date.

    Admissions on the outcome date are excluded, as are transfers (admissions on the discharge date
    of one of the patient's earlier stays).
    """
    stays_df = hospital.bed_allocation
    discharges_df = stays_df.where(stay_length() > 0).select(
        "patient_id", F.col("discharge_date").alias("admit_date")
    )
    new_stays_df = match(
        stays_df, discharges_df.distinct(), ["patient_id", "admit_date"], "anti"
    )
    visit_outcomes_df = hospital.visit.join(hospital.outcome, "visit_id")
    return (
        _with_next_admission(
            visit_outcomes_df,
            "outcome_date",
            new_stays_df,
            busy_keys("patient_id", hospital.visit),
        )
        .groupBy("status")
        .agg(
            F.count("*").alias("visits"),
            F.count_if(F.col("gap_days") <= within_days).alias("admitted_later"),
        )
        .withColumn(
            "admitted_later_pct", percent(F.col("admitted_later"), F.col("visits"))
        )
    )


def build_episodes(
    stays_df: DataFrame, max_gap_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Sessionize each patient's stays into episodes, starting a new one after a gap longer than ``max_gap_days``.

    Open stays and stays discharged before admission are treated as ending on their admission date.
    """
    stays_with_end_df = stays_df.withColumn(
        "end", F.greatest("admit_date", "discharge_date")
    )
    max_prior_end = F.max("end").over(
        _admission_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    episode_numbers_df = (
        stays_with_end_df.groupBy("patient_id", "admit_date")
        .agg(F.max("end").alias("end"))
        .withColumn(
            "opens",
            F.coalesce(
                F.datediff("admit_date", max_prior_end) > max_gap_days, F.lit(True)
            ),
        )
        .withColumn(
            "episode_number", F.count_if("opens").over(_admission_window()).cast("int")
        )
        .select("patient_id", "admit_date", "episode_number")
    )
    return (
        match(stays_with_end_df, episode_numbers_df, ["patient_id", "admit_date"])
        .groupBy("patient_id", "episode_number")
        .agg(
            F.min("admit_date").alias("start_date"),
            F.max("end").alias("end_date"),
            F.count("*").alias("stays"),
            F.count_distinct("ward_id").alias("wards"),
            F.sum(F.datediff("end", "admit_date")).alias("bed_days"),
        )
    )
