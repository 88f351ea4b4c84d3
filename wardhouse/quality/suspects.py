"""Anomaly checks for records that pass all declared constraints but still distort metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.hospital import (
    LONG_STAY_DAYS,
    is_deceased,
    is_inpatient,
    is_open,
    prescription_cost,
    stay_length,
)
from wardhouse.operators.frames import materialize_lookup, match, union_all
from wardhouse.operators.median import exact_median
from wardhouse.operators.ordered import OrderedGroups, sum_of
from wardhouse.schema import BED_ALLOCATION, OUTCOME, TREATMENT, VISIT, Table
from wardhouse.sources.tables import Hospital

# A dosage above this multiple of the medicine's median dosage is an outlier.
OUTLIER_FACTOR = 5
_DOSAGE_BUCKET_MG = 20


def find_overlapping_stays(stays: DataFrame) -> DataFrame:
    """Return stays that start during earlier stays of the same patient, with the overlap count.

    Uses a sweep line over admission and discharge events to avoid a self-join. Discharges sort before
    admissions on the same day, so a same-day transfer does not count as an overlap.
    """
    has_positive_length = stay_length() > 0
    admissions = stays.select(
        "patient_id",
        F.col("admit_date").alias("day"),
        F.lit(True).alias("admits"),
        "allocation_id",
        "ward_id",
        (is_open() | has_positive_length).cast("int").alias("beds"),
        is_open().cast("int").alias("open_beds"),
    )
    discharges = stays.where(has_positive_length).selectExpr(
        "patient_id",
        "discharge_date AS day",
        "false AS admits",
        "allocation_id",
        "-1 AS beds",
    )
    running_totals = OrderedGroups.of(
        union_all([admissions, discharges]),
        ["patient_id"],
        ["day", "admits", "allocation_id"],
    ).before(
        running_stays=sum_of(F.col("beds")),
        running_open_stays=sum_of(F.col("open_beds")),
    )
    return running_totals.rows.where("admits AND running_stays > 0").select(
        "allocation_id",
        "patient_id",
        "ward_id",
        F.col("day").alias("admit_date"),
        "running_stays",
        "running_open_stays",
    )


def find_unmatched_admissions(visits: DataFrame, stays: DataFrame) -> DataFrame:
    """Return each (patient, day) whose inpatient visit count differs from its bed admission count."""
    inpatient_visits = visits.where(is_inpatient()).select(
        "patient_id", F.col("visit_date").alias("day"), "visit_id"
    )
    admissions = stays.select(
        "patient_id", F.col("admit_date").alias("day"), "allocation_id"
    )
    count_diff = F.col("inpatient_visits") - F.col("admissions")
    return (
        union_all([inpatient_visits, admissions])
        .groupBy("patient_id", "day")
        .agg(
            F.count("visit_id").alias("inpatient_visits"),
            F.count("allocation_id").alias("admissions"),
        )
        .where(count_diff != 0)
        .withColumn(
            "issue",
            F.when(count_diff > 0, "visit_without_stay").otherwise(
                "stay_without_visit"
            ),
        )
    )


def find_overdue_stays(
    stays: DataFrame, as_of: date, max_days: int = LONG_STAY_DAYS
) -> DataFrame:
    """Return open stays longer than ``max_days``. A later admission suggests a missing discharge record."""
    overdue_stays = (
        stays.where(is_open())
        .select("allocation_id", "patient_id", "ward_id", "admit_date")
        .withColumn("days_so_far", F.datediff(F.lit(as_of), "admit_date"))
        .where(F.col("days_so_far") > max_days)
    )
    last_admissions = stays.groupBy("patient_id").agg(
        F.max("admit_date").alias("last_admission")
    )
    return (
        match(overdue_stays, last_admissions, ["patient_id"])
        .withColumn("admitted_again", F.col("last_admission") > F.col("admit_date"))
        .drop("last_admission")
    )


def find_duplicate_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return rows that duplicate an earlier row except for the id, with the group's lowest id as ``original_id``."""
    non_id_columns = table.columns[1:]
    originals = (
        df.groupBy(*non_id_columns)
        .agg(F.min(table.id).alias("original_id"), F.count("*").alias("entries"))
        .where(F.col("entries") > 1)
        .drop("entries")
    )
    return match(df, originals, non_id_columns).where(
        F.col(table.id) > F.col("original_id")
    )


def find_duplicate_prescriptions(
    treatments: DataFrame, medicines: DataFrame
) -> DataFrame:
    """Return prescriptions duplicated under a new id, with the excess cost of each."""
    return (
        find_duplicate_rows(treatments, TREATMENT)
        .join(medicines, "medicine_id", "left")
        .select(
            "treatment_id",
            F.col("original_id").alias("original_treatment_id"),
            "visit_id",
            "medicine_id",
            prescription_cost().cast("decimal(28,4)").alias("excess_cost"),
        )
    )


def find_duplicate_encounters(hospital: Hospital) -> DataFrame:
    """Return visits and stays duplicated under a new id. A duplicate stay inflates every later visit's case count."""
    return union_all(
        find_duplicate_rows(hospital.read(table), table).select(
            *_source_row_columns(table), "original_id", "patient_id"
        )
        for table in (VISIT, BED_ALLOCATION)
    )


def _source_row_columns(table: Table) -> list[Column]:
    return [F.lit(table.name).alias("table_name"), F.col(table.id).alias("row_id")]


def find_implausible_dosages(
    treatments: DataFrame, outlier_factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Return dosages that are non-positive or above ``outlier_factor`` times the medicine's median positive dosage."""
    dosage = F.col("dosage_mg")
    medians = exact_median(
        treatments.where(dosage > 0), "medicine_id", "dosage_mg", _DOSAGE_BUCKET_MG
    ).select(
        "medicine_id", F.col("median").cast("decimal(9,3)").alias("median_dosage_mg")
    )
    reason = F.when(dosage <= 0, "not_positive").when(
        dosage > F.col("median_dosage_mg") * outlier_factor, "too_high"
    )
    return (
        match(treatments, materialize_lookup(medians), ["medicine_id"], "left")
        .select(
            "treatment_id",
            "medicine_id",
            "dosage_mg",
            "median_dosage_mg",
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def find_out_of_order_dates(hospital: Hospital) -> DataFrame:
    """Return rows whose dates are out of chronological order, with the size of the gap in ``days``.

    Flags a discharge before its admission, an outcome before its visit, and a visit after the patient's
    first recorded death.
    """

    def select_violations(
        df: DataFrame, table: Table, issue: str, gap_days: Column
    ) -> DataFrame:
        invalid_df = df.where(gap_days > 0)
        return invalid_df.select(
            *_source_row_columns(table),
            "patient_id",
            F.lit(issue).alias("issue"),
            gap_days.alias("days"),
        )

    outcomes = hospital.outcome.join(hospital.visit, "visit_id")
    death_dates = (
        outcomes.where(is_deceased())
        .groupBy("patient_id")
        .agg(F.min("outcome_date").alias("died"))
    )
    deceased_patient_visits = match(hospital.visit, death_dates, ["patient_id"])
    return union_all(
        [
            select_violations(
                hospital.bed_allocation,
                BED_ALLOCATION,
                "discharge_before_admission",
                -stay_length(),
            ),
            select_violations(
                outcomes,
                OUTCOME,
                "outcome_before_visit",
                F.datediff("visit_date", "outcome_date"),
            ),
            select_violations(
                deceased_patient_visits,
                VISIT,
                "visit_after_death",
                F.datediff("visit_date", "died"),
            ),
        ]
    )
