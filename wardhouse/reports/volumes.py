"""Volume reports: patient, visit and case counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import (
    DEFAULT_CALENDAR,
    Period,
    month_key,
    year_and_month,
)
from wardhouse.functions.hospital import is_inpatient
from wardhouse.sources.tables import Hospital
from wardhouse.warehouse.cases import (
    SkewedPatients,
    diseases_per_visit,
    with_stay_totals,
)
from wardhouse.warehouse.dimensions import build_date_dimension


def compute_case_inflation(
    hospital: Hospital, calendar: Period = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute the expected monthly warehouse case count, with the underlying diagnosis and visit counts.

    Each visit contributes its diagnosis count times its patient's earlier stay count. The counts come from
    the operational tables, so they can be used to reconcile a warehouse load independently.
    """
    visits = (
        hospital.visit.where(calendar.covers("visit_date"))
        .join(hospital.doctor, "doctor_id", "semi")
        .join(diseases_per_visit(hospital.diagnosis, hospital.disease), "visit_id")
        .withColumn("diagnoses", F.size("diseases"))
    )
    return (
        with_stay_totals(
            visits, hospital.bed_allocation, wards=[], busy=SkewedPatients.of(hospital)
        )
        .groupBy(month_key("visit_date").alias("month_id"))
        .agg(
            F.sum(F.col("cases") * F.col("diagnoses")).alias("total_cases"),
            F.sum("diagnoses").alias("diagnoses"),
            F.count("*").alias("visits"),
        )
        .select(*year_and_month(), "total_cases", "diagnoses", "visits")
        .withColumn("inflation", F.col("total_cases") / F.col("diagnoses"))
        .orderBy("year_num", "month_num")
    )


def count_daily_visits(
    visits: DataFrame, calendar: Period = DEFAULT_CALENDAR
) -> DataFrame:
    """Count visits, inpatient visits and distinct patients for every calendar day."""
    daily_counts = (
        visits.where(calendar.covers("visit_date"))
        .groupBy(F.col("visit_date").alias("full_date"))
        .agg(
            F.count("*").alias("visits"),
            F.count_if(is_inpatient()).alias("inpatient_visits"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )
    dim_date = build_date_dimension(visits.sparkSession, calendar)
    count_columns = ["visits", "inpatient_visits", "patients"]
    return (
        dim_date.join(daily_counts, "full_date", "left")
        .select(*dim_date.columns, *count_columns)
        .fillna(0, count_columns)
    )
