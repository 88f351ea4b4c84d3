"""Doctor performance reports based on patient outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.hospital import is_readmitted, is_recovered, stay_length
from wardhouse.functions.numbers import (
    zero_if_null,
    rounded_percent,
    rounded_ratio,
    sum_columns,
)
from wardhouse.operators.frames import match
from wardhouse.operators.ordered import rank_rows
from wardhouse.reports.measures import (
    CASE_COUNT_COLUMNS,
    sum_case_counts,
    outcome_rates,
    weighted_cost,
)
from wardhouse.session import checkpoint
from wardhouse.sources.tables import Hospital
from wardhouse.warehouse.cases import with_outcome_status
from wardhouse.warehouse.facts import StarSchema

# Minimum sample size for a doctor's rates to be meaningful.
MIN_DOCTOR_CASES = 30


def ranking(star: StarSchema, min_cases: int = MIN_DOCTOR_CASES) -> DataFrame:
    """Rank doctors with at least ``min_cases`` by rounded recovery rate, then readmission rate, then case volume."""
    doctor_metrics = (
        star.facts.groupBy("doctor_sk")
        .agg(*sum_case_counts(), weighted_cost().alias("weighted_avg_treatment_cost"))
        .where(F.col("total_cases") >= min_cases)
        .withColumns(outcome_rates())
    )
    doctor_columns = ("doctor_id", "specialization", "department")
    ranked = rank_rows(
        star.dimensions.label(doctor_metrics, *doctor_columns),
        scores=["recovery_rate_pct", "readmission_rate_pct", "total_cases"],
        order=[
            F.desc("recovery_rate_pct"),
            F.asc("readmission_rate_pct"),
            F.desc("total_cases"),
        ],
        name="performance_rank",
    )
    return ranked.select(
        *doctor_columns,
        *CASE_COUNT_COLUMNS,
        *outcome_rates(),
        "weighted_avg_treatment_cost",
        "performance_rank",
    ).orderBy("performance_rank", "doctor_id")


def compare_doctors_to_peers(
    star: StarSchema, min_cases: int = MIN_DOCTOR_CASES
) -> DataFrame:
    """Compare each doctor's recoveries with the number expected for their specialization and disease mix."""
    count_aggs = sum_columns("total_cases", "recovered_cases")
    caseload = star.facts.groupBy("doctor_sk", "disease_sk").agg(*count_aggs)
    caseload = checkpoint(
        star.dimensions.label(caseload, "doctor_id", "specialization")
    )
    peer_keys = ["specialization", "disease_sk"]
    peer_rates = caseload.groupBy(*peer_keys).agg(
        (F.sum("recovered_cases") / F.sum("total_cases")).alias("peer_rate")
    )
    return (
        match(caseload, peer_rates, peer_keys)
        .groupBy("doctor_id", "specialization")
        .agg(
            *count_aggs,
            F.sum(F.col("total_cases") * F.col("peer_rate")).alias(
                "expected_recovered"
            ),
        )
        .where(F.col("total_cases") >= min_cases)
        .withColumn(
            "recovery_ratio", F.try_divide("recovered_cases", "expected_recovered")
        )
    )


def compute_doctor_performance(hospital: Hospital) -> DataFrame:
    """Compute every doctor's visit count, average patient stay and outcomes from the operational tables.

    Each visit is weighted by its patient's all-time stay count, but the recovery rate divides by unweighted
    visits, so it can exceed 100%. Stays are pre-aggregated per patient to avoid a visit-to-stay join fan-out.
    """
    visit_counts = (
        with_outcome_status(hospital.visit, hospital)
        .groupBy("doctor_id", "patient_id")
        .agg(
            F.count("*").alias("visits"),
            F.count_if(is_recovered()).alias("recovered"),
            F.count_if(is_readmitted()).alias("readmitted"),
        )
    )
    stay_totals = hospital.bed_allocation.groupBy("patient_id").agg(
        F.count("*").alias("stays"),
        F.count(stay_length()).alias("timed"),
        F.sum(stay_length()).alias("days"),
    )
    weight = F.coalesce("stays", F.lit(1))
    doctor_totals = (
        match(visit_counts, stay_totals, ["patient_id"], "left")
        .groupBy("doctor_id")
        .agg(
            F.sum("visits").alias("visits"),
            F.sum(F.col("recovered") * weight).alias("recovered"),
            F.sum(F.col("readmitted") * weight).alias("readmitted"),
            F.sum(F.col("visits") * F.col("timed")).alias("timed"),
            F.sum(F.col("visits").cast("decimal(18,0)") * F.col("days")).alias("days"),
        )
    )
    return hospital.doctor.join(doctor_totals, "doctor_id", "left").select(
        "doctor_id",
        "specialization",
        "experience_years",
        zero_if_null("visits").alias("total_visits"),
        rounded_ratio(F.col("days"), F.col("timed"), places=4).alias(
            "avg_patient_stay"
        ),
        zero_if_null("recovered").alias("recovered_count"),
        zero_if_null("readmitted").alias("readmission_count"),
        rounded_percent(F.col("recovered"), F.col("visits")).alias("recovery_rate_pct"),
    )
