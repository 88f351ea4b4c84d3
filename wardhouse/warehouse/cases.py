"""Derive cases, the unit counted by the warehouse, from the operational tables.

A case is a combination of one visit, one disease diagnosed at that visit, and one stay of the patient
that began on or before the visit. Stays have no visit id, so *every* earlier stay matches, however
long ago it ended: a returning patient's visit fans out into several cases, each with the visit's full
cost. A visit with no matching stay produces one case per disease.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.hospital import (
    is_readmitted,
    is_recovered,
    prescription_cost,
    stay_length,
)
from wardhouse.functions.numbers import zero_if_null, rounded_ratio
from wardhouse.operators.frames import union_all
from wardhouse.operators.spans import VALID_FROM, VALID_UNTIL, busy_keys, join_spans
from wardhouse.schema import SEVERITIES, VISIT
from wardhouse.session import run_concurrently
from wardhouse.sources.tables import Hospital

# The largest amount that a decimal(10,2) money column can hold.
MONEY_LIMIT = Decimal("99999999.99")

# Additive measures, which can be summed over any grouping of cases.
CASE_TOTALS = (
    "total_cases",
    "recovered_cases",
    "readmitted_cases",
    "timed_cases",
    "total_bed_days",
    "priced_cases",
    "total_cost",
)


def treatment_costs(hospital: Hospital) -> DataFrame:
    """Return the exact ``treatment_cost`` of each visit id with a prescription for a known medicine."""
    return (
        hospital.treatment.join(hospital.medicine, "medicine_id")
        .groupBy("visit_id")
        .agg(F.sum(prescription_cost()).cast("decimal(28,4)").alias("treatment_cost"))
    )


def cost_per_visit(hospital: Hospital) -> DataFrame:
    """Return every visit with its cost, priced and unpriced prescription counts, and an overflow flag."""
    costs_df = (
        hospital.treatment.join(hospital.medicine, "medicine_id", "left")
        .groupBy("visit_id")
        .agg(
            F.count("unit_cost").alias("priced"),
            F.count_if(F.col("unit_cost").isNull()).alias("unpriced"),
            F.sum(prescription_cost()).cast("decimal(28,4)").alias("treatment_cost"),
        )
    )
    return hospital.visit.join(costs_df, "visit_id", "left").select(
        "visit_id",
        zero_if_null("priced").alias("priced_treatments"),
        zero_if_null("unpriced").alias("unpriced_treatments"),
        "treatment_cost",
        (F.abs(F.round(zero_if_null("treatment_cost"), 2)) > MONEY_LIMIT).alias(
            "out_of_range"
        ),
    )


def distinct_diagnosis_codes(hospital: Hospital) -> DataFrame:
    """Return the distinct disease codes of each visit id, including unknown codes."""
    return hospital.diagnosis.select("visit_id", "disease_code").dropna().distinct()


def diseases_per_visit(
    diagnoses_df: DataFrame, diseases_df: DataFrame, column: str = "disease_code"
) -> DataFrame:
    """Collect the distinct ``column`` values of the known diseases diagnosed for each visit id.

    Duplicates are removed before the shuffle, and ``diseases_df`` bounds the array size however many
    diagnoses a visit has.
    """
    return (
        diagnoses_df.join(diseases_df, "disease_code")
        .groupBy("visit_id")
        .agg(F.collect_set(column).alias("diseases"))
    )


def with_outcome_status(visits_df: DataFrame, hospital: Hospital) -> DataFrame:
    """Add each visit's outcome ``status``. A visit has at most one outcome."""
    return visits_df.join(
        hospital.outcome.select("visit_id", "status"), "visit_id", "left"
    )


def with_status_and_cost(visits_df: DataFrame, hospital: Hospital) -> DataFrame:
    """Add each visit's ``status`` and ``treatment_cost``; either may be null."""
    return with_outcome_status(visits_df, hospital).join(
        treatment_costs(hospital), "visit_id", "left"
    )


def build_visit_records(hospital: Hospital) -> DataFrame:
    """Return one row per visit with its known diseases, their highest severity, its outcome and its cost.

    All three joins use ``visit_id`` as the join key, so tables bucketed by visit need no shuffle.
    """
    max_severity_rank = F.max(
        F.array_position(F.lit(list(SEVERITIES)), F.col("severity"))
    ).cast("int")
    diagnoses_df = (
        hospital.diagnosis.join(hospital.disease, "disease_code", "semi")
        .groupBy("visit_id")
        .agg(
            F.sort_array(F.collect_set("disease_code")).alias("codes"),
            max_severity_rank.alias("worst"),
        )
    )
    return (
        with_status_and_cost(hospital.visit, hospital)
        .join(diagnoses_df, "visit_id", "left")
        .select(
            *VISIT.columns,
            zero_if_null(F.array_size("codes")).alias("diseases"),
            F.array_join("codes", " ").alias("disease_codes"),
            F.get(F.lit(list(SEVERITIES)), F.col("worst") - 1).alias("worst_severity"),
            F.col("status").alias("outcome_status"),
            "treatment_cost",
        )
    )


@dataclass(frozen=True)
class SkewedPatients:
    """Skewed patient ids, such as a walk-in placeholder, with too many visits or stays for a single task."""

    by_visits: list[int]
    by_stays: list[int]

    @classmethod
    def of(cls, hospital: Hospital) -> SkewedPatients:
        jobs = [
            partial(busy_keys, "patient_id", df)
            for df in (hospital.visit, hospital.bed_allocation)
        ]
        return cls(*run_concurrently(hospital.visit.sparkSession, jobs))


def with_stay_totals(
    visits_df: DataFrame,
    stays_df: DataFrame,
    wards: Sequence[str],
    busy: SkewedPatients,
) -> DataFrame:
    """Return one row per visit and ward of earlier stays, weighted by ``cases``, the case count per disease.

    Joining visits directly to stays would produce a cross product per patient. Instead, stays are
    aggregated by patient, ward and day into running totals, and each visit is joined to the total
    per ward that is valid on its date. ``wards`` lists the columns of ``stays_df`` that identify the ward.
    """
    if not busy.by_stays:
        # Without skew, map-side aggregation is unnecessary, so the groupBy and the window can share one shuffle.
        stays_df = stays_df.repartition("patient_id")
    date_window = Window.partitionBy("patient_id", *wards).orderBy("admit_date")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals_df = (
        stays_df.groupBy("patient_id", *wards, "admit_date")
        .agg(
            F.count("*").alias("cases"),
            F.count(stay_length()).alias("timed"),
            F.sum(stay_length()).alias("days"),
        )
        .select(
            "patient_id",
            *wards,
            F.col("admit_date").alias(VALID_FROM),
            F.lead("admit_date").over(date_window).alias(VALID_UNTIL),
            *(
                F.sum(name).over(cumulative_window).alias(name)
                for name in ("cases", "timed", "days")
            ),
        )
    )
    joined_df = join_spans(
        visits_df,
        running_totals_df,
        "patient_id",
        "visit_date",
        busy.by_visits + busy.by_stays,
    )
    return joined_df.fillna({"cases": 1, "timed": 0})


def with_case_totals(weighted_df: DataFrame) -> DataFrame:
    """Add the ``CASE_TOTALS`` measures to the output of ``with_stay_totals``."""

    def case_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("cases")).otherwise(0)

    return weighted_df.withColumns(
        {
            "total_cases": F.col("cases"),
            "recovered_cases": case_count_if(is_recovered()),
            "readmitted_cases": case_count_if(is_readmitted()),
            "timed_cases": F.col("timed"),
            "total_bed_days": F.col("days"),
            "priced_cases": case_count_if(F.col("treatment_cost").isNotNull()),
            "total_cost": F.col("treatment_cost") * F.col("cases"),
        }
    )


def with_averages(totals_df: DataFrame) -> DataFrame:
    """Add the average stay length and cost, ignoring nulls. Despite its name, ``avg_recovery_days`` is a stay length."""
    return totals_df.withColumns(
        {
            "avg_recovery_days": rounded_ratio(
                F.col("total_bed_days"), F.col("timed_cases")
            ),
            "avg_treatment_cost": rounded_ratio(
                F.col("total_cost"), F.col("priced_cases")
            ),
        }
    )


def list_cases(hospital: Hospital) -> DataFrame:
    """Return one row per case, for tracing a metric to its source rows. The warehouse load never builds this."""
    diagnosed_df = with_status_and_cost(hospital.visit, hospital).join(
        distinct_diagnosis_codes(hospital), "visit_id"
    )
    stays_df = hospital.bed_allocation.withColumns(
        {"days_stayed": stay_length(), VALID_FROM: F.col("admit_date")}
    )
    # A placeholder interval for the time before a patient's first stay allows an inner join, in which
    # Spark can also split partitions skewed by a patient with many stays.
    placeholder_spans_df = (
        union_all([hospital.visit.select("patient_id"), stays_df])
        .groupBy("patient_id")
        .agg(F.min("admit_date").alias(VALID_UNTIL))
    )
    skewed_keys = busy_keys("patient_id", hospital.visit)
    return join_spans(
        diagnosed_df,
        union_all([stays_df, placeholder_spans_df]),
        "patient_id",
        "visit_date",
        skewed_keys,
        "inner",
    ).select(
        "visit_id",
        "disease_code",
        "allocation_id",
        "visit_date",
        "doctor_id",
        F.col("status").alias("outcome_status"),
        "days_stayed",
        "ward_id",
        "treatment_cost",
    )
