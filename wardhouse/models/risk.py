"""Predict readmission risk and length of stay from data available when a patient arrives."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.hospital import is_inpatient, is_readmitted, stay_length
from wardhouse.functions.numbers import integer_divide
from wardhouse.models.factors import (
    CONDITION_FEATURES,
    amount,
    chance,
    fit_predict,
    build_condition_features,
)
from wardhouse.operators.spans import VALID_FROM, VALID_UNTIL, busy_keys, join_spans
from wardhouse.session import checkpoint
from wardhouse.sources.tables import Hospital

# Longer stays, and those with a negative length, are treated as data entry errors.
MAX_USABLE_STAY_DAYS = 60
# A visit provides features for stays that begin within this many days of it, such as a transfer.
_VISIT_RELEVANCE_DAYS = 30


def predict_readmission_risk(hospital: Hospital, cutoff: date) -> DataFrame:
    """Predict the readmission probability of each visit on or after ``cutoff``, training on earlier outcomes."""
    feature_cols = ("visit_type", "age_group", "experience", *CONDITION_FEATURES)
    visits = checkpoint(
        hospital.visit.join(hospital.patient, "patient_id", "left")
        .join(hospital.doctor, "doctor_id", "left")
        .join(hospital.outcome, "visit_id", "left")
        .join(build_condition_features(hospital), "visit_id", "left")
        .withColumns(
            {
                "experience": integer_divide(F.col("experience_years"), 8),
                "readmitted": is_readmitted(),
            }
        )
        .select("visit_id", "visit_date", "outcome_date", "readmitted", *feature_cols)
    )
    train_df = visits.where(
        (F.col("visit_date") < cutoff) & (F.col("outcome_date") < cutoff)
    )
    labelled = train_df.withColumn("label", F.col("readmitted").cast("double"))
    scored = fit_predict(
        labelled, visits.where(F.col("visit_date") >= cutoff), feature_cols, chance
    )
    return scored.select("visit_id", F.col("prediction").alias("risk"), "readmitted")


def _build_latest_visit_spans(hospital: Hospital) -> DataFrame:
    """Return the date range in which each visit is the patient's latest. Inpatient visits win same-day ties."""
    preferred_visit = F.max(F.struct(is_inpatient(), "visit_id", "visit_type"))
    next_visit_date = F.lead("visit_date").over(
        Window.partitionBy("patient_id").orderBy("visit_date")
    )
    return (
        hospital.visit.groupBy("patient_id", "visit_date")
        .agg(preferred_visit.alias("visit"))
        .select(
            "patient_id",
            "visit_date",
            "visit.visit_id",
            "visit.visit_type",
            F.col("visit_date").alias(VALID_FROM),
            F.least(
                next_visit_date, F.date_add("visit_date", _VISIT_RELEVANCE_DAYS)
            ).alias(VALID_UNTIL),
        )
        .join(build_condition_features(hospital), "visit_id", "left")
    )


def predict_length_of_stay(hospital: Hospital, cutoff: date) -> DataFrame:
    """Predict the typical length of each stay admitted on or after ``cutoff``, training on stays that ended before it.

    The label is log-transformed, which makes feature effects multiplicative and limits the influence of the long tail.
    """
    feature_cols = (
        "ward_type",
        "age_group",
        "visit_type",
        "seen_that_day",
        *CONDITION_FEATURES,
    )
    enriched_stays = hospital.bed_allocation.join(
        hospital.ward, "ward_id", "left"
    ).join(hospital.patient, "patient_id", "left")
    hot_keys = busy_keys("patient_id", hospital.bed_allocation)
    stays = checkpoint(
        join_spans(
            enriched_stays,
            _build_latest_visit_spans(hospital),
            "patient_id",
            "admit_date",
            hot_keys,
        )
        .withColumns(
            {
                "seen_that_day": F.col("visit_date") == F.col("admit_date"),
                "actual_days": stay_length(),
            }
        )
        .select(
            "allocation_id",
            "admit_date",
            "discharge_date",
            "actual_days",
            *feature_cols,
        )
    )
    train_df = stays.where(
        (F.col("discharge_date") < cutoff)
        & F.col("actual_days").between(0, MAX_USABLE_STAY_DAYS)
    )
    labelled = train_df.withColumn("label", F.log1p("actual_days"))
    scored = fit_predict(
        labelled, stays.where(F.col("admit_date") >= cutoff), feature_cols, amount
    )
    predicted_days = F.least(
        F.greatest(F.expm1("prediction"), F.lit(0.0)),
        F.lit(float(MAX_USABLE_STAY_DAYS)),
    )
    return scored.select(
        "allocation_id", predicted_days.alias("predicted_days"), "actual_days"
    )
