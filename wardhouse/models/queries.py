"""Query entry points that run the planning models on a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.models import demand, risk, segments
from wardhouse.sources.tables import Hospital

# Models train on data known before this date and score records on or after it.
TRAINING_CUTOFF = date(2023, 7, 1)


def readmission_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted readmission probability and actual outcome of each visit on or after ``cutoff``."""
    return risk.predict_readmission_risk(Hospital.from_folder(spark, data_dir), cutoff)


def stay_length_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the length predicted at admission and the actual length of each stay from ``cutoff`` onwards."""
    return risk.predict_length_of_stay(Hospital.from_folder(spark, data_dir), cutoff)


def admission_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily admissions per ward type for the four weeks after the calendar ends."""
    hospital = Hospital.from_folder(spark, data_dir)
    return demand.forecast_admissions(hospital.ward, hospital.bed_allocation)


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient to one of five segments based on their visits, stays and bed-days."""
    return segments.segment_patients(Hospital.from_folder(spark, data_dir))
