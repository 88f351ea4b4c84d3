"""Entry points for patient flow queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.flow import census, journeys, networks
from wardhouse.sources.tables import Hospital


def ward_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupied beds, admissions and discharges per ward and day."""
    hospital = Hospital.from_folder(spark, data_dir)
    return census.daily_census(hospital.ward, hospital.bed_allocation)


def visit_current_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with the patient's latest stay as of the visit date."""
    hospital = Hospital.from_folder(spark, data_dir)
    return journeys.with_latest_stay(hospital.visit, hospital.bed_allocation)


def readmissions_within_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag 30-day readmissions from stay dates, regardless of the recorded outcome status."""
    return journeys.with_next_stay(Hospital.from_folder(spark, data_dir).bed_allocation)


def readmission_status_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day admission rate for each recorded outcome status, to validate the readmission reports."""
    return journeys.readmissions_by_status(Hospital.from_folder(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's transfers and readmissions into episodes of care."""
    return journeys.build_episodes(Hospital.from_folder(spark, data_dir).bed_allocation)


def ward_transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wards into networks connected by patient transfers, for joint capacity planning."""
    hospital = Hospital.from_folder(spark, data_dir)
    return networks.ward_networks(hospital.ward, hospital.bed_allocation)


def doctor_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score doctors by PageRank over patient handovers between consecutive visits."""
    hospital = Hospital.from_folder(spark, data_dir)
    return networks.referral_rank(hospital.doctor, hospital.visit)
