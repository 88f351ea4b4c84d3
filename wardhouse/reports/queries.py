"""Entry points that run each report against a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.reports import costs, diseases, doctors, volumes, wards
from wardhouse.sources.tables import Hospital
from wardhouse.warehouse.calendar import build_calendar_filter
from wardhouse.warehouse.facts import StarSchema, build_scratch_warehouse


def _build_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    return StarSchema.derived(Hospital.from_folder(spark, data_dir))


def _cases(spark: SparkSession, data_dir: str) -> StarSchema:
    return StarSchema.of_cases(Hospital.from_folder(spark, data_dir))


def disease_resource_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cases, bed-days and spend per disease, with a three-month moving average."""
    return diseases.resource_trend(_build_star_schema(spark, data_dir))


def readmission_by_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readmission and recovery rates for diseases with at least 25 cases."""
    return diseases.readmission_rates(_cases(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases, bed-days and spend per disease category, with subtotals by month, quarter and year."""
    return diseases.build_category_rollup(_build_star_schema(spark, data_dir))


def doctor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank doctors with at least 30 cases by patient outcomes."""
    return doctors.ranking(_build_star_schema(spark, data_dir))


def doctor_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each doctor's recoveries with the number expected from peer rates for the same diseases."""
    return doctors.compare_doctors_to_peers(_cases(spark, data_dir))


def doctor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits, average patient stay and outcomes per doctor, including doctors with no visits."""
    return doctors.compute_doctor_performance(Hospital.from_folder(spark, data_dir))


def ward_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ward's monthly utilization and utilization band."""
    return wards.utilization(_build_star_schema(spark, data_dir))


def chronic_ward_overload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ward's streaks of three or more consecutive months at high or critical utilization."""
    return wards.find_chronic_overload(_build_star_schema(spark, data_dir))


def cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly cost per case and its month-over-month change."""
    return costs.monthly_cost(_build_star_schema(spark, data_dir))


def cost_by_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per disease, splitting each visit's cost equally across its diagnoses."""
    return costs.compute_cost_per_disease(Hospital.from_folder(spark, data_dir))


def cost_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five medicines by spend increase for each month."""
    return costs.find_top_medicine_spend_increases(
        Hospital.from_folder(spark, data_dir)
    )


def monthly_case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly case, diagnosis and visit counts, with the case inflation caused by earlier stays."""
    return volumes.compute_case_inflation(Hospital.from_folder(spark, data_dir))


def daily_visit_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient throughput for every calendar day, including days with no visits."""
    return volumes.count_daily_visits(Hospital.from_folder(spark, data_dir).visit)


def quarter_review(
    spark: SparkSession,
    data_dir: str,
    quarter: str = "2023-Q2",
    earlier: str = "2022-Q2",
) -> DataFrame:
    """Compare two quarters per disease, reading only their six month partitions from a persisted warehouse."""
    star = StarSchema.stored(
        build_scratch_warehouse(Hospital.from_folder(spark, data_dir))
    )
    return diseases.compare_periods(
        star, build_calendar_filter(quarter), build_calendar_filter(earlier)
    )
