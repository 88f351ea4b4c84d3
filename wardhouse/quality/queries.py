"""Query entry points that run the data quality checks on a folder of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.functions.dates import AS_OF_DATE
from wardhouse.quality import deliveries, health, rules, suspects
from wardhouse.schema import DELIVERED_TABLES, INPUT_TABLES
from wardhouse.sources.tables import Hospital
from wardhouse.warehouse.facts import StarSchema, build_scratch_warehouse


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the required columns of the operational tables and feeds."""
    return rules.missing_values(
        Hospital.from_folder(spark, data_dir).read, DELIVERED_TABLES
    )


def check_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values outside their column's allowed set or below its minimum."""
    return rules.values_outside_domain(
        Hospital.from_folder(spark, data_dir).read, INPUT_TABLES
    )


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their column's maximum length."""
    return rules.overlong_text(Hospital.from_folder(spark, data_dir).read, INPUT_TABLES)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, distinguishing exact redeliveries from conflicting rows."""
    return rules.repeated_keys(
        Hospital.from_folder(spark, data_dir).read, DELIVERED_TABLES
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operational rows whose foreign key has no matching parent row."""
    return rules.orphans(Hospital.from_folder(spark, data_dir).read, INPUT_TABLES)


def rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each rule in each operational table."""
    return rules.build_scorecard(
        Hospital.from_folder(spark, data_dir).read, INPUT_TABLES
    )


def check_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discharges before admission, outcomes before their visit and visits after a recorded death."""
    return suspects.find_out_of_order_dates(Hospital.from_folder(spark, data_dir))


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the fact measures would fit the narrower types of a relational copy of the warehouse."""
    return health.check_type_overflows(
        StarSchema.derived(Hospital.from_folder(spark, data_dir))
    )


def fact_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fact date and the fact row count shown in the dashboard header."""
    return health.compute_freshness(
        StarSchema.derived(Hospital.from_folder(spark, data_dir))
    )


def data_quality(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Load the warehouse and measure its freshness, size and referential integrity."""
    return health.compute_health_metrics(
        StarSchema.stored(
            build_scratch_warehouse(Hospital.from_folder(spark, data_dir))
        ),
        as_of,
    )


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays that begin while the patient still occupies another bed."""
    return suspects.find_overlapping_stays(
        Hospital.from_folder(spark, data_dir).bed_allocation
    )


def inpatient_stay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inpatient visits without an admission, and admissions without an inpatient visit."""
    hospital = Hospital.from_folder(spark, data_dir)
    return suspects.find_unmatched_admissions(hospital.visit, hospital.bed_allocation)


def overdue_open_stays(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Find open stays longer than 14 days, which long-stay alerts do not cover."""
    return suspects.find_overdue_stays(
        Hospital.from_folder(spark, data_dir).bed_allocation, as_of
    )


def double_entered_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate prescriptions and the excess cost they add."""
    hospital = Hospital.from_folder(spark, data_dir)
    return suspects.find_duplicate_prescriptions(hospital.treatment, hospital.medicine)


def double_entered_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate visits and stays, which inflate the warehouse's case counts."""
    return suspects.find_duplicate_encounters(Hospital.from_folder(spark, data_dir))


def dosage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dosages that are non-positive or far above the median for their medicine."""
    return suspects.find_implausible_dosages(
        Hospital.from_folder(spark, data_dir).treatment
    )


def feed_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily redeliveries, late arrivals and maximum lag for stay changes and admission requests."""
    return deliveries.compute_lateness_metrics(
        Hospital.from_folder(spark, data_dir).read
    )
