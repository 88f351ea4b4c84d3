"""Entry points for population-level clinical queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.clinical import caseloads, cohorts, estimates, outcomes
from wardhouse.functions.dates import Period
from wardhouse.schema import VISIT
from wardhouse.sources.store import Snapshot, Store
from wardhouse.sources.tables import Hospital

_COMPARISON_YEARS = Period.parse("2022-01-01", "2022-12-31"), Period.parse(
    "2023-01-01", "2023-12-31"
)


def outcomes_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readmission, recovery and mortality metrics by disease category, age group and gender."""
    return outcomes.by_demographics(Hospital.from_folder(spark, data_dir))


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-diagnosed disease pairs with their strength of association and readmission rate."""
    return outcomes.find_comorbidities(Hospital.from_folder(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct patient counts by month and disease category, with subtotals."""
    return estimates.estimate_distinct_patients(Hospital.from_folder(spark, data_dir))


def approx_stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of length of stay, to assess the long-stay threshold."""
    return estimates.stay_percentiles(Hospital.from_folder(spark, data_dir))


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of visit cost by month."""
    return estimates.cost_percentiles(Hospital.from_folder(spark, data_dir))


def doctor_patient_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact monthly and rolling-year patient counts per doctor, including new and lapsed patients."""
    store = Store.scratch_over(spark, data_dir)
    # Backfill the history, then load the latest months incrementally, as a monthly job would.
    for period in (Period.parse(end="2023-11-30"), Period.parse("2023-12-01")):
        with store.transaction() as transaction:
            caseloads.load_months(transaction, transaction.read(VISIT), period)
    return caseloads.panels(store.snapshot())


def _build_cohort_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    store = Store.scratch_over(spark, data_dir)
    with store.transaction() as transaction:
        cohorts.load_months(transaction, Hospital(transaction.read))
    return store.snapshot()


def distinct_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact distinct visits and patients per disease category by month, quarter and year from stored bitmaps."""
    return cohorts.distinct_counts(_build_cohort_snapshot(spark, data_dir))


def disease_patient_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact year-over-year counts of retained and new patients for each disease."""
    return cohorts.compute_retention(
        _build_cohort_snapshot(spark, data_dir), *_COMPARISON_YEARS
    )
