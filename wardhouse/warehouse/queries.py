"""Single-call warehouse queries. Loads run against a scratch store and return the stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.functions.dates import Period
from wardhouse.plans.stay_changes import DownstreamUpdates, process_changes
from wardhouse.sources.store import Store
from wardhouse.sources.tables import Hospital
from wardhouse.sources.visit_buckets import bucket_by_visit, read_bucketed_hospital
from wardhouse.warehouse import cases, dimensions, facts, incremental
from wardhouse.warehouse.calendar import extend_calendar
from wardhouse.warehouse.facts import StarSchema, build_scratch_warehouse


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five dimensions and return their members with their surrogate keys."""
    store = Store.scratch(spark)
    with store.transaction() as transaction:
        dimensions.refresh_dimensions(
            transaction, Hospital.from_folder(spark, data_dir, verify=True)
        )
    dimensions.report_dimensions(store.snapshot())
    return dimensions.list_members(store.snapshot())


def load_fact_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the periodic warehouse refresh and return the stored facts with their natural keys."""
    store = Store.scratch(spark)
    facts.load_warehouse(store, Hospital.from_folder(spark, data_dir, verify=True))
    return StarSchema.stored(store.snapshot()).with_natural_keys()


def fact_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh and reconcile the extracted, aggregated, loaded and skipped case counts."""
    hospital = Hospital.from_folder(spark, data_dir)
    return facts.audit_load(hospital, build_scratch_warehouse(hospital))


def skipped_fact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case groups that a refresh skips, each with its skip reason."""
    return facts.find_skipped_groups(Hospital.from_folder(spark, data_dir))


def extract_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse's source cases, each a visit with a diagnosis and an earlier stay of the same patient."""
    return cases.list_cases(Hospital.from_folder(spark, data_dir))


def visit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the medication cost per visit, flagging amounts that would overflow a money column."""
    return cases.cost_per_visit(Hospital.from_folder(spark, data_dir))


def labelled_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts joined to their dimensions as a denormalized dataset for reporting tools."""
    return StarSchema.derived(Hospital.from_folder(spark, data_dir)).labelled()


def refresh_facts_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, then update only the facts affected by the stay change feed."""
    store = Store.scratch_over(spark, data_dir)
    with store.transaction() as transaction:
        facts.refresh_warehouse(transaction, Hospital(transaction.read))
    with store.transaction() as transaction:
        process_changes(
            transaction,
            Hospital.from_folder(spark, data_dir).stay_change,
            DownstreamUpdates.FACTS,
        )
    return StarSchema.stored(store.snapshot()).with_natural_keys()


def fact_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published monthly ward metrics changed by late-arriving stay corrections."""
    hospital = Hospital.from_folder(spark, data_dir)
    return incremental.find_restatements(hospital, hospital.stay_change)


def extend_warehouse_calendar(
    spark: SparkSession,
    data_dir: str,
    start: str = "2021-12-01",
    end: str = "2024-12-31",
) -> DataFrame:
    """Load the warehouse, extend its calendar, and return all facts, including backfills, with date attributes."""
    store = Store.scratch(spark)
    hospital = Hospital.from_folder(spark, data_dir, verify=True)
    with store.transaction() as transaction:
        facts.refresh_warehouse(transaction, hospital)
    extend_calendar(store, hospital, Period.parse(start, end))
    return StarSchema.stored(store.snapshot()).with_natural_keys(
        "day_of_week", "quarter", "year_num"
    )


def visit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the four care tables by visit, then join visits to diagnoses, outcomes and costs without a shuffle."""
    snapshot = Store.scratch_over(spark, data_dir).snapshot()
    bucket_by_visit(snapshot)
    return cases.build_visit_records(read_bucketed_hospital(snapshot))
