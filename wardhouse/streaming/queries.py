"""Batch entry points for the streaming jobs. Each backfills from the input tables and returns the stored result."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardhouse import schema
from wardhouse.operations.alerts import CROSSING_COLUMNS, STAY_ALERT_COLUMNS
from wardhouse.operations.stays import get_current_stays, compute_ward_totals
from wardhouse.plans.stay_changes import DownstreamUpdates
from wardhouse.session import run_concurrently
from wardhouse.sources.store import Snapshot, Store
from wardhouse.sources.tables import Hospital, read_table
from wardhouse.streaming import beds, counts, crossings
from wardhouse.streaming.feeds import Sink, backfill
from wardhouse.warehouse.dimensions import refresh_dimensions
from wardhouse.warehouse.facts import StarSchema


def _create_scratch_store(
    spark: SparkSession, data_dir: str, *looked_up: schema.Table
) -> Store:
    """Create a scratch store over the input tables, partitioning the ``looked_up`` tables for per-batch lookups."""
    store = Store.scratch_over(spark, data_dir)
    with store.transaction() as transaction:
        run_concurrently(
            spark,
            [
                partial(transaction.replace, table, transaction.read(table))
                for table in looked_up
            ],
        )
    return store


def _run_backfill(
    store: Store,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    *source_tables: schema.Table,
) -> Snapshot:
    backfill(
        {table: read_table(store.spark, data_dir, table) for table in source_tables},
        partial(job, Sink(store)),
    )
    return store.snapshot()


def _backfill_stay_changes(
    spark: SparkSession, data_dir: str, effects: DownstreamUpdates
) -> Snapshot:
    store = _create_scratch_store(spark, data_dir, schema.BED_ALLOCATION)
    return _run_backfill(
        store, data_dir, partial(beds.follow_stays, effects=effects), schema.STAY_CHANGE
    )


def stream_long_stay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stays and return the resulting long-stay alerts."""
    snapshot = _run_backfill(
        Store.scratch(spark), data_dir, beds.alert_on_inserts, schema.BED_ALLOCATION
    )
    return snapshot.read(schema.ALERT_LOG).select(*STAY_ALERT_COLUMNS)


def stream_stay_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stays into an empty table and return the stay, alert and free bed totals per ward."""
    store = _create_scratch_store(spark, data_dir, schema.PATIENT)
    with store.transaction() as transaction:
        transaction.truncate(schema.BED_ALLOCATION)
    return compute_ward_totals(
        _run_backfill(store, data_dir, beds.take_in, schema.BED_ALLOCATION)
    )


def stream_long_stay_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stay changes and return the alerts for stays that cross the 14-day threshold."""
    store = Store.scratch_over(spark, data_dir)
    snapshot = _run_backfill(
        store, data_dir, crossings.alert_on_changes, schema.STAY_CHANGE
    )
    return snapshot.read(schema.ALERT_LOG).select(*CROSSING_COLUMNS)


def stream_stay_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stay changes and return the updated stays."""
    return get_current_stays(
        _backfill_stay_changes(spark, data_dir, DownstreamUpdates.NONE)
    )


def stream_ward_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stay changes and return the updated bed board."""
    return _backfill_stay_changes(spark, data_dir, DownstreamUpdates.BOARD).read(
        schema.BED_BOARD
    )


def stream_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all admission requests and return the resulting decisions."""
    store = _create_scratch_store(spark, data_dir, schema.PATIENT)
    return _run_backfill(
        store, data_dir, beds.admit_on_arrival, schema.ADMISSION_REQUEST
    ).read(schema.ADMISSION_DECISION)


def stream_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all admission requests and return the demand per ward over a 7-day sliding window."""
    snapshot = _run_backfill(
        Store.scratch(spark), data_dir, counts.track_demand, schema.ADMISSION_REQUEST
    )
    return snapshot.read(schema.WEEKLY_DEMAND)


def stream_visit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream visits and outcomes independently and return the monthly outcome coverage."""
    snapshot = _run_backfill(
        Store.scratch(spark),
        data_dir,
        counts.track_outcomes,
        schema.VISIT,
        schema.OUTCOME,
    )
    return snapshot.read(schema.OUTCOME_COVERAGE)


def stream_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all visits and return the fact table, built incrementally from an empty table."""
    store = _create_scratch_store(
        spark,
        data_dir,
        schema.DIAGNOSIS,
        schema.TREATMENT,
        schema.OUTCOME,
        schema.BED_ALLOCATION,
    )
    with store.transaction() as transaction:
        transaction.truncate(schema.VISIT)
        refresh_dimensions(transaction, Hospital(transaction.read))
    return StarSchema.stored(
        _run_backfill(store, data_dir, counts.refresh_facts, schema.VISIT)
    ).with_natural_keys()
