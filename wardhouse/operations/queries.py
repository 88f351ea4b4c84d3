"""Query entry points for the operational jobs. Jobs that write run in a scratch store and return its contents."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from wardhouse.functions.dates import AS_OF_DATE
from wardhouse.operations import admissions, alerts, history, stays
from wardhouse.plans.stay_changes import DownstreamUpdates, process_changes
from wardhouse.schema import (
    ADMISSION_DECISION,
    ALERT_LOG,
    DIAGNOSIS,
    STAY_CHANGE,
    STAY_VERSION,
    WARD,
)
from wardhouse.sources.store import Snapshot, Store
from wardhouse.sources.tables import Hospital
from wardhouse.streaming.feeds import in_id_order

RUN_TIME = datetime.combine(AS_OF_DATE, time.min)
# The alert directory tracks stays longer than this many days, well below the long-stay threshold.
WATCH_DAYS = 3


def merge_stay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stay change feed and return the stored stays."""
    store = Store.scratch_over(spark, data_dir)
    with store.transaction() as transaction:
        process_changes(
            transaction,
            Hospital.from_folder(spark, data_dir).stay_change,
            DownstreamUpdates.NONE,
        )
    return stays.get_current_stays(store.snapshot())


def _build_snapshot_with_history(
    spark: SparkSession, data_dir: str, loads: int
) -> Snapshot:
    store = Store.scratch_over(spark, data_dir)
    for changes in in_id_order(
        Hospital.from_folder(spark, data_dir).stay_change, STAY_CHANGE, loads
    ):
        with store.transaction() as transaction:
            history.record_changes(transaction, changes)
    return store.snapshot()


def stay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change feed in several batches and return every stay version with its validity interval."""
    return _build_snapshot_with_history(spark, data_dir, loads=3).read(STAY_VERSION)


def past_ward_occupancy(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2024, 3, 15, 12)
) -> DataFrame:
    """Return each ward's open stays and capacity at a past point in time, using the stay history."""
    snapshot = _build_snapshot_with_history(spark, data_dir, loads=1)
    return stays.compute_occupancy(
        snapshot.read(WARD), history.get_stays_as_of(snapshot, at)
    ).drop("ward_type")


def ward_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ward's open stays and capacity."""
    hospital = Hospital.from_folder(spark, data_dir)
    return stays.compute_occupancy(hospital.ward, hospital.bed_allocation).drop(
        "ward_type"
    )


def admit_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit the requested patients while their wards have free beds and return the stored decisions."""
    store = Store.scratch_over(spark, data_dir)
    with store.transaction() as transaction:
        admissions.admit(
            transaction, Hospital.from_folder(spark, data_dir).admission_request
        )
    return store.read(ADMISSION_DECISION)


def admissions_with_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the admission requests in event-time order, accounting for beds freed by discharges."""
    hospital = Hospital.from_folder(spark, data_dir)
    return admissions.decide_admissions_with_discharges(
        hospital.admission_request, hospital.stay_change, hospital
    )


def surge_routing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a ward of the same type with a free bed for each request rejected by a full ward."""
    hospital = Hospital.from_folder(spark, data_dir)
    return admissions.route_overflow(hospital.admission_request, hospital)


def _build_alert_log(*batches: DataFrame, now: datetime | None = None) -> DataFrame:
    """Append the batches in order to an empty alert log and return the log."""
    store = Store.scratch(batches[0].sparkSession)
    for batch in batches:
        with store.transaction() as transaction:
            alerts.log_alerts(transaction, batch, now)
    return store.read(ALERT_LOG)


def long_stay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log an alert for every stay longer than 14 days."""
    stay_alerts = alerts.build_long_stay_alerts(
        Hospital.from_folder(spark, data_dir).bed_allocation
    )
    return _build_alert_log(stay_alerts).select(*stay_alerts.columns)


def long_stay_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log an alert for every change that takes a stay over 14 days."""
    hospital = Hospital.from_folder(spark, data_dir)
    change_alerts = alerts.detect_threshold_crossings(
        hospital.stay_change, hospital.bed_allocation
    )
    return _build_alert_log(change_alerts).select(*change_alerts.columns)


def append_alert_log(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Log alerts for the stays, then for their changes, and return the full log."""
    hospital = Hospital.from_folder(spark, data_dir)
    stay_alerts = alerts.build_long_stay_alerts(hospital.bed_allocation)
    change_alerts = alerts.detect_threshold_crossings(
        hospital.stay_change, hospital.bed_allocation
    )
    return _build_alert_log(stay_alerts, change_alerts, now=now).select(
        *ALERT_LOG.columns
    )


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent alerts in the log."""
    return alerts.get_latest_alerts(append_alert_log(spark, data_dir))


def alert_search(
    spark: SparkSession,
    data_dir: str,
    ward_id: int | None = None,
    text: str = "STAYED 1",
) -> DataFrame:
    """Return a ward's logged alerts that contain ``text``. Defaults to the ward with the most alerts."""
    alert_log = append_alert_log(spark, data_dir)
    ward_alerts = alert_log.where(
        alert_log.ward_id
        == (alerts.get_most_alerted_ward(alert_log) if ward_id is None else ward_id)
    )
    return alerts.search_alert_directory(ward_alerts, text).select(
        "alert_id", "patient_label", "condition", "days_stayed", "ward_id"
    )


def alert_directory(
    spark: SparkSession, data_dir: str, limit: int = WATCH_DAYS
) -> DataFrame:
    """Return every change that takes a stay over ``limit`` days, with a patient label and a risk tier."""
    hospital = Hospital.from_folder(spark, data_dir)
    entries = alerts.search_alert_directory(
        alerts.detect_threshold_crossings(
            hospital.stay_change, hospital.bed_allocation, limit
        )
    )
    return entries.select("change_id", *alerts.DIRECTORY_COLUMNS)


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alert directory entries per risk tier, for each ward and across all wards."""
    return alerts.count_by_risk(alert_directory(spark, data_dir))
