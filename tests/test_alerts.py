from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from tests.comparing import collect_sorted, collect_tuples
from tests.hospitals import SMALL_TABLES, frame
from wardhouse.operations import alerts
from wardhouse.schema import ALERT_LOG, BED_ALLOCATION, STAY_CHANGE

ADMIT_DATE = date(2024, 1, 1)


def make_stay_change(
    change_id: int, hour: int, stay_days: int | None, allocation_id: int = 9
) -> tuple:
    discharge_date = None if stay_days is None else ADMIT_DATE + timedelta(stay_days)
    return (
        change_id,
        datetime(2024, 2, 1, hour),
        "update",
        allocation_id,
        42,
        7,
        ADMIT_DATE,
        discharge_date,
    )


def get_alert_ids(spark, changes: list[tuple], **options) -> list[int]:
    stays_df = frame(spark, BED_ALLOCATION, SMALL_TABLES["bed_allocation"])
    return [
        row[0]
        for row in collect_sorted(
            alerts.detect_threshold_crossings(
                frame(spark, STAY_CHANGE, changes), stays_df, **options
            )
        )
    ]


def test_alerts_only_on_closed_stays_above_threshold(spark):
    actual = collect_tuples(
        alerts.build_long_stay_alerts(
            frame(spark, BED_ALLOCATION, SMALL_TABLES["bed_allocation"])
        )
    )
    assert actual == [
        (1, 1, 1, 15, "Patient 1 has stayed 15 days in ward 1. Review required.")
    ]


def test_alerts_again_when_stay_recrosses_threshold(spark):
    stay_lengths = [None, 14, 15, 20, 14, 16]
    assert get_alert_ids(
        spark,
        [
            make_stay_change(index, index, days)
            for index, days in enumerate(stay_lengths)
        ],
    ) == [2, 5]


def test_does_not_alert_on_stay_already_above_threshold(spark):
    assert get_alert_ids(
        spark,
        [
            make_stay_change(1, 1, 20, allocation_id=1),
            make_stay_change(2, 1, 20, allocation_id=2),
        ],
    ) == [2]


def test_stale_change_is_ignored_only_in_arrival_order_mode(spark):
    changes = [make_stay_change(1, 5, 16), make_stay_change(2, 3, 15)]
    assert get_alert_ids(spark, changes) == [2]
    assert get_alert_ids(spark, changes, as_they_arrive=True) == [1]


def test_alert_log_assigns_sequential_ids_and_deduplicates(spark, store):
    stays_df = frame(spark, BED_ALLOCATION, SMALL_TABLES["bed_allocation"])
    simultaneous_changes_df = frame(
        spark,
        STAY_CHANGE,
        [make_stay_change(1, 1, 15, allocation_id=8), make_stay_change(2, 1, 15)],
    )
    start_time = datetime.now(UTC).replace(tzinfo=None)
    for batch_df in [
        alerts.build_long_stay_alerts(stays_df),
        alerts.detect_threshold_crossings(simultaneous_changes_df, stays_df),
    ] * 2:
        with store.transaction() as transaction:
            alerts.log_alerts(transaction, batch_df)
    insert_alert, *change_alerts = collect_sorted(
        store.read(ALERT_LOG).select("alert_id", "created_at")
    )
    assert insert_alert[0] == 1 and start_time <= insert_alert[
        1
    ] < start_time + timedelta(minutes=10)
    assert change_alerts == [(2, datetime(2024, 2, 1, 1)), (3, datetime(2024, 2, 1, 1))]
    assert [
        row.alert_id
        for row in alerts.get_latest_alerts(store.read(ALERT_LOG), 2).collect()
    ] == [1, 3]


def test_latest_alerts_is_empty_when_log_is_missing(store):
    assert alerts.get_latest_alerts(store.read(ALERT_LOG)).collect() == []


def test_alert_directory_labels_and_risk_tiers(spark):
    log_rows = [
        (1, 42, None, None),
        (2, 12345, 6, ""),
        (3, 1, 7, "Seen"),
        (4, 1, 9, "Seen"),
        (5, 1, 10, "Seen"),
    ]
    log_df = frame(
        spark,
        ALERT_LOG,
        [
            (key, patient, 7, days, message, None)
            for key, patient, days, message in log_rows
        ],
    )
    assert collect_tuples(
        alerts.search_alert_directory(log_df).select(
            "patient_label", "condition", "days", "risk"
        )
    ) == [
        ("PX-0042", "Observation required", 0, "Stable"),
        ("PX-12345", "Observation required", 6, "Stable"),
        ("PX-0001", "Seen", 7, "High Risk"),
        ("PX-0001", "Seen", 9, "High Risk"),
        ("PX-0001", "Seen", 10, "Critical"),
    ]
    assert collect_tuples(
        alerts.search_alert_directory(log_df, "042 OBS").select("alert_id")
    ) == [(1,)]
