"""A small batch must read only the partitions that contain its keys, regardless of the size of the store."""

from __future__ import annotations

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameReader

from tests.hospitals import SMALL_TABLES, frame
from wardhouse import schema
from wardhouse.plans.stay_changes import DownstreamUpdates, process_changes
from wardhouse.schema import IDS_PER_RANGE
from wardhouse.session import run_concurrently
from wardhouse.sources.tables import Hospital
from wardhouse.streaming import beds, counts, crossings
from wardhouse.streaming.feeds import Inbox, Sink
from wardhouse.warehouse.dimensions import refresh_dimensions

ID_RANGES = (1, 2, 3)


def make_row(table: schema.Table, id_range: int, offset: int) -> tuple:
    """Build a row whose IDs all fall in the given ID range, using the range number as the month of its date."""
    base_id = id_range * IDS_PER_RANGE
    key = id_range * IDS_PER_RANGE + offset
    day = f"2022-{id_range:02d}-01"
    return {
        schema.PATIENT: (key, "30-44", "F", None, None),
        schema.DOCTOR: (key, "Airway", 5, None),
        schema.WARD: (key, "North", "Acute", 99),
        schema.VISIT: (key, base_id, base_id, day, "IPD"),
        schema.DIAGNOSIS: (key, key, "A", "Mild"),
        schema.TREATMENT: (key, key, 1, "10", 5),
        schema.OUTCOME: (key, key + 1, "Recovered", day),
        schema.BED_ALLOCATION: (
            key,
            base_id,
            base_id,
            day,
            "2022-06-01" if offset < 10 else None,
        ),
        schema.STAY_CHANGE: (
            key,
            "2024-02-01 10:00:00",
            "update",
            key + 10,
            base_id,
            base_id,
            day,
            "2022-06-01",
        ),
        schema.ADMISSION_REQUEST: (
            key,
            f"{day} 08:00:00",
            base_id,
            base_id,
            base_id,
            "IPD",
        ),
    }[table]


@pytest.mark.parametrize(
    ("job", "feeds", "stored", "opened"),
    [
        (beds.alert_on_inserts, "bed_allocation", "", "alert_log"),
        (
            beds.take_in,
            "bed_allocation",
            "patient ward",
            "patient ward bed_allocation alert_log",
        ),
        (
            beds.follow_stays,
            "stay_change",
            "ward bed_allocation",
            "bed_allocation alert_log bed_board",
        ),
        (crossings.alert_on_changes, "stay_change", "bed_allocation", "alert_log"),
        (
            beds.admit_on_arrival,
            "admission_request",
            "patient doctor ward bed_allocation",
            "patient doctor ward admission_decision bed_board",
        ),
        (counts.track_outcomes, "visit outcome", "", "unmatched_visit_or_outcome"),
        (
            counts.refresh_facts,
            "visit",
            "doctor ward diagnosis treatment outcome bed_allocation",
            "doctor ward diagnosis treatment outcome bed_allocation dim_doctor dim_ward fact_treatment",
        ),
    ],
)
def test_small_batch_reads_only_matching_partitions(
    spark, store, output, monkeypatch, job, feeds, stored, opened
):
    def populate_table(table: schema.Table) -> None:
        if table.partitions:
            rows = [
                make_row(table, id_range, offset)
                for id_range in ID_RANGES
                for offset in range(13)
            ]
        else:
            rows = SMALL_TABLES[table.name]
        transaction.replace(table, frame(spark, table, rows))

    feeds, stored = (
        [schema.TABLES_BY_NAME[name] for name in names.split()]
        for names in (feeds, stored)
    )
    with store.transaction() as transaction:
        run_concurrently(
            spark,
            [
                partial(populate_table, table)
                for table in (schema.DISEASE, schema.MEDICINE, *stored)
            ],
        )
        if job is counts.refresh_facts:
            refresh_dimensions(transaction, Hospital(transaction.read))

    def apply_batch(id_ranges: tuple[int, ...], offset: int) -> None:
        inbox = Inbox(output)
        for feed in feeds:
            inbox.deliver(
                feed,
                frame(
                    spark,
                    feed,
                    [make_row(feed, id_range, offset) for id_range in id_ranges],
                ),
            )
        job(Sink(store), *map(inbox.stream, feeds)).awaitTermination()

    def capture_paths_and_read(reader: DataFrameReader, *paths: str):
        read_paths.extend(paths)
        return original_read(reader, *paths)

    apply_batch(ID_RANGES, 0)
    apply_batch((2,), 1)
    read_paths = []
    original_read = DataFrameReader.parquet
    version = store.snapshot().version
    monkeypatch.setattr(DataFrameReader, "parquet", capture_paths_and_read)
    apply_batch((2,), 2)

    matches = re.findall(r"/(\w+)/write=(\d+)[^/]+/\w+=(\d+)", " ".join(read_paths))
    # Admissions also read the visits and stays added by the previous batch, to continue their ID sequences.
    previous_batch_writes = {
        (table, str(version))
        for table in ("visit", "bed_allocation")
        if job is beds.admit_on_arrival
    }
    partitions = {
        (table, partition)
        for table, write_version, partition in matches
        if (table, write_version) not in previous_batch_writes
    }
    assert {table for table, _ in partitions} == set(opened.split())
    assert {partition for _, partition in partitions} <= {"2", "202202"}


def test_change_batch_updates_state_only_for_affected_stays(spark, store, output):
    def apply_batch(changes: list[tuple]):
        rows = [
            (key, changed_at, "update", stay_id, 1, 1, "2024-01-01", discharge_date)
            for key, changed_at, stay_id, discharge_date in changes
        ]
        inbox.deliver(schema.STAY_CHANGE, frame(spark, schema.STAY_CHANGE, rows))
        query = crossings.alert_on_changes(
            Sink(store), inbox.stream(schema.STAY_CHANGE)
        )
        query.awaitTermination()
        (state_metrics,) = query.lastProgress.stateOperators
        return state_metrics.numRowsUpdated, state_metrics.numRowsTotal

    inbox = Inbox(output)
    late_discharge = "2024-01-31"
    early_discharge = "2024-01-03"
    noon = "2024-02-01 12:00:00"
    stays = [
        (key, 1, 1, "2024-01-01", late_discharge if key < 500 else None)
        for key in range(1000)
    ]
    with store.transaction() as transaction:
        transaction.replace(
            schema.BED_ALLOCATION, frame(spark, schema.BED_ALLOCATION, stays)
        )
    assert apply_batch(
        [
            (1, noon, 0, late_discharge),
            (2, noon, 1, early_discharge),
            (3, noon, 900, late_discharge),
        ]
    ) == (501, 501)

    stale = (4, "2024-02-01 11:59:59.5", 1, late_discharge)
    duplicate = (3, noon, 900, late_discharge)
    extended = (5, f"{noon}.25", 1, late_discharge)
    flapping = [
        (key, noon, 901, late_discharge if key % 1000 == 0 else early_discharge)
        for key in range(10, 3000)
    ]
    assert apply_batch([stale, duplicate, extended, *flapping]) == (3, 502)
    assert sorted(row.change_id for row in store.read(schema.ALERT_LOG).collect()) == [
        3,
        5,
        1000,
        2000,
    ]
    assert store.snapshot().last_written(schema.BED_ALLOCATION) == 1


def test_stays_share_bounded_state_rows_and_track_length_independently(
    spark, store, output
):
    def apply_and_count_state_updates(changes: list[tuple]) -> int:
        rows = [
            (
                key,
                "2024-02-01 12:00:00",
                "update",
                stay_id,
                1,
                1,
                "2024-01-01",
                discharge_date,
            )
            for key, stay_id, discharge_date in changes
        ]
        inbox.deliver(schema.STAY_CHANGE, frame(spark, schema.STAY_CHANGE, rows))
        query = crossings.alert_on_changes(
            Sink(store), inbox.stream(schema.STAY_CHANGE)
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsUpdated

    inbox = Inbox(output)
    late_discharge = "2024-01-31"
    stay_ids = [*range(5000), -(2**63), -1, IDS_PER_RANGE, 2**63 - 1]
    assert (
        apply_and_count_state_updates(
            [
                (key, stay_id, None if key % 3 else late_discharge)
                for key, stay_id in enumerate(stay_ids)
            ]
        )
        == 1024 + 4
    )
    assert (
        apply_and_count_state_updates(
            [
                (key, stay_id, late_discharge)
                for key, stay_id in enumerate(stay_ids, 6000)
            ]
        )
        == 1024 + 4
    )
    alerts = store.read(schema.ALERT_LOG).select("allocation_id", "change_id").collect()
    assert sorted(alerts) == sorted(
        (stay_id, key + 6000 if key % 3 else key)
        for key, stay_id in enumerate(stay_ids)
    )


def test_rewritten_stay_count_is_independent_of_store_size(spark, store):
    rewritten_counts = []
    stays_table = schema.BED_ALLOCATION
    for id_ranges in ([1], [1, 2, 1 + 2**7, 1 + 2**12, 1 + 2**16, 1 + 2**40]):
        rows = [
            (id_range * IDS_PER_RANGE + key, *make_row(stays_table, 1, key)[1:])
            for id_range in id_ranges
            for key in range(30)
        ]
        with store.transaction() as transaction:
            transaction.replace(stays_table, frame(spark, stays_table, rows))
            locations_before, changes = transaction.locations(stays_table), [
                make_row(schema.STAY_CHANGE, 1, key) for key in range(10)
            ]
            process_changes(
                transaction,
                frame(spark, schema.STAY_CHANGE, changes),
                DownstreamUpdates.NONE,
            )
        rewritten_counts.append(
            spark.read.parquet(
                *transaction.locations(stays_table).keys() - locations_before.keys()
            ).count()
        )
    assert rewritten_counts == [30, 30]
