"""Test admissions against a reference implementation that processes requests sequentially."""

from __future__ import annotations

from collections import Counter

import pytest

from tests import hospitals
from tests.comparing import assert_same_rows, collect_sorted, collect_tuples
from tests.hospitals import frame, make_hospital
from wardhouse.operations import admissions
from wardhouse.schema import (
    ADMISSION_DECISION,
    ADMISSION_REQUEST,
    BED_ALLOCATION,
    VISIT,
    VISIT_TYPES,
)
from wardhouse.sources.store import Store


def simulate_admissions(
    tables: hospitals.Tables, with_discharges: bool
) -> tuple[list[tuple], Counter]:
    """Return (request ID, ward, decision, prior occupancy) for each request, and the final occupancy per ward."""
    capacity = {ward[0]: ward[3] for ward in tables["ward"]}
    patients, doctors = (
        {row[0] for row in tables[name]} for name in ("patient", "doctor")
    )
    open_stays = {
        stay[0]: stay[2] for stay in tables["bed_allocation"] if stay[4] is None
    }
    occupied = Counter(open_stays.values())
    events = [
        (request[1], 1, request[0], request[2:])
        for request in set(tables["admission_request"])
    ]
    events += [
        (change[1], 0, change[3], ())
        for change in tables["stay_change"]
        if change[7] and with_discharges
    ]

    decisions = []
    for _, is_request, key, payload in sorted(events):
        if not is_request:
            occupied[open_stays.pop(key, "no such ward")] -= 1
            continue
        patient, doctor, ward, visit_type = payload
        if (
            patient in patients
            and doctor in doctors
            and ward in capacity
            and visit_type in VISIT_TYPES
        ):
            has_capacity = occupied[ward] < capacity[ward]
            decisions.append(
                (key, ward, "admitted" if has_capacity else "ward_full", occupied[ward])
            )
            occupied[ward] += has_capacity
        else:
            decisions.append((key, ward, "invalid", None))
    return sorted(decisions), occupied


@pytest.mark.parametrize("seed", range(3))
def test_replay_with_discharges_matches_sequential_simulation(spark, seed):
    tables = hospitals.generate_dirty_tables(seed)
    hospital = make_hospital(spark, tables)
    actual_df = admissions.decide_admissions_with_discharges(
        hospital.admission_request, hospital.stay_change, hospital
    )
    expected, _ = simulate_admissions(tables, with_discharges=True)
    assert expected != simulate_admissions(tables, with_discharges=False)[0]
    assert collect_sorted(actual_df) == expected


@pytest.mark.parametrize("seed", range(2))
def test_overflow_is_routed_to_free_beds_of_same_ward_type_by_priority(spark, seed):
    tables = dict(hospitals.generate_dirty_tables(seed))
    tables["ward"] = [(*ward[:3], min(ward[3], 30)) for ward in tables["ward"]]
    decisions, occupied = simulate_admissions(tables, with_discharges=False)
    requests = {request[0]: request for request in tables["admission_request"]}
    ward_type = {ward[0]: ward[2] for ward in tables["ward"]}
    ward_shortfalls = sorted(
        (occupied[ward] - capacity, ward) for ward, _, _, capacity in tables["ward"]
    )
    free_beds = [ward for shortfall, ward in ward_shortfalls for _ in range(-shortfall)]

    expected = {}
    rejected_requests = (
        requests[key] for key, _, decision, _ in decisions if decision == "ward_full"
    )
    for key, *_, ward, _ in sorted(
        rejected_requests,
        key=lambda request: (request[5] != "Emergency", request[1], request[0]),
    ):
        expected[key] = next(
            (bed for bed in free_beds if ward_type[bed] == ward_type[ward]), None
        )
        if expected[key] is not None:
            free_beds.remove(expected[key])

    hospital = make_hospital(spark, tables)
    routing_df = admissions.route_overflow(hospital.admission_request, hospital)
    assert len(set(expected.values())) > 1
    assert collect_sorted(
        routing_df.select("request_id", "proposed_ward_id")
    ) == sorted(expected.items())


def test_admit_writes_visit_and_stay_idempotently(spark, small_dir):
    store = Store.scratch_over(spark, small_dir)
    request_specs = [
        (1, "09", 1, "IPD"),
        (2, "08", 1, "OPD"),
        (3, "10", 1, "IPD"),
        (4, "07", 1, "ipd"),
        (5, "07", 2, "IPD"),
    ]
    requests = [
        (key, f"2024-02-01 {hour}:00:00", 2, 3, ward, visit_type)
        for key, hour, ward, visit_type in request_specs
    ]
    snapshots = []
    for _ in range(2):
        with store.transaction() as transaction:
            admissions.admit(transaction, frame(spark, ADMISSION_REQUEST, requests))
        snapshots.append(store.snapshot())

    assert collect_sorted(
        store.read(ADMISSION_DECISION).select("request_id", "decision", "visit_id")
    ) == [
        (1, "admitted", 9),
        (2, "admitted", 8),
        (3, "ward_full", None),
        (4, "invalid", None),
        (5, "ward_full", None),
    ]
    new_visits = [(8, 2, 3, "2024-02-01", "OPD"), (9, 2, 3, "2024-02-01", "IPD")]
    assert_same_rows(
        store.read(VISIT),
        frame(spark, VISIT, hospitals.SMALL_TABLES["visit"] + new_visits),
    )
    new_stays_df = (
        store.read(BED_ALLOCATION)
        .where("allocation_id > 3")
        .selectExpr("ward_id", "discharge_date")
    )
    assert collect_tuples(new_stays_df) == [(1, None)] * 2
    for table in (VISIT, BED_ALLOCATION, ADMISSION_DECISION):
        assert_same_rows(*(snapshot.read(table) for snapshot in snapshots))
