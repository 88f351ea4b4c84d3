from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests.comparing import assert_same_rows, collect_sorted, collect_tuples
from tests.hospitals import SMALL_TABLES, frame
from wardhouse.dashboard.queries import analytics_cube
from wardhouse.plans.stay_changes import DownstreamUpdates, process_changes
from wardhouse.quality import health, rules
from wardhouse.quality.queries import dosage_outliers
from wardhouse.schema import (
    DIM_DOCTOR,
    DOCTOR,
    FACT_TREATMENT,
    STAY_CHANGE,
    WAREHOUSE_TABLES,
)
from wardhouse.sources.store import Store
from wardhouse.sources.tables import Hospital
from wardhouse.streaming.queries import stream_admissions
from wardhouse.warehouse.dimensions import report_dimensions, upsert_doctors
from wardhouse.warehouse.facts import StarSchema, audit_load, load_warehouse
from wardhouse.warehouse.queries import refresh_facts_incrementally


def build_loaded_store(spark, data_dir: str) -> Store:
    store = Store.scratch_over(spark, data_dir)
    load_warehouse(store, Hospital(store.snapshot().read))
    return store


@pytest.fixture(scope="module")
def warehouse(spark, small_dir):
    return build_loaded_store(spark, small_dir).snapshot()


def test_loads_expected_facts_for_small_dataset(warehouse):
    assert collect_sorted(StarSchema.stored(warehouse).with_natural_keys()) == [
        (20220110, "A", 1, 1, 1, 1, 0, Decimal("15.00"), Decimal("225.00"), 15),
        (20220110, "B", 1, 1, 1, 1, 0, Decimal("15.00"), Decimal("225.00"), 15),
        (20220305, "A", 1, 1, 2, 2, 0, Decimal("14.50"), Decimal("2.68"), 29),
        (20220320, "A", 2, None, 1, 0, 0, None, Decimal("20.00"), None),
        (20220320, "A", 2, 1, 2, 0, 2, Decimal("14.50"), None, 29),
        (20220401, "B", 2, 2, 1, 0, 0, None, Decimal("0.13"), None),
    ]


def test_star_schema_satisfies_constraints(warehouse):
    for check in (rules.missing_values, rules.orphans, rules.repeated_keys):
        assert check(warehouse.read, WAREHOUSE_TABLES).collect() == []
    assert warehouse.read(FACT_TREATMENT).where("outcome_sk IS NOT NULL").isEmpty()


def test_load_is_idempotent(spark, small_dir):
    store = build_loaded_store(spark, small_dir)
    first_snapshot = store.snapshot()
    report = load_warehouse(store, Hospital(first_snapshot.read))
    assert (report.loaded, report.skipped, len(report.sample)) == (6, 1, 5)
    expected_counts = {
        "dim_date": 730,
        "dim_disease": 2,
        "dim_doctor": 3,
        "dim_ward": 2,
        "dim_outcome": 4,
    }
    assert report_dimensions(store.snapshot()) == expected_counts
    for table in WAREHOUSE_TABLES:
        assert_same_rows(store.read(table), first_snapshot.read(table))


def test_reload_skips_deleted_doctor_and_reconciles_counts(spark, small_dir):
    store = build_loaded_store(spark, small_dir)
    hospital = Hospital(store.snapshot().read)
    report = load_warehouse(
        store, hospital.replacing(doctor=hospital.doctor.where("doctor_id <> 1"))
    )
    assert (report.aggregated, report.loaded, report.skipped) == (7, 3, 4)
    assert (
        collect_sorted(
            StarSchema.stored(store.snapshot()).with_natural_keys().select("doctor_id")
        )
        == [(2,)] * 3
    )
    assert store.read(DIM_DOCTOR).count() == 3


def test_audit_fails_when_stored_facts_do_not_match_source(warehouse):
    hospital = Hospital(warehouse.read)
    assert collect_tuples(audit_load(hospital, warehouse)) == [(9, 7, 6, 1, 8, 1)]
    with pytest.raises(SparkRuntimeException, match="holds 6 facts but should hold 5"):
        audit_load(
            hospital.replacing(visit=hospital.visit.where("visit_id <> 5")), warehouse
        ).collect()


def test_warns_on_missing_dimension_keys_and_stale_facts(warehouse):
    star = StarSchema.stored(warehouse)
    assert collect_tuples(health.build_health_warnings(star, date(2022, 5, 1))) == []
    incomplete_dims = replace(
        star.dimensions, ward=star.dimensions.ward.where("ward_id = 2")
    )
    warnings_df = health.build_health_warnings(
        replace(star, dimensions=incomplete_dims), date(2022, 5, 2)
    )
    assert collect_sorted(warnings_df) == [
        ("Data older than 30 days", 31),
        ("Missing ward keys", 4),
    ]


def test_surrogate_keys_are_stable_across_upserts(spark, store):
    def upsert(doctors: list[tuple]) -> list[tuple]:
        upserted_df = upsert_doctors(store, frame(spark, DOCTOR, doctors))
        return collect_sorted(upserted_df.select("doctor_id", "doctor_sk", "action"))

    assert upsert([(2, "Airway", 10, None), (3, "Skin", 10, "Skin")]) == [
        (2, 1, "inserted"),
        (3, 2, "inserted"),
    ]
    assert upsert(SMALL_TABLES["doctor"]) == [
        (1, 3, "inserted"),
        (2, 1, "unchanged"),
        (3, 2, "updated"),
    ]
    assert upsert(SMALL_TABLES["doctor"][:2]) == [
        (1, 3, "unchanged"),
        (2, 1, "unchanged"),
    ]
    bands = collect_sorted(
        store.read(DIM_DOCTOR).select("doctor_id", "experience_band")
    )
    assert bands == [(1, "0-5 yrs"), (2, "6-10 yrs"), (3, "11+ yrs")]


def test_corrections_update_only_affected_facts_and_are_idempotent(spark, small_dir):
    def collect_facts_by_key() -> dict[tuple, tuple]:
        facts_df = store.read(FACT_TREATMENT).select(
            "date_id", "disease_sk", "ward_sk", "fact_id", "total_bed_days"
        )
        return {row[:3]: row[3:] for row in collect_tuples(facts_df)}

    store = build_loaded_store(spark, small_dir)
    before = collect_facts_by_key()
    changes = [
        (1, "2024-02-01 10:00:00", "update", 3, 3, 2, "2022-04-01", "2022-04-03"),
        (2, "2024-02-01 11:00:00", "insert", 4, 2, 2, "2022-03-01", "2022-03-06"),
    ]
    results = []
    for _ in range(2):
        with store.transaction() as transaction:
            process_changes(
                transaction, frame(spark, STAY_CHANGE, changes), DownstreamUpdates.FACTS
            )
        results.append(collect_facts_by_key())

    new_id = results[0][20220320, 1, 2][0]
    assert new_id > max(fact_id for fact_id, _ in before.values())
    expected = before | {
        (20220320, 1, 2): (new_id, 5),
        (20220401, 2, 2): (before[20220401, 2, 2][0], 2),
    }
    del expected[20220320, 1, None]
    assert results == [expected, expected]
