"""Tests for jobs that extend or validate a stored warehouse or history while preserving existing data."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, collect_sorted, run_duckdb_sql
from tests.hospitals import frame
from wardhouse import schema
from wardhouse.cli import main
from wardhouse.functions.dates import Period
from wardhouse.operations.history import record_changes
from wardhouse.plans.stay_changes import DownstreamUpdates, process_changes
from wardhouse.quality.references import check_references
from wardhouse.sources.editions import get_latest_edition
from wardhouse.sources.store import Store, Transaction
from wardhouse.sources.tables import Hospital
from wardhouse.sql_text import build_sql
from wardhouse.warehouse.calendar import CalendarExtension, extend_calendar
from wardhouse.warehouse.facts import StarSchema, load_warehouse


def test_incremental_calendar_extension_preserves_facts_and_survives_refresh(
    spark, store, small_dir, monkeypatch
):
    hospital = Hospital.from_folder(spark, small_dir)
    extended_period = Period.parse("2021-12-01", "2024-12-31")
    load_warehouse(store, hospital)
    before = collect_sorted(store.read(schema.FACT_TREATMENT))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Transaction, "commit")
        extend_calendar(store, hospital, extended_period)

    assert extend_calendar(
        store, hospital, Period.parse("2021-12-01", "2021-12-05")
    ) == CalendarExtension(31, 0, 1)
    assert extend_calendar(store, hospital, extended_period) == CalendarExtension(
        366, 1, 0
    )
    main(
        [
            "extend-calendar",
            "--input",
            small_dir,
            "--store",
            store.root.path,
            "--to",
            "2024-12-31",
        ],
        spark,
    )
    after = collect_sorted(store.read(schema.FACT_TREATMENT))
    assert after[:-1] == before and after[-1][0] > before[-1][0]
    date_ids = [row[0] for row in collect_sorted(store.read(schema.DIM_DATE).dropna())]
    assert len(date_ids) == len(set(date_ids)) == 31 + 730 + 366

    assert load_warehouse(store, hospital).skipped == 0
    refreshed_df = StarSchema.stored(store.snapshot()).with_natural_keys(
        "day_of_week", "quarter", "year_num"
    )
    assert_same_rows(
        refreshed_df, run_duckdb_sql(build_sql("extend_warehouse_calendar"), small_dir)
    )


def test_checks_foreign_keys_independently_and_writes_orphans(
    spark, store, small_dir, output
):
    load_warehouse(store, Hospital.from_folder(spark, small_dir))
    with store.transaction() as transaction:
        for table, predicate in (
            (schema.DIM_DATE, "month_num <> 3"),
            (schema.DIM_WARD, "ward_id <> 1"),
        ):
            transaction.replace(table, transaction.read(table).where(predicate))
    assert collect_sorted(check_references(store.snapshot().read, output)) == [
        ("date_id", "dim_date", 0, 3, 3, 2, 5),
        ("disease_sk", "dim_disease", 0, 6, 0, 0, 0),
        ("doctor_sk", "dim_doctor", 0, 6, 0, 0, 0),
        ("outcome_sk", "dim_outcome", 6, 0, 0, 0, 0),
        ("ward_sk", "dim_ward", 1, 1, 4, 1, 6),
    ]
    facts = store.read(schema.FACT_TREATMENT).collect()
    expected_orphans = [
        (fact.fact_id, "date_id", fact.date_id)
        for fact in facts
        if fact.month_id == 202203
    ]
    expected_orphans += [
        (fact.fact_id, "ward_sk", 1) for fact in facts if fact.ward_sk == 1
    ]
    assert collect_sorted(pq.read_table(get_latest_edition(output).path)) == sorted(
        expected_orphans
    )
    assert store.snapshot().version == 2


def test_late_arriving_change_turns_noop_update_into_version(spark, small_dir):
    def build_change(change_id: int, hour: int, ward_id: int):
        row = (
            change_id,
            datetime(2024, 2, 1, hour),
            "update",
            3,
            3,
            ward_id,
            "2022-04-01",
            None,
        )
        return frame(spark, schema.STAY_CHANGE, [row])

    def collect_versions() -> list[tuple]:
        stay_df = store.read(schema.STAY_VERSION).where("allocation_id = 3")
        return collect_sorted(
            stay_df.selectExpr(
                "version", "ward_id", "change_id", "hour(valid_from)", "hour(valid_to)"
            )
        )

    store = Store.scratch_over(spark, small_dir)
    with store.transaction() as transaction:
        record_changes(transaction, build_change(1, 12, ward_id=2))
    assert collect_versions() == [(1, 2, None, None, None)]
    for _ in range(2):
        with store.transaction() as transaction:
            process_changes(
                transaction, build_change(2, 9, ward_id=1), DownstreamUpdates.HISTORY
            )
    assert collect_versions() == [
        (1, 2, None, None, 9),
        (2, 1, 2, 9, 12),
        (3, 2, 1, 12, None),
    ]
    assert (
        store.snapshot().last_written(schema.STAY_VERSION)
        == store.snapshot().version - 1
    )
