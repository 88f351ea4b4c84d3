"""Test that small visit batches rewrite only the affected day partitions and that facts do not depend on layout."""

from __future__ import annotations

from functools import partial

from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.hospitals import SMALL_TABLES, frame, write
from wardhouse import schema
from wardhouse.functions.dates import Period
from wardhouse.schema import FACT_TREATMENT, WHOLE_MONTH
from wardhouse.sources.store import Store
from wardhouse.sources.tables import Hospital
from wardhouse.sql_text import build_sql
from wardhouse.warehouse.calendar import extend_calendar
from wardhouse.warehouse.facts import StarSchema, refresh_warehouse
from wardhouse.warehouse.incremental import add_visits


def visits(
    first_id: int, month: int, days: range, doctors: tuple[int, ...] = (1, 2)
) -> list[tuple]:
    doctor_dates = [
        (doctor, f"2022-{month:02d}-{day:02d}") for day in days for doctor in doctors
    ]
    return [
        (key, 2, doctor, day, "OPD")
        for key, (doctor, day) in enumerate(doctor_dates, first_id)
    ]


def facts_written(store: Store, batch: list[tuple]) -> dict[tuple[int, int], int]:
    """Add a batch of visits and return the row count of each (month, day) fact partition it wrote."""
    with store.transaction() as transaction:
        old_locations = transaction.locations(FACT_TREATMENT)
        add_visits(transaction, frame(store.spark, schema.VISIT, batch))
    new_locations = {
        path: location
        for path, location in transaction.locations(FACT_TREATMENT).items()
        if path not in old_locations
    }
    df = store.spark.read.option(
        "basePath", (store.root / "dw" / FACT_TREATMENT.name).path
    ).parquet(*new_locations)
    return {
        (month, day): count
        for month, day, count in df.groupBy("month_id", "day_folder").count().collect()
    }


def test_month_partition_is_split_once_and_later_batches_rewrite_only_affected_days(
    spark, tmp_path
):
    initial_visits = visits(100, 1, range(1, 29)) + visits(200, 2, range(1, 29))
    split_batch = visits(300, 2, range(5, 6), (1,))
    late_batch = visits(310, 2, range(9, 10), (1, 3))
    backlog_batch = visits(400, 1, range(1, 21), (3,))
    new_month_batch = visits(500, 3, range(2, 3))
    backfill_batch = visits(600, 2, range(25, 26))
    all_visits = (
        initial_visits
        + split_batch
        + late_batch
        + backlog_batch
        + new_month_batch
        + backfill_batch
    )
    diagnoses = [(key, key, "A", "Mild") for key, *_ in all_visits]
    data_dir = write(
        tmp_path, SMALL_TABLES | {"visit": all_visits, "diagnosis": diagnoses}
    )
    store = Store.scratch_over(spark, data_dir)
    with store.transaction() as transaction:
        transaction.replace(schema.VISIT, frame(spark, schema.VISIT, initial_visits))
        refresh_warehouse(
            transaction,
            Hospital(transaction.read),
            Period.parse("2022-01-01", "2022-02-20"),
        )
    load_batch = partial(facts_written, store)

    assert load_batch(split_batch) == {(202202, day): 2 for day in range(1, 21)}
    assert load_batch(late_batch) == {(202202, 9): 3}

    # Extending the calendar writes the rest of February to one partition, alongside the existing day partitions.
    extend_calendar(
        store, Hospital(store.snapshot().read), Period.parse("2022-01-01", "2022-03-31")
    )
    february_counts = {(202202, day): 2 for day in range(21, 29)}
    assert load_batch(backlog_batch + backfill_batch + new_month_batch) == {
        (202201, WHOLE_MONTH): 56 + 20,
        **february_counts,
        (202203, 2): 2,
    }

    star = StarSchema.stored(store.snapshot())
    assert_same_rows(
        star.with_natural_keys(),
        run_duckdb_sql(build_sql("load_fact_treatment"), data_dir),
    )
    assert star.facts.groupBy("fact_id").count().where("count > 1").isEmpty()
