"""Test that streaming results are unaffected by out-of-order arrival, duplicates and restarts."""

from __future__ import annotations

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests import hospitals
from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.hospitals import frame
from wardhouse import schema
from wardhouse.operations.alerts import CROSSING_COLUMNS, STAY_ALERT_COLUMNS
from wardhouse.operations.stays import (
    get_current_stays,
    compute_occupancy,
    compute_ward_totals,
)
from wardhouse.plans.stay_changes import DownstreamUpdates, process_changes
from wardhouse.sources.store import Store, Transaction
from wardhouse.sources.tables import Hospital
from wardhouse.sql_text import build_sql
from wardhouse.streaming import beds, counts, crossings
from wardhouse.streaming.feeds import Inbox, Sink
from wardhouse.warehouse.dimensions import refresh_dimensions
from wardhouse.warehouse.facts import StarSchema

DIRTY_TABLES = hospitals.generate_dirty_tables()


def shuffled(table: schema.Table) -> list[list[tuple]]:
    rows = random.Random(table.name).sample(
        DIRTY_TABLES[table.name], len(DIRTY_TABLES[table.name])
    )
    return [rows[batch_index::3] for batch_index in range(3)]


def by_id_with_late_repeats(table: schema.Table) -> list[list[tuple]]:
    rows = sorted(set(DIRTY_TABLES[table.name]))
    batch_size = len(rows) // 3
    return [
        rows[:batch_size],
        rows[batch_size : 2 * batch_size] + rows[:9],
        rows[2 * batch_size :] + rows[::4],
    ]


@pytest.fixture
def live(spark, awkward_dir) -> Store:
    return Store.scratch_over(spark, awkward_dir)


@pytest.fixture
def run_with_stops(spark, live, output, monkeypatch):
    """Return a function that runs a streaming job over three batches, restarting it after injected failures.

    The job fails just before committing the second batch and just after committing the third.
    """
    original_commit = Transaction.commit

    def fail_before_commit(transaction: Transaction) -> None:
        raise InterruptedError("stopped by the test")

    def fail_after_commit(transaction: Transaction) -> None:
        original_commit(transaction)
        raise InterruptedError("stopped by the test")

    def run(job, make_batches, *feeds: schema.Table) -> None:
        inbox = Inbox(output)
        for batch_index, failing_commit in enumerate(
            [None, fail_before_commit, fail_after_commit]
        ):
            for feed in feeds:
                inbox.deliver(feed, frame(spark, feed, make_batches(feed)[batch_index]))
            if failing_commit:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped by"
                ):
                    patch.setattr(Transaction, "commit", failing_commit)
                    job(Sink(live), *map(inbox.stream, feeds)).awaitTermination()
            job(Sink(live), *map(inbox.stream, feeds)).awaitTermination()

    return run


@pytest.fixture
def expected(awkward_dir):
    return lambda query_name: run_duckdb_sql(build_sql(query_name), awkward_dir)


def test_alerts_on_inserts(run_with_stops, live, expected):
    run_with_stops(beds.alert_on_inserts, shuffled, schema.BED_ALLOCATION)
    assert_same_rows(
        live.read(schema.ALERT_LOG).select(*STAY_ALERT_COLUMNS),
        expected("long_stay_alerts"),
    )


def test_stay_ingestion_updates_ward_totals_and_quarantines_rejected_rows(
    run_with_stops, live, expected
):
    with live.transaction() as transaction:
        transaction.truncate(schema.BED_ALLOCATION)
    run_with_stops(beds.take_in, by_id_with_late_repeats, schema.BED_ALLOCATION)
    assert_same_rows(
        compute_ward_totals(live.snapshot()), expected("stream_stay_intake")
    )
    stored_count, quarantined_count = (
        live.read(table).count()
        for table in (schema.BED_ALLOCATION, schema.BED_ALLOCATION.quarantine)
    )
    assert quarantined_count > 0 and stored_count + quarantined_count == len(
        DIRTY_TABLES["bed_allocation"]
    )


def test_streamed_open_stay_reduces_capacity_for_later_requests(
    spark, small_dir, output
):
    inbox = Inbox(output)
    sink = Sink(Store.scratch_over(spark, small_dir))
    requests = [
        (request_id, "2024-02-02 08:00:00", 2, 3, 1, "IPD") for request_id in (1, 2)
    ]
    for job, feed, rows in (
        (beds.take_in, schema.BED_ALLOCATION, [(9, 2, 1, "2024-02-01", None)]),
        (beds.admit_on_arrival, schema.ADMISSION_REQUEST, requests),
    ):
        inbox.deliver(feed, frame(spark, feed, rows))
        job(sink, inbox.stream(feed)).awaitTermination()
    decisions_df = sink.store.read(schema.ADMISSION_DECISION).select(
        "request_id", "decision"
    )
    assert dict(decisions_df.collect()) == {1: "admitted", 2: "ward_full"}


@pytest.mark.parametrize("job", [beds.follow_stays, crossings.alert_on_changes])
def test_alerts_on_changes(run_with_stops, live, expected, job):
    run_with_stops(job, by_id_with_late_repeats, schema.STAY_CHANGE)
    alerts_df = live.read(schema.ALERT_LOG)
    assert_same_rows(
        alerts_df.select(*CROSSING_COLUMNS), expected("stream_long_stay_crossings")
    )
    assert sorted(row.alert_id for row in alerts_df.collect()) == list(
        range(1, alerts_df.count() + 1)
    )


def test_stay_changes_update_stays_and_bed_board(run_with_stops, live, expected):
    run_with_stops(beds.follow_stays, shuffled, schema.STAY_CHANGE)
    assert_same_rows(get_current_stays(live.snapshot()), expected("merge_stay_changes"))
    assert_same_rows(live.read(schema.BED_BOARD), expected("stream_ward_occupancy"))


def test_stay_history(run_with_stops, live, expected):
    run_with_stops(beds.keep_history, shuffled, schema.STAY_CHANGE)
    assert_same_rows(live.read(schema.STAY_VERSION), expected("stay_history"))


def test_weekly_demand(run_with_stops, live, expected):
    run_with_stops(counts.track_demand, shuffled, schema.ADMISSION_REQUEST)
    assert_same_rows(
        live.read(schema.WEEKLY_DEMAND), expected("stream_request_windows")
    )


def test_outcome_coverage(run_with_stops, live, expected):
    run_with_stops(counts.track_outcomes, shuffled, schema.VISIT, schema.OUTCOME)
    assert_same_rows(
        live.read(schema.OUTCOME_COVERAGE), expected("stream_visit_outcomes")
    )
    unmatched_visit_ids = {row[0] for row in DIRTY_TABLES["visit"]} ^ {
        row[1] for row in DIRTY_TABLES["outcome"]
    }
    assert live.spark.read.parquet(
        *live.read(schema.UNMATCHED_ROW).inputFiles()
    ).count() == len(unmatched_visit_ids)


def test_streamed_facts_match_batch_load_and_support_incremental_refresh(
    run_with_stops, live, expected
):
    with live.transaction() as transaction:
        transaction.truncate(schema.VISIT)
        refresh_dimensions(transaction, Hospital(transaction.read))
    run_with_stops(counts.refresh_facts, shuffled, schema.VISIT)
    assert_same_rows(
        StarSchema.stored(live.snapshot()).with_natural_keys(),
        expected("load_fact_treatment"),
    )

    with live.transaction() as transaction:
        process_changes(
            transaction,
            frame(live.spark, schema.STAY_CHANGE, DIRTY_TABLES["stay_change"]),
            DownstreamUpdates.FACTS,
        )
    assert_same_rows(
        StarSchema.stored(live.snapshot()).with_natural_keys(),
        expected("refresh_facts_incrementally"),
    )


def test_concurrent_streams_share_store_and_bed_board_is_eventually_consistent(
    spark, live, output
):
    inbox, sink = Inbox(output), Sink(live)
    first_batch_df, second_batch_df, _ = map(
        partial(frame, spark, schema.STAY_CHANGE), shuffled(schema.STAY_CHANGE)
    )
    inbox.deliver(schema.STAY_CHANGE, first_batch_df)
    inbox.deliver(
        schema.ADMISSION_REQUEST,
        frame(spark, schema.ADMISSION_REQUEST, DIRTY_TABLES["admission_request"]),
    )
    concurrent_queries = [
        beds.follow_stays(sink, inbox.stream(schema.STAY_CHANGE)),
        beds.admit_on_arrival(sink, inbox.stream(schema.ADMISSION_REQUEST)),
    ]
    for query in concurrent_queries:
        query.awaitTermination()
    inbox.deliver(schema.STAY_CHANGE, second_batch_df)
    beds.follow_stays(sink, inbox.stream(schema.STAY_CHANGE)).awaitTermination()

    assert live.read(schema.ADMISSION_DECISION).count() == len(
        set(DIRTY_TABLES["admission_request"])
    )
    occupancy_df = compute_occupancy(
        live.read(schema.WARD), live.read(schema.BED_ALLOCATION)
    )
    assert_same_rows(
        live.read(schema.BED_BOARD), occupancy_df.select(*schema.BED_BOARD.columns)
    )
