"""Command-line interface: ``python -m wardhouse <command>``. Exits with a non-zero status if a step fails."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from wardhouse import schema
from wardhouse.catalog import QUERIES
from wardhouse.clinical import caseloads, cohorts
from wardhouse.dashboard.cube import SpecialFilter, Slice
from wardhouse.dashboard.panels import DEFAULT_TOP_N
from wardhouse.exchange import csv_cells, inventory, json_dump
from wardhouse.functions.dates import DEFAULT_CALENDAR, Period, parse_iso_date
from wardhouse.operations import admissions, alerts, history, stays
from wardhouse.plans import publish, rebuild, sync
from wardhouse.plans.stay_changes import process_changes
from wardhouse.quality import health, references, rules
from wardhouse.session import build_session
from wardhouse.sources.databases import CatalogDatabases
from wardhouse.sources.editions import superseded_editions
from wardhouse.sources.folder import Folder
from wardhouse.sources.jdbc import JdbcDatabase
from wardhouse.sources.store import Snapshot, Store
from wardhouse.sources.tables import Hospital, read_verified
from wardhouse.sources.visit_buckets import (
    bucket_by_visit,
    read_bucketed_hospital,
    bucketed_copies_folder,
)
from wardhouse.streaming import beds, counts, crossings
from wardhouse.streaming.feeds import Inbox, Sink
from wardhouse.warehouse import facts
from wardhouse.warehouse.calendar import extend_calendar
from wardhouse.warehouse.dimensions import get_stored_calendar, get_default_calendar

Command = Callable[[SparkSession, Namespace], DataFrame | None]

STREAMS = {
    "new-stays": (beds.take_in, [schema.BED_ALLOCATION]),
    "stay-changes": (beds.follow_stays, [schema.STAY_CHANGE]),
    "long-stays": (crossings.alert_on_changes, [schema.STAY_CHANGE]),
    "stay-history": (beds.keep_history, [schema.STAY_CHANGE]),
    "admissions": (beds.admit_on_arrival, [schema.ADMISSION_REQUEST]),
    "demand": (counts.track_demand, [schema.ADMISSION_REQUEST]),
    "outcomes": (counts.track_outcomes, [schema.VISIT, schema.OUTCOME]),
    "facts": (counts.refresh_facts, [schema.VISIT]),
}


def _parse_date_arg(text: str) -> date:
    try:
        return parse_iso_date(text)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _parse_ward_arg(text: str) -> int | SpecialFilter:
    return (
        SpecialFilter(text)
        if text in {choice.value for choice in SpecialFilter}
        else int(text)
    )


OPTIONS = {
    "--input": {"required": True, "help": "folder with one <table>.parquet per table"},
    "--store": {"required": True, "help": "root folder of the store"},
    "--output": {"required": True, "help": "folder to write under"},
    "--export": {"required": True, "help": "folder that export-csv wrote under"},
    "--save": {
        "help": "new folder for the whole result as Parquet; without it the first rows are shown"
    },
    "--from": {
        "dest": "start",
        "type": _parse_date_arg,
        "help": "first day, YYYY-MM-DD",
    },
    "--to": {"dest": "end", "type": _parse_date_arg, "help": "last day, YYYY-MM-DD"},
    "--days": {
        "nargs": "+",
        "default": [],
        "help": "calendar labels such as 2023-Q2, March or Sunday",
    },
    "--at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "a moment such as '2024-03-15 12:00', in UTC",
    },
    "--prefix": {
        "default": "",
        "help": "text to put before the database names oltp and dw",
    },
    "--reset": {"action": "store_true", "help": "empty all tables"},
    "--gzip": {"action": "store_true", "help": "compress the exported files"},
    "--buckets": {
        "type": int,
        "help": "how many buckets; by default it follows the largest table",
    },
    "--as-of": {
        "required": True,
        "type": _parse_date_arg,
        "help": "the day to measure staleness on",
    },
    "--disease": {"default": SpecialFilter.ALL, "help": "disease code"},
    "--doctor": {"type": int, "default": SpecialFilter.ALL, "help": "doctor id"},
    "--ward": {
        "type": _parse_ward_arg,
        "default": SpecialFilter.ALL,
        "help": "ward id, or 'unassigned'",
    },
    "--top": {"type": int, "default": DEFAULT_TOP_N, "help": "length of the top lists"},
    "--search": {"default": "", "help": "text to look for, in any case"},
    "--every": {
        "help": "interval such as '1 minute'; without it the stream catches up and ends"
    },
    "tables": {
        "nargs": "+",
        "choices": [table.name for table in schema.OPERATIONAL_TABLES],
        "metavar": "TABLE",
    },
    "streams": {"nargs": "+", "choices": STREAMS},
    "--outputs": {
        "nargs": "*",
        "default": [],
        "help": "folders that reports or exports were written under",
    },
    "query": {"choices": QUERIES, "metavar": "QUERY"},
    "statement": {
        "help": "Spark SQL over tables such as oltp.visit and dw.fact_treatment"
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _open_existing_store(spark: SparkSession, given: Namespace) -> Store:
    """Open the store, raising if it does not exist so that a mistyped path is not treated as an empty store."""
    store = Store(spark, given.store)
    if store.snapshot().version == 0:
        raise FileNotFoundError(f"there is no store in {given.store}")
    return store


def _open_snapshot(spark: SparkSession, given: Namespace) -> Snapshot:
    return _open_existing_store(spark, given).snapshot()


def _resolve_calendar(given: Namespace, default: Period = DEFAULT_CALENDAR) -> Period:
    return Period(given.start or default.start, given.end or default.end)


def _resolve_tables(given: Namespace) -> list[schema.Table]:
    return [schema.TABLES_BY_NAME[name] for name in dict.fromkeys(given.tables)]


@_register_command("create", "--store", "--prefix", "--reset")
def _create_tables(spark: SparkSession, given: Namespace) -> DataFrame:
    """Create any missing tables as empty tables and register both databases in the Spark catalog."""
    databases = CatalogDatabases(Store(spark, given.store), given.prefix)
    databases.create(given.reset)
    return databases.describe()


@_register_command("register", "--store", "--prefix")
def _register(spark: SparkSession, given: Namespace) -> DataFrame:
    """Point the catalog's tables at the store's current version, and list them."""
    return rebuild.offer_to_sql(
        _open_existing_store(spark, given), given.prefix
    ).describe()


@_register_command("bucket", "--store", "--buckets")
def _bucket_tables(spark: SparkSession, given: Namespace) -> None:
    """Copy the four care tables bucketed by visit, so that refresh, audit and sql join them without a shuffle."""
    bucket_by_visit(_open_snapshot(spark, given), given.buckets)


@_register_command("rebuild", "--input", "--store", "--from", "--to", "--prefix")
def _rebuild(spark: SparkSession, given: Namespace) -> DataFrame:
    """Rebuild both databases from source tables; the dates set the warehouse calendar range."""
    store = Store(spark, given.store)
    rebuild.rebuild(store, given.input, _resolve_calendar(given))
    rebuild.offer_to_sql(store, given.prefix)
    return inventory.list_tables(store.snapshot())


@_register_command("load", "--input", "--store")
def _load(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load source rows into the operational tables, enforcing constraints and alerting on long stays in the batch."""
    return rebuild.load_delivery(Store(spark, given.store), given.input)


@_register_command("correct", "--input", "--store")
def _apply_corrections(spark: SparkSession, given: Namespace) -> DataFrame:
    """Upsert a batch of new and corrected rows into the operational tables, and count rows by table and verdict."""
    verdicts_df = rebuild.load_corrections(
        _open_existing_store(spark, given), given.input
    )
    return (
        verdicts_df.groupBy("table_name", "verdict")
        .count()
        .orderBy("table_name", "verdict")
    )


@_register_command("catch-up", "--input", "--store")
def _apply_and_refresh(spark: SparkSession, given: Namespace) -> None:
    """Apply an incremental batch and refresh the warehouse in one step."""
    rebuild.catch_up(_open_existing_store(spark, given), given.input)


@_register_command("extract", "tables", "--store")
def _extract_jdbc(spark: SparkSession, given: Namespace) -> None:
    """Extract tables from the database configured in the spark.wardhouse.jdbc.* settings."""
    rebuild.extract(
        Store(spark, given.store),
        JdbcDatabase.from_settings(spark),
        _resolve_tables(given),
    )


@_register_command("refresh", "--store", "--from", "--to")
def _refresh(spark: SparkSession, given: Namespace) -> None:
    """Reload the warehouse from the stored operational tables; the dates override its calendar range."""
    store = _open_existing_store(spark, given)
    snapshot = store.snapshot()
    facts.load_warehouse(
        store,
        read_bucketed_hospital(snapshot),
        _resolve_calendar(given, get_default_calendar(snapshot)),
    )


@_register_command("extend-calendar", "--input", "--store", "--from", "--to")
def _extend_calendar(spark: SparkSession, given: Namespace) -> None:
    """Extend the warehouse calendar and backfill the new dates from source tables, preserving existing facts."""
    hospital = Hospital.from_folder(spark, given.input, verify=True)
    extend_calendar(
        _open_existing_store(spark, given), hospital, Period(given.start, given.end)
    )


@_register_command("audit", "--store")
def _audit(spark: SparkSession, given: Namespace) -> DataFrame:
    """Reconcile case counts, and fail if the stored facts do not match what a reload would produce."""
    snapshot = _open_snapshot(spark, given)
    return facts.audit_load(
        read_bucketed_hospital(snapshot), snapshot, get_stored_calendar(snapshot)
    )


@_register_command("apply-changes", "--input", "--store")
def _apply_changes(spark: SparkSession, given: Namespace) -> None:
    """Merge the stay change feed and update the alerts, bed board, stay history and affected facts."""
    with _open_existing_store(spark, given).transaction() as transaction:
        process_changes(
            transaction, read_verified(spark, given.input, schema.STAY_CHANGE)
        )


@_register_command("record-history", "--input", "--store")
def _record_history(spark: SparkSession, given: Namespace) -> None:
    """Record the stay change feed in the stay history, initializing the history on the first run."""
    with _open_existing_store(spark, given).transaction() as transaction:
        history.record_changes(
            transaction, read_verified(spark, given.input, schema.STAY_CHANGE)
        )


@_register_command("past-beds", "--store", "--at", "--save")
def _occupancy_as_of(spark: SparkSession, given: Namespace) -> DataFrame:
    """Count open stays per ward as of a timestamp, using the stay history."""
    snapshot = _open_snapshot(spark, given)
    return stays.compute_occupancy(
        snapshot.read(schema.WARD), history.get_stays_as_of(snapshot, given.at)
    )


@_register_command("load-months", "--store", "--from", "--to")
def _load_months(spark: SparkSession, given: Namespace) -> None:
    """Build monthly patient bitmaps per doctor and per disease from the stored visits; defaults to all months."""
    with _open_existing_store(spark, given).transaction() as transaction:
        hospital = read_bucketed_hospital(transaction)
        months = Period(given.start, given.end)
        caseloads.load_months(transaction, hospital.visit, months)
        cohorts.load_months(transaction, hospital, months)


@_register_command("panels", "--store", "--from", "--to", "--save")
def _rolling_panels(spark: SparkSession, given: Namespace) -> DataFrame:
    """Count each doctor's distinct patients over a rolling year, using the bitmaps written by load-months."""
    return caseloads.panels(_open_snapshot(spark, given), _resolve_calendar(given))


@_register_command("distinct", "--store", "--from", "--to", "--save")
def _count_distinct(spark: SparkSession, given: Namespace) -> DataFrame:
    """Count distinct visits and patients per disease category, using the bitmaps written by load-months."""
    return cohorts.distinct_counts(
        _open_snapshot(spark, given), Period(given.start, given.end)
    )


@_register_command("admit", "--input", "--store")
def _admit(spark: SparkSession, given: Namespace) -> DataFrame:
    """Process the admission request feed and store the resulting admissions."""
    store = _open_existing_store(spark, given)
    with store.transaction() as transaction:
        admissions.admit(
            transaction, read_verified(spark, given.input, schema.ADMISSION_REQUEST)
        )
    return store.read(schema.ADMISSION_DECISION).groupBy("decision").count()


@_register_command("stream", "streams", "--input", "--store", "--every")
def _run_streams(spark: SparkSession, given: Namespace) -> None:
    """Process files as they arrive in the input folder, resuming each stream from its checkpoint."""
    sink = Sink(_open_existing_store(spark, given), given.every)
    inbox = Inbox(Folder(spark, given.input))
    active_queries = [
        job(sink, *map(inbox.stream, feeds))
        for job, feeds in map(STREAMS.get, dict.fromkeys(given.streams))
    ]
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]


@_register_command("publish", "--store", "--output", "--from", "--to", "--days")
def _publish_reports(spark: SparkSession, given: Namespace) -> DataFrame:
    """Write the five business reports for a period, optionally filtered by calendar label; omitted bounds are open."""
    period = Period(given.start, given.end)
    return publish.publish_reports(
        _open_snapshot(spark, given), Folder(spark, given.output), period, given.days
    )


@_register_command(
    "dashboard",
    "--store",
    "--output",
    "--as-of",
    "--from",
    "--to",
    "--disease",
    "--doctor",
    "--ward",
    "--top",
)
def _publish_dashboard(spark: SparkSession, given: Namespace) -> DataFrame:
    """Write the data for every dashboard panel for the given period and filters."""
    view = publish.DashboardView(
        given.as_of,
        Period(given.start, given.end),
        Slice(given.disease, given.doctor, given.ward),
        given.top,
    )
    return publish.publish_panels(
        _open_snapshot(spark, given), Folder(spark, given.output), view
    )


@_register_command("alerts", "--store", "--ward", "--search", "--save")
def _search_alerts(spark: SparkSession, given: Namespace) -> DataFrame:
    """Search the alert log, newest first."""
    alert_log_df = (
        _open_snapshot(spark, given)
        .read(schema.ALERT_LOG)
        .where(Slice(ward_id=given.ward).holds_ward())
    )
    matches_df = alerts.search_alert_directory(alert_log_df, given.search).orderBy(
        alerts.newest_first()
    )
    return matches_df.select("alert_id", *alerts.DIRECTORY_COLUMNS)


@_register_command("check", "--store")
def _check_constraints(spark: SparkSession, given: Namespace) -> DataFrame:
    """Count constraint violations in both databases, including the warehouse's key constraints."""
    return rules.build_scorecard(
        _open_snapshot(spark, given).read, schema.DATABASE_TABLES
    )


@_register_command("check-references", "--store", "--output")
def _check_references(spark: SparkSession, given: Namespace) -> DataFrame:
    """Count orphans for each of the fact table's five foreign keys, and write out the violations."""
    return references.check_references(
        _open_snapshot(spark, given).read, Folder(spark, given.output)
    )


@_register_command("health", "--store", "--as-of")
def _check_health(spark: SparkSession, given: Namespace) -> DataFrame:
    """List warnings about missing dimension keys and stale facts."""
    return health.build_health_warnings(
        facts.StarSchema.stored(_open_snapshot(spark, given)), given.as_of
    )


@_register_command("inventory", "--store", "--search")
def _inventory(spark: SparkSession, given: Namespace) -> DataFrame:
    """Show row counts for the stored tables, optionally filtered by a search on table and column names."""
    return inventory.search_tables(_open_snapshot(spark, given), given.search).orderBy(
        "database_name", "table_name"
    )


@_register_command("extents", "--store")
def _show_table_stats(spark: SparkSession, given: Namespace) -> DataFrame:
    """Show each stored table's row count and ID and date ranges, read from Parquet footers."""
    snapshot = _open_snapshot(spark, given)
    return inventory.get_table_stats(snapshot, snapshot.tables())


@_register_command("columns", "--store")
def _describe_columns(spark: SparkSession, given: Namespace) -> DataFrame:
    """Describe the columns of the stored tables."""
    snapshot = _open_snapshot(spark, given)
    return inventory.list_columns(spark, snapshot.read, snapshot.tables())


@_register_command("export-json", "--store", "--output", "--gzip")
def _export_json(spark: SparkSession, given: Namespace) -> DataFrame:
    """Dump both databases as JSON Lines and show the manifest."""
    dump_folder = Folder(spark, given.output)
    json_dump.write_dump(_open_snapshot(spark, given), dump_folder, gzip=given.gzip)
    return json_dump.read_manifest(dump_folder)


@_register_command("export-csv", "--store", "--output", "--gzip")
def _export_csv(spark: SparkSession, given: Namespace) -> None:
    """Export both databases as CSV with one record per cell."""
    snapshot = _open_snapshot(spark, given)
    csv_cells.write_cells(
        snapshot.read, snapshot.tables(), Folder(spark, given.output), given.gzip
    )


@_register_command("export-jdbc", "--store")
def _export_jdbc(spark: SparkSession, given: Namespace) -> None:
    """Overwrite the warehouse tables in the database configured in the spark.wardhouse.jdbc.* settings."""
    publish.copy_warehouse(
        _open_snapshot(spark, given), JdbcDatabase.from_settings(spark)
    )


@_register_command("sync-jdbc", "--store")
def _sync_jdbc(spark: SparkSession, given: Namespace) -> DataFrame:
    """Incrementally sync the database populated by export-jdbc, and count the changes."""
    return sync.sync_warehouse(
        _open_snapshot(spark, given), JdbcDatabase.from_settings(spark)
    )


@_register_command("append-jdbc", "tables", "--store")
def _append_jdbc(spark: SparkSession, given: Namespace) -> None:
    """Append rows from the selected tables, such as alert_log, that are not yet in the JDBC database."""
    snapshot = _open_snapshot(spark, given)
    database = JdbcDatabase.from_settings(spark)
    for table in _resolve_tables(given):
        print(
            f"{table.name}: {database.insert(table, snapshot.read(table))} rows added"
        )


@_register_command("import-csv", "tables", "--export", "--store")
def _import_csv(spark: SparkSession, given: Namespace) -> DataFrame:
    """Restore tables from a CSV export and show the rows that could not be parsed."""
    store = Store(spark, given.store)
    with store.transaction() as transaction:
        csv_cells.restore_tables(
            transaction, Folder(spark, given.export), _resolve_tables(given)
        )
    return store.read(schema.UNREADABLE_ROW)


@_register_command("unused", "--store", "--outputs")
def _list_unused(spark: SparkSession, given: Namespace) -> None:
    """List unused store folders and superseded output versions without deleting them."""
    snapshot = _open_snapshot(spark, given)
    output_folders = [
        bucketed_copies_folder(snapshot),
        *(Folder(spark, output) for output in given.outputs),
    ]
    for folder in chain(
        snapshot.unused_folders(), *map(superseded_editions, output_folders)
    ):
        print(folder)


@_register_command("sql", "statement", "--store", "--prefix", "--save")
def _run_sql(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a SQL statement against the stored tables."""
    rebuild.offer_to_sql(_open_existing_store(spark, given), given.prefix)
    return spark.sql(given.statement)


@_register_command("query", "query", "--input", "--save")
def _run_query(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a built-in query directly on source tables."""
    return QUERIES[given.query](spark, given.input)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardhouse", description="Hospital operations analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, save=None)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. By default, parse ``sys.argv`` and build a SparkSession."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wardhouse").setLevel(logging.INFO)
    result_df = args.run(spark or build_session(), args)
    if args.save:
        result_df.write.parquet(args.save)
    elif result_df is not None:
        result_df.show(100, truncate=False)
