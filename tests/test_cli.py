"""End-to-end tests of the daily CLI workflow against a store."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import hospitals
from tests.comparing import assert_same_rows, collect_sorted, collect_tuples
from tests.hospitals import SMALL_TABLES
from wardhouse import schema
from wardhouse.catalog import QUERIES
from wardhouse.cli import main
from wardhouse.exchange.inventory import list_tables
from wardhouse.sources.editions import get_latest_edition
from wardhouse.sources.store import Store
from wardhouse.sources.tables import SchemaMismatch, table_path

FEEDS = {
    "stay_change": [
        (1, "2024-02-01 10:00:00", "update", 3, 3, 2, "2022-04-01", "2022-04-21")
    ],
    "admission_request": [
        (key, "2024-02-02 08:00:00", 2, 3, 2, "IPD") for key in (1, 2)
    ],
}


def run(store: Store, command: str, *args: object) -> None:
    main([command, *map(str, args), "--store", store.root.path], store.spark)


@pytest.fixture(scope="module")
def built(spark, small_dir, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    run(store, "rebuild", "--input", small_dir)
    return store


def test_feeds_update_alerts_admissions_and_facts_and_rebuild_resets_store(
    built, store, tmp_path, capsys
):
    input_dir = hospitals.write(tmp_path / "delivery", SMALL_TABLES | FEEDS)
    run(store, "load", "--input", input_dir)
    run(store, "refresh")
    run(store, "apply-changes", "--input", input_dir)
    run(store, "admit", "--input", input_dir)
    run(store, "audit")
    decisions_df = store.read(schema.ADMISSION_DECISION).select(
        "request_id", "decision"
    )
    assert collect_sorted(decisions_df) == [(1, "admitted"), (2, "ward_full")]
    assert (
        store.read(schema.FACT_TREATMENT)
        .where("date_id = 20220401")
        .first()
        .total_bed_days
        == 20
    )
    capsys.readouterr()
    run(store, "alerts", "--ward", 2, "--search", "px-0003")
    assert capsys.readouterr().out.count("Review required") == 1

    run(store, "rebuild", "--input", input_dir)
    assert_same_rows(list_tables(store.snapshot()), list_tables(built.snapshot()))
    assert store.read(schema.ADMISSION_DECISION).isEmpty()


def test_failed_rebuild_leaves_store_unchanged(built, tmp_path):
    input_dir = hospitals.write(tmp_path, SMALL_TABLES)
    outcomes = hospitals.make_arrow_table(schema.OUTCOME, SMALL_TABLES["outcome"])
    pq.write_table(
        outcomes.drop_columns("status"), table_path(input_dir, schema.OUTCOME)
    )
    with pytest.raises(SchemaMismatch):
        run(built, "rebuild", "--input", input_dir)
    assert (built.snapshot().version, built.read(schema.OUTCOME).count()) == (1, 5)


def test_dashboard_filters_apply_to_panels_but_not_filter_options(built, output):
    run(
        built,
        "dashboard",
        "--output",
        output.path,
        "--as-of",
        "2022-06-01",
        "--disease",
        "A",
        "--ward",
        1,
        "--top",
        1,
    )
    panels_dir = Path(get_latest_edition(output).path)
    assert collect_tuples(pq.read_table(panels_dir / "diseases")) == [
        ("A", "Alpha", 5, 2, 40.0)
    ]
    assert collect_tuples(pq.read_table(panels_dir / "warnings")) == [
        ("Data older than 30 days", 61)
    ]
    row_counts = {
        panel: pq.read_table(panels_dir / panel).num_rows
        for panel in ("filter_options", "top_lists", "directory")
    }
    assert row_counts == {"filter_options": 6, "top_lists": 4, "directory": 1}


def test_csv_export_imports_into_another_store(built, store, tmp_path):
    run(built, "export-csv", "--output", tmp_path / "export")
    run(store, "import-csv", "visit", "ward", "--export", tmp_path / "export")
    assert_same_rows(store.read(schema.VISIT), built.read(schema.VISIT))


def test_stream_ingests_files_from_source_directory(built, store, tmp_path):
    source_dir = Path(table_path(str(tmp_path), schema.ADMISSION_REQUEST))
    source_dir.mkdir()
    pq.write_table(
        hospitals.make_arrow_table(
            schema.ADMISSION_REQUEST, FEEDS["admission_request"]
        ),
        source_dir / "1.parquet",
    )
    with store.transaction() as transaction:
        transaction.reset(schema.DATABASE_TABLES)
    run(store, "stream", "demand", "--input", tmp_path)
    assert [row.requests for row in store.read(schema.WEEKLY_DEMAND).collect()] == [
        2
    ] * 7


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (
            ["sql", "SELECT max(recovery_rate_pct) FROM oltp_doctor_performance"],
            "133.33",
        ),
        (
            [
                "sql",
                "SELECT max(ward_name) FROM oltp.bed_allocation JOIN dw.dim_ward USING (ward_id)",
            ],
            "South",
        ),
        (["extents"], "2024-01-02"),
        (["inventory", "--search", "ward_sk"], "fact_treatment"),
        (["check"], "violations|\n+----------+----+-----------+----------+\n+--"),
        (["columns"], "experience_band"),
        (["health", "--as-of", "2022-06-01"], "Data older than 30 days"),
    ],
)
def test_commands_print_expected_output(built, capsys, arguments, shown):
    run(built, *arguments)
    assert shown in capsys.readouterr().out


def test_monthly_tables_and_history_support_historical_queries(spark, tmp_path):
    input_dir = hospitals.write(tmp_path / "delivery", SMALL_TABLES | FEEDS)
    store = Store.scratch_over(spark, input_dir)
    run(store, "bucket", "--buckets", 2)
    run(store, "load-months")
    run(
        store,
        "panels",
        "--from",
        "2022-03-01",
        "--to",
        "2022-03-31",
        "--save",
        tmp_path / "panels",
    )
    assert collect_sorted(pq.read_table(tmp_path / "panels")) == [
        (1, "2022-03", 1, 1, 1, 0, 0),
        (2, "2022-03", 2, 2, 2, 2, 0),
        (3, "2022-03", 0, 0, 0, 0, 0),
    ]
    run(store, "distinct", "--save", tmp_path / "distinct")
    assert collect_sorted(pq.read_table(tmp_path / "distinct"))[0] == (
        None,
        None,
        None,
        None,
        6,
        3,
    )
    run(store, "record-history", "--input", input_dir)
    for hour, open_stays in (("09", 1), ("10", 0)):
        run(
            store,
            "past-beds",
            "--at",
            f"2024-02-01 {hour}:00",
            "--save",
            tmp_path / hour,
        )
        assert (
            sum(pq.read_table(tmp_path / hour)["open_stays"].to_pylist()) == open_stays
        )


def test_query_save_writes_all_rows(spark, small_dir, tmp_path):
    main(
        [
            "query",
            "ward_daily_census",
            "--input",
            small_dir,
            "--save",
            str(tmp_path / "census"),
        ],
        spark,
    )
    assert pq.read_table(tmp_path / "census").num_rows == 2 * 730


def test_failure_returns_nonzero_exit_code(tmp_path):
    command = [
        sys.executable,
        "-m",
        "wardhouse",
        "audit",
        "--store",
        str(tmp_path / "mistyped"),
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode != 0 and "there is no store" in result.stderr


def test_query_docs_are_up_to_date():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in query_docs
    ] == []
