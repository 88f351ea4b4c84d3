"""Test that incremental updates shuffle the stored facts once, without joining or checkpointing them."""

from __future__ import annotations

from tests.comparing import assert_same_rows, run_duckdb_sql, collect_tuples
from tests.hospitals import SMALL_TABLES, frame, write
from tests.plans import capture_write_plans
from wardhouse import schema
from wardhouse.sources.store import Store
from wardhouse.sources.tables import Hospital
from wardhouse.sql_text import build_sql
from wardhouse.warehouse.facts import GRAIN, StarSchema, refresh_warehouse
from wardhouse.warehouse.incremental import add_visits
from wardhouse.warehouse.queries import refresh_facts_incrementally


def find_fact_shuffles_and_joins(plans: dict[str, str]) -> list[str]:
    """Return the exchange and join operators between the fact table scan and the write in its last write plan."""
    *_, plan = (plan for path, plan in plans.items() if "/fact_treatment/" in path)
    ancestors = {}
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        ancestors = {
            level: name for level, name in ancestors.items() if level < depth
        } | {depth: node.partition(" ")[0]}
        if node.startswith("FileScan parquet [fact_id"):
            return [
                name
                for name in ancestors.values()
                if name.endswith(("Exchange", "Join"))
            ]
    return []


def test_adding_visits_shuffles_stored_facts_once(spark, tmp_path, monkeypatch):
    late_visits = [(8, 1, 1, "2022-01-10", "OPD"), (9, 2, 3, "2022-01-10", "OPD")]
    diagnoses = [*SMALL_TABLES["diagnosis"], (8, 8, "A", "Mild"), (9, 9, "A", "Mild")]
    data_dir = write(
        tmp_path,
        SMALL_TABLES
        | {"visit": SMALL_TABLES["visit"] + late_visits, "diagnosis": diagnoses},
    )
    store = Store.scratch_over(spark, data_dir)
    plans = capture_write_plans(monkeypatch)
    with store.transaction() as transaction:
        transaction.replace(
            schema.VISIT, frame(spark, schema.VISIT, SMALL_TABLES["visit"])
        )
        refresh_warehouse(transaction, Hospital(transaction.read))
        existing_facts = set(
            collect_tuples(
                transaction.read(schema.FACT_TREATMENT).select("fact_id", *GRAIN)
            )
        )
        add_visits(transaction, frame(spark, schema.VISIT, late_visits))
    star = StarSchema.stored(store.snapshot())
    assert_same_rows(
        star.with_natural_keys(),
        run_duckdb_sql(build_sql("load_fact_treatment"), data_dir),
    )
    (new_fact,) = (
        set(collect_tuples(star.facts.select("fact_id", *GRAIN))) - existing_facts
    )
    assert new_fact[0] > max(fact_id for fact_id, *_ in existing_facts)
    assert find_fact_shuffles_and_joins(plans) == ["Exchange"]


def test_correcting_stays_shuffles_stored_facts_once(spark, tmp_path, monkeypatch):
    stay_changes = [
        (1, "2024-02-01 10:00:00", "update", 1, 2, 2, "2022-03-01", "2022-03-06")
    ]
    data_dir = write(tmp_path, SMALL_TABLES | {"stay_change": stay_changes})
    plans = capture_write_plans(monkeypatch)
    expected = run_duckdb_sql(build_sql("refresh_facts_incrementally"), data_dir)
    assert_same_rows(refresh_facts_incrementally(spark, data_dir), expected)
    assert find_fact_shuffles_and_joins(plans) == ["Exchange"]
