from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import hospitals
from tests.comparing import collect_sorted, collect_tuples
from tests.hospitals import frame
from wardhouse.schema import (
    BED_ALLOCATION,
    DIAGNOSIS,
    FACT_TREATMENT,
    IDS_PER_RANGE,
    PATIENT,
    WARD,
)
from wardhouse.session import overridden, temporary_folder, get_shared_folder
from wardhouse.sources import store as store_module
from wardhouse.sources.folder import Folder
from wardhouse.sources.tables import (
    SchemaMismatch,
    conform_to_schema,
    read_verified,
    table_path,
)


def make_wards_df(spark, *capacities: tuple[int, int]):
    return frame(
        spark,
        WARD,
        [(ward_id, "Name", "Type", capacity) for ward_id, capacity in capacities],
    )


def read_capacities(source) -> list[tuple]:
    return collect_sorted(source.read(WARD).select("ward_id", "capacity"))


def test_missing_table_reads_as_empty_with_schema(store):
    assert store.read(WARD).columns == WARD.columns
    assert read_capacities(store) == []


def test_failed_transaction_rolls_back(spark, store):
    with store.transaction() as transaction:
        transaction.append(WARD, make_wards_df(spark, (1, 10)))
    with pytest.raises(InterruptedError), store.transaction() as transaction:
        transaction.replace(WARD, make_wards_df(spark, (2, 20)))
        assert read_capacities(transaction) == [(2, 20)]
        raise InterruptedError
    assert read_capacities(store) == [(1, 10)]


def test_snapshot_is_isolated_from_later_writes(spark, store):
    with store.transaction() as transaction:
        transaction.append(WARD, make_wards_df(spark, (1, 10)))
    old_snapshot = store.snapshot()
    with store.transaction() as transaction:
        transaction.reset((PATIENT,))
    assert read_capacities(old_snapshot) == [(1, 10)]
    assert store.snapshot().tables() == [PATIENT]


def test_second_commit_of_concurrent_transactions_fails(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as outer_transaction:
        outer_transaction.append(WARD, make_wards_df(spark, (1, 10)))
        with store.transaction() as inner_transaction:
            inner_transaction.append(WARD, make_wards_df(spark, (2, 20)))
    assert read_capacities(store) == [(2, 20)]


def test_upsert_inserts_updates_and_deletes_without_leaving_stale_rows(spark, store):
    with store.transaction() as transaction:
        transaction.append(WARD, make_wards_df(spark, (1, 10), (2, 20), (3, 30)))
    expected = {1: 10, 2: 20, 3: 30}
    for changes in ({1: 11, 4: 40}, {2: 0, 4: 41}, {1: 0}, {1: 12, 4: 0}):
        with store.transaction() as transaction:
            transaction.upsert(
                WARD,
                make_wards_df(spark, *changes.items()),
                delete_where=F.col("capacity") == 0,
            )
        expected = {
            ward_id: capacity
            for ward_id, capacity in (expected | changes).items()
            if capacity
        }
        assert read_capacities(store) == sorted(expected.items())
    assert spark.read.parquet(*store.read(WARD).inputFiles()).count() == 2
    assert len(store.snapshot().unused_folders()) == 4


def test_upsert_rewrites_only_affected_partitions_when_row_changes_partition(
    spark, store
):
    def make_diagnoses_df(*entries: tuple[int, int]):
        return frame(
            spark,
            DIAGNOSIS,
            [
                (entry_id, id_range * IDS_PER_RANGE, "A", "Mild")
                for entry_id, id_range in entries
            ],
        )

    with store.transaction() as transaction:
        transaction.replace(
            DIAGNOSIS, make_diagnoses_df((1, 0), (2, 1), (3, 2), (4, 2))
        )
        files_before = set(transaction.read(DIAGNOSIS).inputFiles())
        transaction.upsert(DIAGNOSIS, make_diagnoses_df((3, 0)), key=["entry_id"])
    assert collect_sorted(store.read(DIAGNOSIS)) == collect_sorted(
        make_diagnoses_df((1, 0), (2, 1), (3, 0), (4, 2))
    )
    (rewritten_file,) = files_before - set(store.read(DIAGNOSIS).inputFiles())
    assert "visit_id_range=2" in rewritten_file


def test_compaction_rewrites_only_partition_with_many_appends(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MOST_FOLDERS", 3)
    key_exprs = (
        "if(id = 1, 20200101, 20210101) AS date_id",
        "1 AS disease_sk",
        "1 AS doctor_sk",
    )
    facts_df = spark.range(1, 7).selectExpr("id AS fact_id", *key_exprs)
    with store.transaction() as transaction:
        transaction.replace(FACT_TREATMENT, facts_df.where("fact_id = 1"))
        initial_files = set(transaction.read(FACT_TREATMENT).inputFiles())
        for fact_id in range(2, 7):
            transaction.append(
                FACT_TREATMENT, facts_df.where(F.col("fact_id") == fact_id)
            )
    stored_df = store.read(FACT_TREATMENT)
    assert collect_sorted(stored_df.select("fact_id", "month_id")) == [
        (1, 202001),
        *((key, 202101) for key in range(2, 7)),
    ]
    assert (
        initial_files < set(stored_df.inputFiles()) and len(stored_df.inputFiles()) == 2
    )


def test_next_id_advances_after_attach_append_and_upsert(spark, store, small_dir):
    with store.transaction() as transaction:
        assert transaction.next_id(WARD) == 1
        transaction.attach(WARD, table_path(small_dir, WARD))
        assert transaction.next_id(WARD) == 3
        transaction.append(WARD, make_wards_df(spark, (2**40, 1)))
    with store.transaction() as transaction:
        assert transaction.next_id(WARD) == 2**40 + 1
        transaction.upsert(WARD, make_wards_df(spark, (2**41, 1)))
        assert transaction.next_id(WARD) == 2**41 + 1


def test_conform_to_schema_fills_defaults_and_preserves_explicit_nulls(spark):
    partial_df = spark.sql(
        "SELECT 1 fact_id, 20220101 date_id, 1 disease_sk, 1 doctor_sk, NULL recovered_cases"
    )
    conformed_df = conform_to_schema(partial_df, FACT_TREATMENT).select(
        "total_cases", "recovered_cases", "outcome_sk", "month_id"
    )
    assert collect_tuples(conformed_df) == [(0, None, None, 202201)]
    stays_df = conform_to_schema(
        frame(spark, BED_ALLOCATION, hospitals.SMALL_TABLES["bed_allocation"]),
        BED_ALLOCATION,
    )
    assert collect_tuples(stays_df.select("days_stayed")) == [(15,), (14,), (None,)]
    with pytest.raises(SchemaMismatch, match="date_id"):
        conform_to_schema(partial_df.drop("date_id"), FACT_TREATMENT)


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, tmp_path):
    table = hospitals.make_arrow_table(WARD, hospitals.SMALL_TABLES["ward"])
    invalid_table = table.set_column(
        3, "capacity", table["capacity"].cast("string")
    ).drop_columns("ward_type")
    pq.write_table(invalid_table, table_path(str(tmp_path), WARD))
    with pytest.raises(
        SchemaMismatch,
        match="ward_type should be string but is missing; capacity should be int",
    ):
        read_verified(spark, str(tmp_path), WARD)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_conf_overrides_do_not_block_other_threads_and_restore_in_any_order(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    original_conf = spark.conf.getAll
    first_override = overridden(spark, {conf_key: "1"})
    second_override = overridden(spark, {conf_key: "2"})
    with ThreadPoolExecutor(1) as executor, first_override:
        executor.submit(second_override.__enter__).result(timeout=30)
    assert spark.conf.get(conf_key) == "2"
    second_override.__exit__(None, None, None)
    assert spark.conf.getAll == original_conf


def test_temporary_folder_is_deleted_on_exit_and_rejects_existing_path(spark, tmp_path):
    with temporary_folder(spark) as folder:
        folder.publish_text("note", "")
    assert not folder.exists()
    with pytest.raises(FileExistsError), Folder(spark, str(tmp_path)).for_a_while():
        pass
    assert tmp_path.exists()
