"""JDBC round-trip tests against Derby, embedded in the test JVM. No database server is required."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted
from tests.hospitals import SMALL_TABLES, frame
from wardhouse.schema import DIAGNOSIS, DISEASE, FACT_TREATMENT, TREATMENT, VISIT, WARD
from wardhouse.sources import jdbc
from wardhouse.sources.jdbc import JdbcDatabase
from wardhouse.sources.tables import read_table


def list_table_names(database: JdbcDatabase) -> set[str]:
    subquery = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') listed"
    return {
        name.lower()
        for (name,) in database.spark.read.jdbc(
            database.options["url"], subquery
        ).collect()
    }


def test_read_partitions_are_balanced_for_skewed_ids(spark, database):
    ids = [-(2**63), *range(400), 2**63 - 1]
    database.insert(
        VISIT,
        frame(spark, VISIT, [(key, *SMALL_TABLES["visit"][0][1:]) for key in ids]),
    )
    partition_sizes = [
        row["count"]
        for row in database.read(VISIT)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == len(ids)
    assert len(partition_sizes) == 4 and max(partition_sizes) < 130


def test_empty_table_round_trip(spark, database):
    database.insert(WARD, frame(spark, WARD, []))
    assert database.read(WARD).collect() == []


def test_url_is_required_and_repr_hides_password(spark):
    with pytest.raises(LookupError, match="url"):
        JdbcDatabase.from_settings(spark)
    # Dummy password, used only in this test.
    assert "not-a-secret" not in repr(
        JdbcDatabase(spark, {"url": "jdbc:none", "password": "not-a-secret"})
    )


def test_writes_are_idempotent_when_partitions_or_writes_are_replayed(
    spark, database, monkeypatch
):
    def send_and_replay(self, df, staging_table: str) -> None:
        for batch_df in (df, df.where(F.spark_partition_id() == 1), df):
            original_send(self, batch_df, staging_table)

    original_send = JdbcDatabase._send
    diagnoses = SMALL_TABLES["diagnosis"]
    monkeypatch.setattr(JdbcDatabase, "_send", send_and_replay)
    monkeypatch.setattr(jdbc, "ROWS_PER_TRANSACTION", 2)
    assert database.insert(DIAGNOSIS, frame(spark, DIAGNOSIS, diagnoses[:5])) == 5
    assert database.insert(DIAGNOSIS, frame(spark, DIAGNOSIS, diagnoses * 2)) == 2

    updated_rows = [(*row[:3], "Moderate ") for row in diagnoses[:3]]
    assert (
        database.update(
            DIAGNOSIS, frame(spark, DIAGNOSIS, [*updated_rows, (9, 9, "A", "Mild")])
        )
        == 3
    )
    assert [
        database.delete(DIAGNOSIS, frame(spark, DIAGNOSIS, diagnoses[-2:]))
        for _ in range(2)
    ] == [2, 0]
    assert collect_sorted(database.read(DIAGNOSIS)) == updated_rows + diagnoses[3:-2]
    assert list_table_names(database) == {"diagnosis"}


def test_retry_completes_insert_interrupted_between_batches(
    spark, database, monkeypatch
):
    def fail_after_first_batch(statements, staging_table: str, batch_index: int) -> str:
        if batch_index:
            raise InterruptedError
        return original_insert(statements, staging_table, batch_index)

    original_insert = jdbc.Statements.insert
    visits_df = frame(spark, VISIT, SMALL_TABLES["visit"])
    monkeypatch.setattr(jdbc, "ROWS_PER_TRANSACTION", 3)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jdbc.Statements, "insert", fail_after_first_batch)
        database.insert(VISIT, visits_df)
    assert 0 < database.insert(VISIT, visits_df) < len(SMALL_TABLES["visit"])
    assert_same_rows(database.read(VISIT), visits_df)
