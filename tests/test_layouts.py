"""Test storage layout optimizations: bucketing, month partition pruning and data skipping via Parquet footers."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.comparing import collect_sorted
from tests.hospitals import SMALL_TABLES, frame
from wardhouse import schema
from wardhouse.sources.databases import CatalogDatabases, TableNameConflict
from wardhouse.warehouse.calendar import build_calendar_filter
from wardhouse.warehouse.facts import StarSchema

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_create_preserves_existing_rows_unless_reset(spark, store):
    databases = CatalogDatabases(store, "fresh_")
    with store.transaction() as transaction:
        transaction.append(schema.WARD, frame(spark, schema.WARD, SMALL_TABLES["ward"]))
    for reset, expected_wards in ((False, SMALL_TABLES["ward"]), (True, [])):
        databases.create(reset)
        assert collect_sorted(databases.read(schema.WARD)) == expected_wards
    assert store.snapshot().tables() == list(schema.DATABASE_TABLES)
    for table in schema.DATABASE_TABLES:
        assert databases.read(table).dtypes == [
            (field.name, field.type) for field in table.stored_fields
        ]


def test_register_does_not_overwrite_table_it_does_not_own(spark, store, tmp_path):
    spark.sql("CREATE DATABASE theirs_dw")
    spark.range(3).write.saveAsTable(
        "theirs_dw.dim_ward", path=str(tmp_path / "theirs")
    )
    with pytest.raises(TableNameConflict):
        CatalogDatabases(store, "theirs_").register()
    assert spark.table(
        "theirs_dw.dim_ward"
    ).count() == 3 and not spark.catalog.databaseExists("theirs_oltp")


@pytest.mark.parametrize("label", ["2023-Q5", "2023-13", "march", ""])
def test_calendar_filter_rejects_invalid_label(spark, label):
    with pytest.raises(ValueError, match="names no"):
        build_calendar_filter(label)
