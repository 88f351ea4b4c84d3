"""Helpers for inspecting the physical plans a job uses to write its tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameWriter


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_broadcast_row_counts(collected_df: DataFrame) -> list[float]:
    """Return the row count of each broadcast in an already collected DataFrame, to three significant digits."""
    plan = collected_df.sparkSession._jvm.PythonSQLUtils.explainString(
        collected_df._jdf.queryExecution(), "formatted"
    )
    return [
        float(row_count)
        for row_count in re.findall(r"BroadcastQueryStage .*rowCount=([\d.E+]+)", plan)
    ]


def capture_write_plans(monkeypatch) -> dict[str, str]:
    """Return a dict that records the physical plan of every subsequent Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        plans[path] = get_executed_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
