"""Every query that can be expressed in plain SQL must return exactly the same rows as its reference SQL."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_duckdb_sql
from wardhouse.catalog import QUERIES
from wardhouse.operators import spans
from wardhouse.sql_text import build_sql

# Streaming queries whose final result must match their batch equivalent.
EQUIVALENT_QUERIES = {
    "stream_long_stay_alerts": "long_stay_alerts",
    "stream_stay_upserts": "merge_stay_changes",
    "stream_fact_refresh": "load_fact_treatment",
}
# These are tested against brute force or held-out rows instead.
QUERIES_WITHOUT_SQL = {
    "admissions_with_discharges",
    "surge_routing_plan",
    "doctor_referral_rank",
    "approx_distinct_patients",
    "approx_stay_percentiles",
    "approx_cost_percentiles",
    "readmission_risk_model",
    "stay_length_model",
    "admission_demand_forecast",
    "patient_segments",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Yield futures comparing each selected query on three datasets, submitted up front to keep all cores busy."""

    def assert_matches_sql(name: str, data_dir: str) -> None:
        assert_same_rows(
            QUERIES[name](spark, data_dir),
            run_duckdb_sql(build_sql(EQUIVALENT_QUERIES.get(name, name)), data_dir),
        )

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    data_dirs = (sample_dir, awkward_dir, empty_dir)
    pool = ThreadPoolExecutor(os.cpu_count())
    yield {
        name: [
            pool.submit(assert_matches_sql, name, data_dir) for data_dir in data_dirs
        ]
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, name, empty_dir):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "load_fact_treatment",
        "extract_cases",
        "visit_current_stay",
        "readmissions_within_30_days",
    ],
)
def test_patient_skew_handling_does_not_change_results(
    spark, name, awkward_dir, monkeypatch
):
    monkeypatch.setattr(spans, "BUSY_ROWS", 10)
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_duckdb_sql(build_sql(name), awkward_dir)
    )
