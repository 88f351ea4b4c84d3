"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.catalog import QUERIES
from wardhouse.functions.dates import Period
from wardhouse.operators.frames import match
from wardhouse.sources.tables import Hospital
from wardhouse.warehouse import facts
from wardhouse.warehouse.facts import StarSchema, build_scratch_warehouse


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    yield explain
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    "name",
    [
        "analytics_cube",
        "care_episodes",
        "doctor_performance",
        "doctor_ranking",
        "dosage_outliers",
        "extract_cases",
        "fact_restatements",
        "overlapping_stays",
        "readmissions_within_30_days",
        "visit_current_stay",
        "ward_daily_census",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, plan_of, small_dir, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_report_pushes_down_filters_and_prunes_columns_without_forced_broadcast(
    spark, plan_of, small_dir
):
    plan = plan_of(QUERIES["readmission_by_disease"](spark, small_dir))
    assert "GreaterThanOrEqual(visit_date,2022-01-01)" in plan
    assert not re.search("treatment.parquet|visit_type|Broadcast", plan)


def test_period_filter_prunes_fact_partitions(spark, plan_of, small_dir):
    star = StarSchema.stored(
        build_scratch_warehouse(Hospital.from_folder(spark, small_dir))
    )
    plan = plan_of(star.within(Period.parse("2023-02-15")).facts)
    assert re.search(r"PartitionFilters: \[[^]]*month_id#\d+ >= 202302", plan)
    assert "GreaterThanOrEqual(date_id,20230215)" in plan


def test_cube_pushes_down_period_and_shares_one_shuffle_for_facts_and_cells(
    spark, plan_of, small_dir
):
    plan = plan_of(
        QUERIES["analytics_cube"](spark, small_dir, "2023-03-01", "2023-03-31")
    )
    for pushed_filter in (
        "GreaterThanOrEqual(visit_date,2023-03-01)",
        "(visit_date,2023-03-31)",
        "(admit_date,2023-03-31)",
    ):
        assert pushed_filter in plan
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*disease_sk", plan)) == 1
    assert "rangepartitioning" not in plan
    assert (
        "disease_name"
        not in plan.split("Exchange shufflepartitionidpassthrough")[1].split(
            "BroadcastExchange"
        )[0]
    )


def test_load_scans_diagnoses_once_for_facts_and_counts(
    spark, plan_of, store, small_dir, monkeypatch
):
    def capture_plan_and_store(transaction, df: DataFrame) -> None:
        plans.append(plan_of(df))
        original_store_facts(transaction, df)

    plans = []
    original_store_facts = facts._store_facts
    monkeypatch.setattr(facts, "_store_facts", capture_plan_and_store)
    monkeypatch.delattr(facts, "case_groups")
    assert (
        facts.load_warehouse(store, Hospital.from_folder(spark, small_dir)).skipped == 1
    )
    assert [plan.count("diagnosis.parquet") for plan in plans] == [1]


def test_join_to_aggregate_allows_aqe_skew_split(spark, plan_of):
    df = spark.range(0, 60000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 20 == 0, F.col("id")).otherwise(-1)
    )
    joined_df = match(df, df.groupBy("key").count(), ["key"]).agg(
        F.sum(F.col("id") + F.col("count"))
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)
