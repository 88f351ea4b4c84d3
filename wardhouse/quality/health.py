"""Freshness and referential integrity checks for the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import date_from_key
from wardhouse.operators.frames import explode_cases
from wardhouse.warehouse.facts import StarSchema

MAX_AGE_DAYS = 30

# Measure types in a relational copy of the fact table. The stored types are wider.
NARROW_TYPES = {
    "total_cases": "int",
    "recovered_cases": "int",
    "readmitted_cases": "int",
    "avg_recovery_days": "decimal(6,2)",
    "avg_treatment_cost": "decimal(10,2)",
    "total_bed_days": "int",
}


def compute_freshness(star: StarSchema) -> DataFrame:
    """Return the latest fact date and the fact row count."""
    return star.facts.agg(
        date_from_key(F.max("date_id")).alias("last_fact_date"),
        F.count("*").alias("fact_rows"),
    )


def compute_health_metrics(star: StarSchema, as_of: date) -> DataFrame:
    """Return one row of freshness, size and orphaned-key metrics. With no facts, all but ``fact_rows`` are null.

    Facts are pre-aggregated by each dimension key, so the dimension joins process distinct keys rather than fact rows.
    """
    surrogate_keys = ("disease_sk", "doctor_sk", "ward_sk")
    key_counts = star.facts.groupingSets(
        [[key] for key in surrogate_keys], *surrogate_keys
    ).agg(
        F.count("*").alias("facts"),
        F.max("date_id").alias("last_date_id"),
        *((F.grouping(key) == 0).alias(f"by_{key}") for key in surrogate_keys),
    )

    def count_facts_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("facts")).otherwise(0))

    def count_orphans(surrogate_key: str, natural_key: str) -> Column:
        return count_facts_where(
            F.col(surrogate_key).isNotNull() & F.col(natural_key).isNull()
        )

    last_fact_date = date_from_key(F.max("last_date_id"))
    return star.dimensions.label(
        key_counts, "disease_code", "doctor_id", "ward_id"
    ).agg(
        last_fact_date.alias("last_fact_date"),
        F.coalesce(count_facts_where(F.col("by_disease_sk")), F.lit(0)).alias(
            "fact_rows"
        ),
        F.datediff(F.lit(as_of), last_fact_date).alias("staleness_days"),
        count_facts_where(F.col("by_ward_sk") & F.col("ward_sk").isNull()).alias(
            "null_ward_rows"
        ),
        count_orphans("disease_sk", "disease_code").alias("missing_disease_keys"),
        count_orphans("doctor_sk", "doctor_id").alias("missing_doctor_keys"),
        count_orphans("ward_sk", "ward_id").alias("missing_ward_keys"),
    )


def build_health_warnings(
    star: StarSchema, as_of: date, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Return one row per failed check, with the number of affected facts or the staleness in days."""
    thresholds = {
        "Missing disease keys": ("missing_disease_keys", 0),
        "Missing doctor keys": ("missing_doctor_keys", 0),
        "Missing ward keys": ("missing_ward_keys", 0),
        f"Data older than {max_age_days} days": ("staleness_days", max_age_days),
    }
    failed_checks = explode_cases(
        (
            F.col(metric) > threshold,
            F.struct(
                F.lit(message).alias("warning"),
                F.col(metric).cast("bigint").alias("amount"),
            ),
        )
        for message, (metric, threshold) in thresholds.items()
    )
    return compute_health_metrics(star, as_of).select(failed_checks)


def check_type_overflows(
    star: StarSchema, target_types: Mapping[str, str] = NARROW_TYPES
) -> DataFrame:
    """Return each measure's maximum absolute value and the number of facts that would overflow its target type."""
    checks = (
        F.struct(
            F.lit(measure).alias("column_name"),
            F.lit(data_type).alias("column_type"),
            F.max(F.abs(measure)).cast("decimal(28,2)").alias("largest_value"),
            (F.count(measure) - F.count(F.col(measure).try_cast(data_type))).alias(
                "overflowing_facts"
            ),
        )
        for measure, data_type in target_types.items()
    )
    return star.facts.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
