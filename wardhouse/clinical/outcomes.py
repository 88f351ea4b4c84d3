"""Outcomes by patient demographics and comorbidity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import DEFAULT_CALENDAR, Period
from wardhouse.functions.hospital import is_deceased, is_readmitted, is_recovered
from wardhouse.functions.numbers import percent, sum_columns
from wardhouse.session import checkpoint
from wardhouse.sources.tables import Hospital
from wardhouse.warehouse.cases import diseases_per_visit, with_outcome_status


def by_demographics(hospital: Hospital, period: Period = DEFAULT_CALENDAR) -> DataFrame:
    """Aggregate outcomes by disease category, age group and gender. A visit counts once in each of its categories."""
    return (
        with_outcome_status(hospital.visit.where(period.covers("visit_date")), hospital)
        .join(
            diseases_per_visit(hospital.diagnosis, hospital.disease, "category"),
            "visit_id",
        )
        .withColumn("category", F.explode("diseases"))
        .groupBy("patient_id", "category")
        .agg(
            F.count("*").alias("visits"),
            F.count_if(is_recovered()).alias("recovered"),
            F.count_if(is_readmitted()).alias("readmitted"),
            F.count_if(is_deceased()).alias("deceased"),
        )
        .join(hospital.patient, "patient_id")
        .groupBy("category", "age_group", "gender")
        .agg(
            *sum_columns("visits"),
            F.count("*").alias("patients"),
            *sum_columns("recovered", "readmitted", "deceased"),
        )
        .withColumn(
            "readmission_rate_pct", percent(F.col("readmitted"), F.col("visits"))
        )
    )


def find_comorbidities(hospital: Hospital) -> DataFrame:
    """Return pairs of diseases diagnosed at the same visit, with their readmission counts and lift.

    Visits are pre-aggregated by disease set, so only distinct sets are exploded into pairs.
    The size of a set is bounded by the number of known diseases.
    """
    disease_sets_df = checkpoint(
        with_outcome_status(hospital.visit, hospital)
        .join(diseases_per_visit(hospital.diagnosis, hospital.disease), "visit_id")
        .groupBy(F.sort_array("diseases").alias("codes"))
        .agg(
            F.count("*").alias("visits"),
            F.count_if(is_readmitted()).alias("readmitted"),
        )
    )
    disease_counts_df = (
        disease_sets_df.select(F.explode("codes").alias("code"), "visits")
        .groupBy("code")
        .sum("visits")
    )
    remaining_codes = F.slice("codes", F.col("index") + 2, F.size("codes"))
    total_visits = disease_sets_df.agg(F.sum("visits").cast("double")).scalar()
    return (
        disease_sets_df.select("*", F.posexplode("codes").alias("index", "disease_a"))
        .withColumn("disease_b", F.explode(remaining_codes))
        .groupBy("disease_a", "disease_b")
        .agg(*sum_columns("visits", "readmitted"))
        .join(disease_counts_df.toDF("disease_a", "visits_a"), "disease_a")
        .join(disease_counts_df.toDF("disease_b", "visits_b"), "disease_b")
        .withColumn(
            "lift",
            F.col("visits")
            * total_visits
            / (F.col("visits_a").cast("double") * F.col("visits_b")),
        )
        .select("disease_a", "disease_b", "visits", "readmitted", "lift")
    )
