"""Treatment cost reports: monthly trend, allocation by disease and cost drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.dates import (
    DEFAULT_CALENDAR,
    Period,
    month_key,
    month_label,
    year_and_month,
)
from wardhouse.functions.hospital import prescription_cost
from wardhouse.functions.numbers import zero_if_null, rounded_ratio, sum_columns
from wardhouse.operators.frames import union_all
from wardhouse.reports.measures import weighted_cost
from wardhouse.session import checkpoint
from wardhouse.sources.tables import Hospital
from wardhouse.warehouse.cases import diseases_per_visit, treatment_costs
from wardhouse.warehouse.facts import StarSchema


def monthly_cost(star: StarSchema) -> DataFrame:
    """Return the monthly cost per case and its percent change from the previous month with facts, using rounded costs."""
    cost_cents = (F.col("avg_treatment_cost") * 100).cast("bigint")
    # An unpartitioned window is safe here: there is only one row per calendar month.
    previous_cents = F.lag(cost_cents).over(Window.orderBy("month_id"))
    change_pct = rounded_ratio(
        (cost_cents - F.col("previous")).cast("decimal(20,0)") * 100, F.col("previous")
    )
    return (
        star.facts.groupBy("month_id")
        .agg(weighted_cost().alias("avg_treatment_cost"))
        .withColumn("previous", previous_cents)
        .select(
            *year_and_month(), "avg_treatment_cost", change_pct.alias("mom_change_pct")
        )
        .orderBy("year_num", "month_num")
    )


def compute_cost_per_disease(
    hospital: Hospital, period: Period = DEFAULT_CALENDAR
) -> DataFrame:
    """Return every disease with its allocated cost. Each visit's cost is split equally to avoid double counting."""
    visits = hospital.visit.where(period.covers("visit_date")).join(
        treatment_costs(hospital), "visit_id", "left"
    )
    cost_share = zero_if_null("treatment_cost").cast("double") / F.size("diseases")
    disease_costs = (
        visits.join(
            diseases_per_visit(hospital.diagnosis, hospital.disease), "visit_id"
        )
        .select(F.explode("diseases").alias("disease_code"), cost_share.alias("share"))
        .groupBy("disease_code")
        .agg(F.count("*").alias("visits"), F.sum("share").alias("cost"))
    )
    return hospital.disease.join(disease_costs, "disease_code", "left").select(
        "disease_code",
        "disease_name",
        zero_if_null("visits").alias("visits"),
        zero_if_null("cost").alias("allocated_cost"),
        (F.col("cost") / F.col("visits")).alias("cost_per_visit"),
    )


def find_top_medicine_spend_increases(
    hospital: Hospital, period: Period = DEFAULT_CALENDAR, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` medicines by spend increase for each month after the first of a bounded period."""
    money_type = "decimal(28,4)"
    visits = hospital.visit.where(period.covers("visit_date")).withColumn(
        "month", F.trunc("visit_date", "month")
    )
    # Pre-aggregate dosages so the price is joined once per medicine and month.
    monthly_spend = checkpoint(
        hospital.treatment.groupBy("visit_id", "medicine_id")
        .agg(*sum_columns("dosage_mg"))
        .join(visits, "visit_id")
        .groupBy("medicine_id", "month")
        .agg(*sum_columns("dosage_mg"))
        .join(hospital.medicine, "medicine_id")
        .withColumn("spend", prescription_cost().cast(money_type))
    )
    # A month without prescriptions has zero spend, which counts as an increase after a month of negative spend.
    previous_spend = monthly_spend.withColumn(
        "month", F.add_months("month", 1)
    ).withColumnRenamed("spend", "previous_spend")
    rank_window = Window.partitionBy("month").orderBy(F.desc("increase"), "medicine_id")
    return (
        union_all([monthly_spend, previous_spend])
        .groupBy("medicine_id", "month", "medicine_name")
        .agg(
            *(
                zero_if_null(F.max(name)).alias(name)
                for name in ("spend", "previous_spend")
            )
        )
        .withColumn(
            "increase", (F.col("spend") - F.col("previous_spend")).cast(money_type)
        )
        .where(
            (F.col("increase") > 0)
            & (F.col("month") > period.start)
            & period.covers("month")
        )
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
        .withColumn("month_label", month_label(month_key("month")))
        .select(
            "month_label",
            "position",
            "medicine_id",
            "medicine_name",
            "spend",
            "previous_spend",
            "increase",
        )
    )
