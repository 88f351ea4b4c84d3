"""Incremental updates to the stored fact table, without a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.dates import (
    DEFAULT_CALENDAR,
    Period,
    date_key,
    month_key,
    month_label,
)
from wardhouse.functions.numbers import zero_if_null, sum_columns
from wardhouse.operations.stays import apply_stay_changes
from wardhouse.operators.frames import materialize_lookup, match, union_all
from wardhouse.schema import (
    BED_ALLOCATION,
    DIAGNOSIS,
    DIM_DOCTOR,
    DIM_WARD,
    DOCTOR,
    FACT_TREATMENT,
    OUTCOME,
    TREATMENT,
    VISIT,
    WARD,
)
from wardhouse.session import (
    SHUFFLED_BYTES,
    checkpoint,
    overridden,
    small_task_settings,
)
from wardhouse.sources.store import Snapshot, Transaction
from wardhouse.sources.tables import Hospital
from wardhouse.warehouse.cases import CASE_TOTALS, with_averages
from wardhouse.warehouse.day_folders import split_month_partitions
from wardhouse.warehouse.dimensions import Dimensions, get_stored_calendar
from wardhouse.warehouse.facts import (
    GRAIN,
    StarSchema,
    repartition_by_salted_month,
    build_keyed_cases,
    assign_fact_ids,
)

# Stored fact columns, other than the grain and measures, that are carried through a merge.
_PRESERVED_COLUMNS = ("fact_id", "outcome_sk")
_DOCTOR_DAY_KEYS = ("date_id", "doctor_sk")


def correct_facts(transaction: Transaction, updates_df: DataFrame) -> None:
    """Correct the stored facts for stays that have just been updated from ``old`` to ``new``.

    A changed stay affects every visit of its old and new patient on or after the admission date. The facts
    for those visits' (day, doctor) pairs are recomputed from all their cases, and only the partitions
    containing those days are rewritten.
    """
    affected_patients_df = (
        updates_df.where(~F.col("old").eqNullSafe(F.col("new")))
        .select(F.inline(F.array("old", "new")))
        .groupBy("patient_id")
        .agg(F.min("admit_date").alias("since"))
    )
    all_visits_df = transaction.read(VISIT)
    doctor_days_df = (
        match(all_visits_df, materialize_lookup(affected_patients_df), ["patient_id"])
        .where(F.col("visit_date") >= F.col("since"))
        .select("visit_date", "doctor_id")
        .distinct()
    )
    visits = checkpoint(
        match(
            all_visits_df,
            materialize_lookup(doctor_days_df),
            ["visit_date", "doctor_id"],
            "semi",
        )
    )
    _merge_cases(transaction, visits, afresh=True)


def add_visits(transaction: Transaction, visits: DataFrame) -> None:
    """Append new visits and merge their cases into the facts. A late-arriving visit updates its group's existing fact."""
    _merge_cases(transaction, visits)
    transaction.append(VISIT, visits)


def _read_related_rows(snapshot: Snapshot, visits: DataFrame) -> Hospital:
    """Return a ``Hospital`` limited to ``visits`` and their related rows, reading only the relevant partitions."""
    join_keys = dict.fromkeys((DIAGNOSIS, TREATMENT, OUTCOME), "visit_id")
    join_keys |= {
        BED_ALLOCATION: "patient_id",
        DOCTOR: "doctor_id",
        DIM_DOCTOR: "doctor_id",
    }
    related_tables = snapshot.look_up(visits, join_keys)
    related_tables |= snapshot.look_up(
        related_tables[BED_ALLOCATION.name], {WARD: "ward_id", DIM_WARD: "ward_id"}
    )
    return Hospital(snapshot.read).replacing(visit=visits, **related_tables)


def _merge_cases(
    transaction: Transaction, visits: DataFrame, afresh: bool = False
) -> None:
    """Add the cases of ``visits`` to the stored facts or, if ``afresh``, recompute their (day, doctor) pairs' facts.

    A single shuffle merges the cases with the facts in the affected partitions and repartitions the result for writing.
    Existing facts keep their ids, new groups get ids above the current maximum, and groups with no cases are deleted.
    """
    hospital = _read_related_rows(transaction, visits)
    day_folder = split_month_partitions(transaction, visits)
    dimensions = Dimensions(
        hospital.dim_date, hospital.dim_disease, hospital.dim_doctor, hospital.dim_ward
    )
    keyed_visits_df = visits.withColumns(
        {"month_id": month_key("visit_date"), "date_id": date_key("visit_date")}
    )
    affected_partitions = set(
        keyed_visits_df.select("month_id", day_folder).distinct().collect()
    )

    def is_affected(*partition: int) -> bool:
        return partition in affected_partitions

    stored_df = transaction.read_partitions(FACT_TREATMENT, is_affected).select(
        "month_id", *GRAIN, *CASE_TOTALS, *_PRESERVED_COLUMNS
    )
    combined_df = union_all(
        [
            build_keyed_cases(
                hospital, dimensions.current(hospital), get_stored_calendar(transaction)
            ),
            stored_df,
        ]
    )
    if afresh:
        totals_df = _recompute_totals(
            combined_df,
            keyed_visits_df.join(dimensions.doctor, "doctor_id").select(
                "month_id", *_DOCTOR_DAY_KEYS
            ),
        )
    else:
        totals_df = _totals(repartition_by_salted_month(combined_df))
    facts_df = assign_fact_ids(
        with_averages(totals_df), transaction.next_id(FACT_TREATMENT)
    ).withColumn("day_folder", day_folder)
    with overridden(
        facts_df.sparkSession,
        small_task_settings(facts_df.sparkSession, SHUFFLED_BYTES),
    ):
        transaction.replace_partitions(
            FACT_TREATMENT, facts_df, is_affected, arranged=True
        )


def _totals(salted_df: DataFrame) -> DataFrame:
    preserved_aggs = (F.max(name).alias(name) for name in _PRESERVED_COLUMNS)
    return salted_df.groupBy("month_id", "lane", *GRAIN).agg(
        *preserved_aggs, *sum_columns(*CASE_TOTALS)
    )


def _recompute_totals(df: DataFrame, doctor_days_df: DataFrame) -> DataFrame:
    """Aggregate cases and stored facts, discarding the stored measures for the pairs in ``doctor_days_df``."""
    salted_df = repartition_by_salted_month(
        union_all([df, doctor_days_df.distinct().withColumn("mark", F.lit(True))]),
        _DOCTOR_DAY_KEYS,
    )
    needs_recompute = (
        F.max("mark")
        .over(Window.partitionBy(*_DOCTOR_DAY_KEYS, "month_id", "lane"))
        .isNotNull()
    )
    flagged_df = salted_df.withColumn(
        "counts", ~needs_recompute | F.col("fact_id").isNull()
    ).where("mark IS NULL")
    masked_df = flagged_df.withColumns(
        {name: F.when(F.col("counts"), F.col(name)) for name in CASE_TOTALS}
    )
    return _totals(masked_df).where("total_cases IS NOT NULL")


def find_restatements(
    hospital: Hospital, changes_df: DataFrame, calendar: Period = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the months and wards whose case counts or bed-days differ after applying ``changes_df`` to the stays."""
    old_star = StarSchema.of_cases(hospital, calendar)
    new_star = StarSchema.of_cases(
        hospital.replacing(
            bed_allocation=apply_stay_changes(hospital.bed_allocation, changes_df)
        ),
        calendar,
    )
    combined_df = union_all(
        star.facts.withColumnsRenamed(
            {"total_cases": f"{prefix}_cases", "total_bed_days": f"{prefix}_bed_days"}
        )
        for prefix, star in (("old", old_star), ("new", new_star))
    )
    measures = ("old_cases", "new_cases", "old_bed_days", "new_bed_days")
    restated_df = (
        combined_df.groupBy("month_id", "ward_sk")
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in measures))
        .where("old_cases <> new_cases OR old_bed_days <> new_bed_days")
    )
    return old_star.dimensions.label(restated_df, "ward_id").select(
        month_label().alias("month_label"), "ward_id", *measures
    )
