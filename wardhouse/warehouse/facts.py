"""The fact table: cases aggregated by day, disease, doctor and ward."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from wardhouse.functions.dates import DEFAULT_CALENDAR, Period, date_key, month_key
from wardhouse.functions.numbers import zero_if_null, sum_columns, integer_divide
from wardhouse.operators.frames import join_side
from wardhouse.schema import FACT_TREATMENT
from wardhouse.session import (
    SHUFFLED_BYTES,
    measured_broadcasts,
    overridden,
    run_concurrently,
    small_task_settings,
)
from wardhouse.sources.store import Snapshot, Store, Transaction
from wardhouse.sources.tables import Hospital
from wardhouse.warehouse import cases
from wardhouse.warehouse.cases import SkewedPatients
from wardhouse.warehouse.dimensions import (
    Dimensions,
    refresh_dimensions,
    get_default_calendar,
)

log = logging.getLogger(__name__)

# The columns that uniquely identify a fact. Unknown wards share a null ward_sk but keep their own stay_ward_id.
GRAIN = ("date_id", "disease_sk", "doctor_sk", "ward_sk", "stay_ward_id")
MEASURES = (
    "total_cases",
    "recovered_cases",
    "readmitted_cases",
    "avg_recovery_days",
    "avg_treatment_cost",
    "total_bed_days",
)

_PARTITIONS_PER_SALT = 6


def build_keyed_cases(
    hospital: Hospital, dimensions: Dimensions, calendar: Period = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the weighted cases to load into the warehouse, with ``month_id``, ``GRAIN`` and ``CASE_TOTALS``.

    Surrogate keys are looked up on the three narrow inputs, before the join to stays fans out the rows. Cases with
    an unknown disease or doctor, or a date outside the calendar, are dropped; an unknown ward only gets a null key.
    """
    hospital = hospital.replacing(
        visit=hospital.visit.where(calendar.covers("visit_date")),
        bed_allocation=hospital.bed_allocation.where(
            Period(end=calendar.end).covers("admit_date")
        ),
    )
    visits_df = _join_diagnoses(
        hospital,
        cases.diseases_per_visit(hospital.diagnosis, dimensions.disease, "disease_sk"),
    )
    visits_df = visits_df.join(
        dimensions.doctor.select("doctor_id", "doctor_sk"), "doctor_id"
    )
    return _weighted(hospital, dimensions, visits_df, SkewedPatients.of(hospital))


def build_all_keyed_cases(
    hospital: Hospital, dimensions: Dimensions, busy: SkewedPatients
) -> DataFrame:
    """Like ``build_keyed_cases`` for stored dimensions, but without dropping any cases.

    An unknown disease or doctor gets a negative hash of its natural key, which cannot collide with a surrogate key.
    """

    def with_surrogate_key(
        df: DataFrame, dim_df: DataFrame, natural_key: str, surrogate_key: str
    ) -> DataFrame:
        joined_df = df.join(
            dim_df.select(natural_key, surrogate_key), natural_key, "left"
        )
        return joined_df.withColumn(
            surrogate_key,
            F.coalesce(surrogate_key, F.xxhash64(natural_key).bitwiseOR(-(2**63))),
        )

    # Keep unknown codes in separate rows, since their number per visit is unbounded.
    diseases = (
        with_surrogate_key(
            hospital.diagnosis.dropna(subset=["disease_code"]),
            dimensions.disease,
            "disease_code",
            "disease_sk",
        )
        .groupBy("visit_id", F.least("disease_sk", F.lit(0)))
        .agg(F.collect_set("disease_sk").alias("diseases"))
    )
    visits_df = with_surrogate_key(
        _join_diagnoses(hospital, diseases), dimensions.doctor, "doctor_id", "doctor_sk"
    )
    return _weighted(hospital, dimensions, visits_df, busy)


def is_loadable(calendar: Period) -> Column:
    """Check whether a row of ``build_all_keyed_cases`` has a known disease and doctor and a date in the calendar."""
    return (F.least("disease_sk", "doctor_sk") > 0) & calendar.covers_key("date_id")


def _join_diagnoses(hospital: Hospital, diseases: DataFrame) -> DataFrame:
    """Join status, cost and diseases to visits. These joins run first to take advantage of bucketing by visit."""
    return cases.with_status_and_cost(hospital.visit, hospital).join(
        diseases, "visit_id"
    )


def _weighted(
    hospital: Hospital,
    dimensions: Dimensions,
    visits_df: DataFrame,
    busy: SkewedPatients,
) -> DataFrame:
    stays_df = hospital.bed_allocation.join(
        dimensions.ward.select("ward_id", "ward_sk"), "ward_id", "left"
    )
    stays_df = stays_df.withColumnRenamed("ward_id", "stay_ward_id")
    weighted_df = cases.with_stay_totals(
        visits_df, stays_df, ["stay_ward_id", "ward_sk"], busy
    )
    keyed_df = weighted_df.withColumn("date_id", date_key("visit_date")).withColumn(
        "disease_sk", F.explode("diseases")
    )
    month_id = integer_divide(F.col("date_id"), 100).cast("int").alias("month_id")
    return cases.with_case_totals(keyed_df).select(month_id, *GRAIN, *cases.CASE_TOTALS)


def _aggregate_cases(cases_df: DataFrame, *extra_keys: str) -> DataFrame:
    return cases.with_averages(
        cases_df.groupBy("month_id", *GRAIN, *extra_keys).agg(
            *sum_columns(*cases.CASE_TOTALS)
        )
    )


def repartition_by_salted_month(
    df: DataFrame, together: Sequence[str] = GRAIN
) -> DataFrame:
    """Repartition by month and a salt column, ``lane``, so that each task handles few months and writes few files.

    The number of salt values scales with the shuffle partitions. The salt is a hash of the ``together`` columns.
    """
    num_salts = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        // _PARTITIONS_PER_SALT
        + 1
    )
    return df.withColumn(
        "lane", F.pmod(F.xxhash64(*together), F.lit(num_salts))
    ).repartition("month_id", "lane")


def aggregate_by_month(cases_df: DataFrame) -> DataFrame:
    """Aggregate cases into facts, partitioned so that each task handles only a few months."""
    return _aggregate_cases(repartition_by_salted_month(cases_df), "lane").drop("lane")


def build_facts(
    hospital: Hospital, dimensions: Dimensions, calendar: Period = DEFAULT_CALENDAR
) -> DataFrame:
    """Build all facts without assigning ids."""
    return _aggregate_cases(build_keyed_cases(hospital, dimensions, calendar))


@dataclass(frozen=True)
class StarSchema:
    """Facts, each with a yyyyMM ``month_id``, and their dimensions.

    Reports aggregate by key first and join dimension attributes afterwards.
    """

    facts: DataFrame
    dimensions: Dimensions

    @classmethod
    def stored(cls, snapshot: Snapshot) -> StarSchema:
        return cls(snapshot.read(FACT_TREATMENT), Dimensions.stored(snapshot))

    @classmethod
    def derived(
        cls,
        hospital: Hospital,
        calendar: Period = DEFAULT_CALENDAR,
        together: Sequence[str] = (),
    ) -> StarSchema:
        """Compute the star schema on the fly, for an ad hoc query on data that has no warehouse yet.

        Facts are partitioned by the ``together`` columns, so aggregating by them needs no further shuffle.
        """
        star = cls.of_cases(hospital, calendar)
        return replace(
            star,
            facts=_aggregate_cases(
                star.facts.repartition(*together) if together else star.facts
            ),
        )

    @classmethod
    def of_cases(
        cls, hospital: Hospital, calendar: Period = DEFAULT_CALENDAR
    ) -> StarSchema:
        """Like ``derived``, but with weighted cases in place of facts and therefore no averages.

        A report that only sums cases and bed-days gets the same totals and avoids the largest shuffle.
        """
        dimensions = Dimensions.derived(hospital, calendar)
        return cls(build_keyed_cases(hospital, dimensions, calendar), dimensions)

    def counted(self) -> StarSchema:
        """Return a copy whose dimensions are broadcast based on row count rather than file size."""
        return replace(self, dimensions=self.dimensions.counted())

    def within(self, period: Period) -> StarSchema:
        """Filter facts to ``period``, pruning the stored partitions of other months."""
        return replace(
            self,
            facts=self.facts.where(
                period.covers_key("date_id") & period.touches_month("month_id")
            ),
        )

    def on(self, days: Column) -> StarSchema:
        """Filter facts by a condition on the date dimension, such as ``quarter = 2``.

        Including the month in the join key enables dynamic partition pruning, so only matching months are scanned.
        The date dimension has one row per day, so it can always be broadcast.
        """
        dates_df = self.dimensions.date.where(days).select(
            month_key("full_date").alias("month_id"), "date_id"
        )
        return replace(
            self, facts=self.facts.join(F.broadcast(dates_df), dates_df.columns, "semi")
        )

    def with_natural_keys(self, *attributes: str) -> DataFrame:
        dim_columns = ("disease_code", "doctor_id", "ward_id", *attributes)
        return self.dimensions.label(self.facts, *dim_columns).select(
            "date_id", *dim_columns, *MEASURES
        )

    def labelled(self) -> DataFrame:
        """Return one denormalized row per fact, with readable dimension attributes."""
        dim_columns = (
            "full_date",
            "day_of_week",
            "disease_name",
            "category",
            "doctor_id",
            "specialization",
            "experience_band",
            "ward_name",
            "ward_type",
        )
        measures = ("total_cases", "recovered_cases", "avg_treatment_cost")
        return self.dimensions.label(self.facts, *dim_columns).select(
            *dim_columns, *measures
        )

    def preview(self, count: int = 5) -> DataFrame:
        """Return up to ``count`` denormalized facts without a full table scan."""
        return replace(self, facts=self.facts.coalesce(1).limit(count)).labelled()


def assign_fact_ids(facts: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign fact ids and sort each partition by month and day, so that date range queries can skip data.

    Ids are unique but not consecutive: no report reads them, so a global sort is not worth its cost.
    Existing ids are preserved.
    """
    sorted_df = facts.sortWithinPartitions("month_id", *GRAIN)
    new_id = F.monotonically_increasing_id() + first_id
    return sorted_df.withColumn(
        "fact_id",
        F.coalesce("fact_id", new_id) if "fact_id" in facts.columns else new_id,
    )


def _store_facts(transaction: Transaction, facts: DataFrame) -> None:
    with overridden(
        facts.sparkSession, small_task_settings(facts.sparkSession, SHUFFLED_BYTES)
    ):
        transaction.replace(FACT_TREATMENT, assign_fact_ids(facts), arranged=True)


def _refresh_lookups(
    transaction: Transaction, hospital: Hospital, calendar: Period
) -> tuple[Hospital, Dimensions]:
    """Refresh the dimensions and mark them and the medicines for broadcast if small, to avoid shuffling large tables."""
    jobs = [
        lambda: refresh_dimensions(transaction, hospital, calendar).counted(),
        lambda: join_side(hospital.medicine),
    ]
    dimensions, medicine_df = run_concurrently(transaction.spark, jobs)
    return hospital.replacing(medicine=medicine_df), dimensions


def refresh_warehouse(
    transaction: Transaction, hospital: Hospital, calendar: Period | None = None
) -> None:
    """Refresh the dimensions, then overwrite the fact table. The stored calendar is kept unless one is given."""
    calendar = calendar or get_default_calendar(transaction)
    with measured_broadcasts(transaction.spark):
        hospital, dimensions = _refresh_lookups(transaction, hospital, calendar)
        _store_facts(
            transaction,
            aggregate_by_month(build_keyed_cases(hospital, dimensions, calendar)),
        )


def build_scratch_warehouse(hospital: Hospital) -> Snapshot:
    """Load a hospital's dimensions and facts into a temporary store that lasts for this run."""
    store = Store.scratch(hospital.visit.sparkSession)
    with store.transaction() as transaction:
        refresh_warehouse(transaction, hospital)
    return store.snapshot()


def case_groups(hospital: Hospital, calendar: Period = DEFAULT_CALENDAR) -> DataFrame:
    """Count all cases by day, disease code, doctor and ward, with a ``reason`` for each group the load skips."""
    doctors_df = hospital.doctor.select("doctor_id", F.lit(True).alias("known_doctor"))
    diseases = hospital.disease.select(
        "disease_code", F.lit(True).alias("known_disease")
    )
    skip_reason = (
        F.when(F.col("known_disease").isNull(), "unknown_disease")
        .when(F.col("known_doctor").isNull(), "unknown_doctor")
        .when(~calendar.covers("visit_date"), "outside_calendar")
    )
    diagnosed_df = (
        hospital.visit.join(doctors_df, "doctor_id", "left")
        .join(
            cases.distinct_diagnosis_codes(hospital).join(
                diseases, "disease_code", "left"
            ),
            "visit_id",
        )
        .withColumn("reason", skip_reason)
    )
    grain = ("visit_date", "disease_code", "doctor_id", "ward_id")
    return (
        cases.with_stay_totals(
            diagnosed_df,
            hospital.bed_allocation,
            ["ward_id"],
            SkewedPatients.of(hospital),
        )
        .groupBy(*grain, "reason")
        .agg(F.sum("cases").alias("total_cases"))
        .select(*grain, "total_cases", "reason")
    )


def find_skipped_groups(
    hospital: Hospital, calendar: Period = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the groups that a load skips. An unknown ward does not cause a group to be skipped."""
    return case_groups(hospital, calendar).where(F.col("reason").isNotNull())


def audit_load(
    hospital: Hospital, snapshot: Snapshot, calendar: Period = DEFAULT_CALENDAR
) -> DataFrame:
    """Return a single row that reconciles the case and group counts of a load.

    The groups are recomputed from the operational tables, and evaluating the result fails if the
    stored fact table's row count differs from the number of loadable groups.
    """
    stored_count = snapshot.read(FACT_TREATMENT).count()
    is_loaded = F.col("reason").isNull()
    audit_df = case_groups(hospital, calendar).agg(
        zero_if_null(F.sum("total_cases")).alias("extracted"),
        F.count("*").alias("aggregated"),
        F.count_if(is_loaded).alias("loaded"),
        F.count_if(~is_loaded).alias("skipped"),
        zero_if_null(F.sum(F.when(is_loaded, F.col("total_cases")))).alias(
            "loaded_cases"
        ),
        zero_if_null(F.sum(F.when(~is_loaded, F.col("total_cases")))).alias(
            "skipped_cases"
        ),
    )
    error_message = F.format_string(
        f"the warehouse holds {stored_count} facts but should hold %d", "loaded"
    )
    return audit_df.where(
        F.assert_true(F.col("loaded") == stored_count, error_message).isNull()
    )


@dataclass(frozen=True)
class LoadReport:
    """Counts of the groups that a refresh aggregated, loaded and skipped, and a sample of denormalized facts."""

    aggregated: int
    loaded: int
    skipped: int
    sample: list[Row]


def refresh_and_report(
    transaction: Transaction, hospital: Hospital, calendar: Period | None = None
) -> LoadReport:
    """Like ``refresh_warehouse``, but also count the skipped groups in the same pass and log the report."""
    calendar = calendar or get_default_calendar(transaction)
    setup_jobs = [
        partial(_refresh_lookups, transaction, hospital, calendar),
        partial(SkewedPatients.of, hospital),
    ]
    is_loaded = is_loadable(calendar)
    observation = Observation()
    metrics = F.count_if(is_loaded).alias("loaded"), F.count_if(~is_loaded).alias(
        "skipped"
    )
    with measured_broadcasts(transaction.spark):
        (hospital, dimensions), skewed_patients = run_concurrently(
            transaction.spark, setup_jobs
        )
        groups_df = aggregate_by_month(
            build_all_keyed_cases(hospital, dimensions, skewed_patients)
        )
        _store_facts(
            transaction,
            groups_df.observe(
                observation, F.count("*").alias("aggregated"), *metrics
            ).where(is_loaded),
        )
        report = LoadReport(
            **observation.get, sample=StarSchema.stored(transaction).preview().collect()
        )

    log.info(
        "groups: %d, loaded as facts: %d, skipped: %d",
        report.aggregated,
        report.loaded,
        report.skipped,
    )
    for row in report.sample:
        log.info("sample fact: %s", row.asDict())
    return report


def load_warehouse(
    store: Store, hospital: Hospital, calendar: Period | None = None
) -> LoadReport:
    """Run the periodic full refresh as a standalone job in its own transaction."""
    with store.transaction() as transaction:
        return refresh_and_report(transaction, hospital, calendar)
