"""The warehouse's dimension tables and their surrogate keys."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.dates import DEFAULT_CALENDAR, Period, date_key, explode_dates
from wardhouse.functions.numbers import bucketize
from wardhouse.operators.frames import (
    repartition_by_step,
    is_small,
    join_side,
    create_literal_df,
    union_all,
)
from wardhouse.operators.ordered import number_rows
from wardhouse.schema import (
    DIM_DATE,
    DIM_DISEASE,
    DIM_DOCTOR,
    DIM_OUTCOME,
    DIM_WARD,
    DIMENSION_TABLES,
    OUTCOME_STATUSES,
    Table,
)
from wardhouse.session import run_concurrently
from wardhouse.sources.store import Snapshot, Store, Transaction
from wardhouse.sources.tables import Hospital

log = logging.getLogger(__name__)

# Doctor experience bands as (minimum years, label), and the default band below the lowest threshold.
EXPERIENCE_BANDS = ((11, "11+ yrs"), (6, "6-10 yrs"))
JUNIOR_BAND = "0-5 yrs"


def build_date_dimension(
    spark: SparkSession, calendar: Period = DEFAULT_CALENDAR
) -> DataFrame:
    """Build one row per date, with calendar attributes and English day and month names."""
    dates_df = spark.range(1, numPartitions=1).select(
        explode_dates(calendar).alias("full_date")
    )
    return dates_df.select(
        date_key("full_date").alias("date_id"),
        "full_date",
        F.date_format("full_date", "EEEE").alias("day_of_week"),
        F.dayofmonth("full_date").alias("day_num"),
        F.month("full_date").alias("month_num"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year_num"),
    )


def build_outcome_dimension(spark: SparkSession) -> DataFrame:
    """Build the outcome dimension. No fact references it, since a fact aggregates cases with different outcomes."""
    rows = (
        {"outcome_sk": key, "outcome_label": label}
        for key, label in enumerate(OUTCOME_STATUSES, start=1)
    )
    return create_literal_df(spark, rows, DIM_OUTCOME.ddl)


def build_doctor_dimension(doctors_df: DataFrame) -> DataFrame:
    """Select the doctor dimension attributes, bucketing years of experience into bands."""
    experience_band = bucketize(
        F.col("experience_years"), EXPERIENCE_BANDS, JUNIOR_BAND
    )
    return doctors_df.select(
        "doctor_id",
        "specialization",
        experience_band.alias("experience_band"),
        "department",
    )


@dataclass(frozen=True)
class Dimensions:
    """The four dimensions referenced by the fact table."""

    date: DataFrame
    disease: DataFrame
    doctor: DataFrame
    ward: DataFrame

    @classmethod
    def stored(cls, snapshot: Snapshot) -> Dimensions:
        return cls(*map(snapshot.read, (DIM_DATE, DIM_DISEASE, DIM_DOCTOR, DIM_WARD)))

    @classmethod
    def derived(
        cls, hospital: Hospital, calendar: Period = DEFAULT_CALENDAR
    ) -> Dimensions:
        """Build dimensions for a star schema that is not stored, using natural keys in place of surrogate keys."""
        return cls(
            build_date_dimension(hospital.disease.sparkSession, calendar),
            hospital.disease.withColumn("disease_sk", F.col("disease_code")),
            build_doctor_dimension(hospital.doctor).withColumn(
                "doctor_sk", F.col("doctor_id")
            ),
            hospital.ward.withColumn("ward_sk", F.col("ward_id")),
        )

    def current(self, hospital: Hospital) -> Dimensions:
        """Filter to members that still exist in the source tables. Stored dimensions also retain deleted members."""
        return replace(
            self,
            disease=self.disease.join(hospital.disease, "disease_code", "semi"),
            doctor=self.doctor.join(hospital.doctor, "doctor_id", "semi"),
            ward=self.ward.join(hospital.ward, "ward_id", "semi"),
        )

    def counted(self) -> Dimensions:
        """Mark each dimension for broadcast only if its row count is small. The date dimension is always broadcast."""
        jobs = [
            partial(join_side, dim_df)
            for dim_df in (self.disease, self.doctor, self.ward)
        ]
        return Dimensions(
            F.broadcast(self.date), *run_concurrently(self.date.sparkSession, jobs)
        )

    def label_by_month(
        self, df: DataFrame, period: Period, keys: Sequence[str], *columns: str
    ) -> DataFrame:
        """Like ``label``, but ordered by ``month_id``, with each month of ``period`` repartitioned by ``keys``.

        If the dimensions are small enough to broadcast, they are joined after the shuffle to keep shuffled rows narrow.
        """
        month_index = F.year("full_date") * 12 + F.month("full_date")
        month_bounds_df = (
            self.date.where(period.covers("full_date"))
            .agg(F.min(month_index), F.max(month_index))
            .fillna(0)
        )
        all_members_df = union_all(dim_df.select() for dim_df in vars(self).values())
        (first_month, last_month), can_broadcast = run_concurrently(
            df.sparkSession, [month_bounds_df.first, partial(is_small, all_members_df)]
        )

        def repartition_by_month(input_df: DataFrame) -> DataFrame:
            month_offset = (
                F.expr("month_id div 100 * 12 + month_id % 100") - first_month
            )
            return repartition_by_step(
                input_df, month_offset, last_month - first_month + 1, *keys
            )

        if not can_broadcast:
            return repartition_by_month(self.label(df, *columns)).sortWithinPartitions(
                "month_id"
            )
        broadcast_dims = Dimensions(*map(F.broadcast, vars(self).values()))
        return broadcast_dims.label(
            repartition_by_month(df), *columns
        ).sortWithinPartitions("month_id")

    def label(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add dimension ``columns`` to ``df`` by surrogate key, joining only the dimensions that contain them."""
        dims_by_key = {
            "date_id": self.date,
            "disease_sk": self.disease,
            "doctor_sk": self.doctor,
            "ward_sk": self.ward,
        }
        for join_key, dim_df in dims_by_key.items():
            if selected_columns := [
                column for column in dim_df.columns if column in columns
            ]:
                df = df.join(
                    dim_df.select(join_key, *selected_columns), join_key, "left"
                )
        return df


def get_stored_calendar(snapshot: Snapshot) -> Period:
    """Return the date range of the stored date dimension."""
    if snapshot.is_blank(DIM_DATE):
        raise LookupError("the store has no dimensions yet; load them before the facts")
    return Period(
        *snapshot.read(DIM_DATE).agg(F.min("full_date"), F.max("full_date")).first()
    )


def get_default_calendar(snapshot: Snapshot) -> Period:
    """Return the default date range for a refresh: the stored range, or ``DEFAULT_CALENDAR`` on the initial load."""
    return (
        DEFAULT_CALENDAR
        if snapshot.is_blank(DIM_DATE)
        else get_stored_calendar(snapshot)
    )


def merge_dimension(
    transaction: Transaction, table: Table, members: DataFrame
) -> DataFrame:
    """Upsert ``members`` into a stored dimension and return each with its surrogate key and ``action``.

    Existing members keep their key, so stored facts stay valid, and are overwritten without history (SCD Type 1).
    New members get keys above the current maximum, in natural key order. Members are never deleted.
    """
    (natural_key,) = table.unique
    if transaction.is_blank(table):
        merged_df = number_rows(members, [natural_key], table.id).withColumn(
            "action", F.lit("inserted")
        )
        transaction.append(table, merged_df, arranged=True)
        return merged_df

    attributes = F.struct(*table.columns[1:])
    stored_df = transaction.read(table).select(
        table.id, natural_key, attributes.alias("stored")
    )
    action = F.when(attributes == F.col("stored"), "unchanged").otherwise("updated")
    matched_df = (
        members.join(stored_df, natural_key).withColumn("action", action).drop("stored")
    )
    new_df = number_rows(
        members.join(stored_df, natural_key, "anti"),
        [natural_key],
        table.id,
        transaction.next_id(table),
    )
    merged_df = union_all([matched_df, new_df.withColumn("action", F.lit("inserted"))])
    transaction.upsert(
        table, merged_df.where(F.col("action") != "unchanged"), key=table.unique
    )
    return merged_df


def upsert_doctors(store: Store, doctors_df: DataFrame) -> DataFrame:
    """Upsert ``doctors_df`` into the doctor dimension and return the matching stored rows with their ``action``."""
    with store.transaction() as transaction:
        merged_df = merge_dimension(
            transaction, DIM_DOCTOR, build_doctor_dimension(doctors_df)
        )
    stored_df = store.read(DIM_DOCTOR).join(
        merged_df.select("doctor_id", "action"), "doctor_id"
    )
    return stored_df.select(
        "doctor_id",
        "doctor_sk",
        "specialization",
        "experience_band",
        "department",
        "action",
    )


def refresh_dimensions(
    transaction: Transaction, hospital: Hospital, calendar: Period = DEFAULT_CALENDAR
) -> Dimensions:
    """Refresh all five dimensions and return the current members. Every source row is loaded, valid or not."""
    spark = transaction.spark
    dates_df = build_date_dimension(transaction.spark, calendar)
    doctors_df, wards_df, diseases_df, *_ = run_concurrently(
        spark,
        [
            partial(
                merge_dimension,
                transaction,
                DIM_DOCTOR,
                build_doctor_dimension(hospital.doctor),
            ),
            partial(merge_dimension, transaction, DIM_WARD, hospital.ward),
            partial(merge_dimension, transaction, DIM_DISEASE, hospital.disease),
            partial(transaction.replace, DIM_DATE, dates_df),
            partial(transaction.replace, DIM_OUTCOME, build_outcome_dimension(spark)),
        ],
    )
    return Dimensions(dates_df, diseases_df, doctors_df, wards_df)


def list_members(snapshot: Snapshot) -> DataFrame:
    """Return the members of all stored dimensions in a common schema, for browsing."""
    column_mappings = {
        DIM_DATE: {
            "natural_key": "full_date",
            "label": "day_of_week",
            "category": "month_name",
        },
        DIM_DISEASE: {
            "natural_key": "disease_code",
            "label": "disease_name",
            "band": "severity_tier",
        },
        DIM_DOCTOR: {
            "natural_key": "doctor_id",
            "label": "specialization",
            "category": "department",
            "band": "experience_band",
        },
        DIM_WARD: {
            "natural_key": "ward_id",
            "label": "ward_name",
            "category": "ward_type",
        },
        DIM_OUTCOME: {"natural_key": "outcome_label", "label": "outcome_label"},
    }
    members_df = union_all(
        snapshot.read(table)
        .withColumns(
            {target: F.col(source).cast("string") for target, source in mapping.items()}
        )
        .withColumns(
            {
                "dimension": F.lit(table.name),
                "surrogate_key": F.col(table.id).cast("bigint"),
            }
        )
        for table, mapping in column_mappings.items()
    )
    return members_df.select(
        "dimension",
        "natural_key",
        "surrogate_key",
        "label",
        "category",
        "band",
        "capacity",
    )


def report_dimensions(snapshot: Snapshot) -> dict[str, int]:
    """Log and return the number of rows in each stored dimension."""
    nonzero_counts = dict(list_members(snapshot).groupBy("dimension").count().collect())
    counts = {
        table.name: nonzero_counts.get(table.name, 0) for table in DIMENSION_TABLES
    }
    log.info("dimension rows: %s", counts)
    return counts
