"""Schemas, keys and constraints for every table the library reads or writes.

The definitions are plain data. They supply the schemas for readers, the constraints for quality checks
and load validation, and the column roles for the inventory.
"""

from __future__ import annotations

from dataclasses import dataclass

# Allowed values for categorical columns.
GENDERS = ("M", "F", "O")
SEVERITY_TIERS = ("Low", "Moderate", "High", "Critical")
VISIT_TYPES = ("OPD", "IPD", "Emergency")
INPATIENT_TYPES = ("IPD", "Emergency")
SEVERITIES = ("Mild", "Moderate", "Severe")
OUTCOME_STATUSES = ("Recovered", "Improved", "Readmitted", "Deceased")

# Width of an id range partition. To access one id, a batch reads or rewrites the whole range containing it.
IDS_PER_RANGE = 1 << 20

# The day_folder value for facts in a month that is not subpartitioned by day.
WHOLE_MONTH = 0


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. ``default`` is the SQL expression used when a writer omits the column."""

    name: str
    type: str
    nullable: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    minimum: int | None = None
    parent: Table | None = None
    default: str | None = None


@dataclass(frozen=True)
class Partition:
    """A partition column of a persisted table, whose numeric value is computed from ``column`` by ``sql``."""

    name: str
    column: str
    sql: str


def _id_range_partition(column: str, num_partitions: int = 4096) -> Partition:
    """Partition by id range to co-locate consecutive ids. Ranges wrap modulo ``num_partitions`` to cap the partition count."""
    return Partition(
        f"{column}_range",
        column,
        f"pmod(coalesce({column}, 0) div {IDS_PER_RANGE}, {num_partitions})",
    )


# Stay ids are sequential, so the partition count needs no cap and partition size does not grow with the table.
_STAY_RANGE_PARTITION = Partition(
    "allocation_id_range",
    "allocation_id",
    f"coalesce(allocation_id, 0) div {IDS_PER_RANGE}",
)
_MONTH_PARTITION = Partition("month_id", "month_id", "month_id")


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``fields`` are the source columns; the first is the row id, which foreign keys in child tables
    reference. ``derived`` columns exist only in the persisted table. ``composite_key`` overrides
    the first column as the primary key. A ``feed`` may deliver duplicate rows.
    ``partitions`` are based on the lookup keys used by streaming jobs.
    """

    database: str
    name: str
    fields: tuple[Field, ...]
    derived: tuple[Field, ...] = ()
    composite_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    partitions: tuple[Partition, ...] = ()
    feed: bool = False

    @property
    def full_name(self) -> str:
        return f"{self.database}.{self.name}"

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def primary_key(self) -> tuple[str, ...]:
        return self.composite_key or (self.id,)

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        keys = [(self.id,), self.primary_key, *((name,) for name in self.unique)]
        return list(dict.fromkeys(keys))

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return self.fields + self.derived

    @property
    def stored_columns(self) -> list[str]:
        return [field.name for field in self.stored_fields]

    @property
    def ddl(self) -> str:
        return _to_ddl(self.fields)

    @property
    def stored_ddl(self) -> str:
        return _to_ddl(self.stored_fields)

    @property
    def quarantine(self) -> Table:
        """The quarantine table that stores this table's rejected rows with their rejection reason."""
        return Table(
            "quarantine",
            self.name,
            (*self.fields, Field("verdict", "string")),
            partitions=self.partitions,
        )


def _to_ddl(fields: tuple[Field, ...]) -> str:
    return ", ".join(f"`{field.name}` {field.type}" for field in fields)


PATIENT = Table(
    "oltp",
    "patient",
    (
        Field("patient_id", "bigint"),
        Field("age_group", "string", max_length=20),
        Field("gender", "string", max_length=1, allowed=GENDERS),
        Field("blood_group", "string", nullable=True, max_length=5),
        Field("city", "string", nullable=True, max_length=50),
    ),
    partitions=(_id_range_partition("patient_id"),),
)
DOCTOR = Table(
    "oltp",
    "doctor",
    (
        Field("doctor_id", "bigint"),
        Field("specialization", "string", max_length=80),
        Field("experience_years", "int", minimum=0),
        Field("department", "string", nullable=True, max_length=60),
    ),
    partitions=(_id_range_partition("doctor_id"),),
)
DISEASE = Table(
    "oltp",
    "disease",
    (
        Field("disease_code", "string", max_length=10),
        Field("disease_name", "string", max_length=100),
        Field("category", "string", max_length=60),
        Field("severity_tier", "string", max_length=20, allowed=SEVERITY_TIERS),
    ),
)
MEDICINE = Table(
    "oltp",
    "medicine",
    (
        Field("medicine_id", "bigint"),
        Field("medicine_name", "string", max_length=100),
        Field("medicine_type", "string", nullable=True, max_length=50),
        Field("unit_cost", "decimal(10,2)", minimum=0),
    ),
)
WARD = Table(
    "oltp",
    "ward",
    (
        Field("ward_id", "bigint"),
        Field("ward_name", "string", max_length=60),
        Field("ward_type", "string", max_length=40),
        Field("capacity", "int", minimum=1),
    ),
    partitions=(_id_range_partition("ward_id"),),
)
VISIT = Table(
    "oltp",
    "visit",
    (
        Field("visit_id", "bigint"),
        Field("patient_id", "bigint", parent=PATIENT),
        Field("doctor_id", "bigint", parent=DOCTOR),
        Field("visit_date", "date"),
        Field("visit_type", "string", max_length=20, allowed=VISIT_TYPES),
    ),
    partitions=(_id_range_partition("visit_id"),),
)
DIAGNOSIS = Table(
    "oltp",
    "diagnosis",
    (
        Field("entry_id", "bigint"),
        Field("visit_id", "bigint", parent=VISIT),
        Field("disease_code", "string", max_length=10, parent=DISEASE),
        Field("severity", "string", max_length=20, allowed=SEVERITIES),
    ),
    composite_key=("visit_id", "disease_code"),
    partitions=(_id_range_partition("visit_id"),),
    feed=True,
)
TREATMENT = Table(
    "oltp",
    "treatment",
    (
        Field("treatment_id", "bigint"),
        Field("visit_id", "bigint", parent=VISIT),
        Field("medicine_id", "bigint", parent=MEDICINE),
        Field("dosage_mg", "decimal(8,2)"),
        Field("duration_days", "int", minimum=1),
    ),
    partitions=(_id_range_partition("visit_id"),),
)
BED_ALLOCATION = Table(
    "oltp",
    "bed_allocation",
    (
        Field("allocation_id", "bigint"),
        Field("patient_id", "bigint", parent=PATIENT),
        Field("ward_id", "bigint", parent=WARD),
        Field("admit_date", "date"),
        Field("discharge_date", "date", nullable=True),
    ),
    derived=(
        Field(
            "days_stayed",
            "int",
            nullable=True,
            default="datediff(discharge_date, admit_date)",
        ),
        Field("last_change_id", "bigint", nullable=True),
        Field("last_changed_at", "timestamp_ntz", nullable=True),
    ),
    partitions=(_STAY_RANGE_PARTITION, _id_range_partition("patient_id", 32)),
)
OUTCOME = Table(
    "oltp",
    "outcome",
    (
        Field("outcome_id", "bigint"),
        Field("visit_id", "bigint", parent=VISIT),
        Field("status", "string", max_length=20, allowed=OUTCOME_STATUSES),
        Field("outcome_date", "date"),
    ),
    unique=("visit_id",),
    partitions=(_id_range_partition("visit_id"),),
)
ALERT_LOG = Table(
    "oltp",
    "alert_log",
    (
        Field("alert_id", "bigint"),
        Field("patient_id", "bigint"),
        Field("ward_id", "bigint"),
        Field("days_stayed", "int", nullable=True),
        Field("alert_message", "string", nullable=True, max_length=255),
        Field("created_at", "timestamp_ntz", nullable=True),
    ),
    # Deduplication key: the stay and the change event that triggered the alert.
    derived=(
        Field("allocation_id", "bigint", nullable=True),
        Field("change_id", "bigint", nullable=True),
    ),
    partitions=(_STAY_RANGE_PARTITION,),
)

STAY_CHANGE = Table(
    "feeds",
    "stay_change",
    (
        Field("change_id", "bigint"),
        Field("changed_at", "timestamp_ntz"),
        Field("change_type", "string"),
        Field("allocation_id", "bigint"),
        Field("patient_id", "bigint"),
        Field("ward_id", "bigint"),
        Field("admit_date", "date"),
        Field("discharge_date", "date", nullable=True),
    ),
    feed=True,
)
ADMISSION_REQUEST = Table(
    "feeds",
    "admission_request",
    (
        Field("request_id", "bigint"),
        Field("requested_at", "timestamp_ntz"),
        Field("patient_id", "bigint", parent=PATIENT),
        Field("doctor_id", "bigint", parent=DOCTOR),
        Field("ward_id", "bigint", parent=WARD),
        Field("visit_type", "string", allowed=VISIT_TYPES),
    ),
    feed=True,
)


def _define_multiplexed_table(
    name: str, *tables: Table
) -> tuple[Table, tuple[Table, ...]]:
    """Define a table with the union of the columns of ``tables``, where each row holds a record from one of them."""
    columns = {
        field.name: Field(field.name, field.type, nullable=True)
        for table in tables
        for field in table.fields
    }
    return (
        Table(
            "feeds",
            name,
            (
                Field("line_id", "bigint"),
                Field("table_name", "string"),
                *columns.values(),
            ),
        ),
        tables,
    )


# Maps the two multiplexed tables of an incremental delivery to the tables whose records they contain.
LATER_TABLES = dict(
    [
        _define_multiplexed_table("later_catalog", DISEASE, MEDICINE),
        _define_multiplexed_table(
            "later_record",
            PATIENT,
            DOCTOR,
            WARD,
            VISIT,
            DIAGNOSIS,
            TREATMENT,
            BED_ALLOCATION,
            OUTCOME,
        ),
    ]
)

DIM_DATE = Table(
    "dw",
    "dim_date",
    (
        Field("date_id", "int"),
        Field("full_date", "date"),
        Field("day_of_week", "string", nullable=True),
        Field("day_num", "int", nullable=True),
        Field("month_num", "int", nullable=True),
        Field("month_name", "string", nullable=True),
        Field("quarter", "int", nullable=True),
        Field("year_num", "int", nullable=True),
    ),
)
DIM_DISEASE = Table(
    "dw",
    "dim_disease",
    (
        Field("disease_sk", "bigint"),
        Field("disease_code", "string"),
        Field("disease_name", "string", nullable=True),
        Field("category", "string", nullable=True),
        Field("severity_tier", "string", nullable=True),
    ),
    unique=("disease_code",),
)
DIM_DOCTOR = Table(
    "dw",
    "dim_doctor",
    (
        Field("doctor_sk", "bigint"),
        Field("doctor_id", "bigint"),
        Field("specialization", "string", nullable=True),
        Field("experience_band", "string", nullable=True),
        Field("department", "string", nullable=True),
    ),
    unique=("doctor_id",),
    partitions=(_id_range_partition("doctor_id"),),
)
DIM_WARD = Table(
    "dw",
    "dim_ward",
    (
        Field("ward_sk", "bigint"),
        Field("ward_id", "bigint"),
        Field("ward_name", "string", nullable=True),
        Field("ward_type", "string", nullable=True),
        Field("capacity", "int", nullable=True),
    ),
    unique=("ward_id",),
    partitions=(_id_range_partition("ward_id"),),
)
DIM_OUTCOME = Table(
    "dw",
    "dim_outcome",
    (Field("outcome_sk", "bigint"), Field("outcome_label", "string")),
)
FACT_TREATMENT = Table(
    "dw",
    "fact_treatment",
    (
        Field("fact_id", "bigint"),
        Field("date_id", "int", parent=DIM_DATE),
        Field("disease_sk", "bigint", parent=DIM_DISEASE),
        Field("doctor_sk", "bigint", parent=DIM_DOCTOR),
        Field("ward_sk", "bigint", nullable=True, parent=DIM_WARD),
        Field("outcome_sk", "bigint", nullable=True, parent=DIM_OUTCOME),
        Field("total_cases", "bigint", default="0"),
        Field("recovered_cases", "bigint", default="0"),
        Field("readmitted_cases", "bigint", default="0"),
        Field("avg_recovery_days", "decimal(18,2)", nullable=True),
        Field("avg_treatment_cost", "decimal(18,2)", nullable=True),
        Field("total_bed_days", "bigint", nullable=True),
    ),
    # stay_ward_id distinguishes fact rows whose ward is missing from the dimension. The exact totals
    # behind the two averages allow incremental updates to a fact row without rereading its earlier cases.
    derived=(
        Field("stay_ward_id", "bigint", nullable=True),
        Field("timed_cases", "bigint", default="0"),
        Field("priced_cases", "bigint", default="0"),
        Field("total_cost", "decimal(38,4)", nullable=True),
        Field("month_id", "int", default="date_id div 100"),
        Field("day_folder", "int", default=str(WHOLE_MONTH)),
    ),
    partitions=(
        Partition("month_id", "date_id", "int(date_id div 100)"),
        Partition("day_folder", "day_folder", "day_folder"),
    ),
)

# Job state and output tables, stored outside the OLTP and warehouse databases.
ADMISSION_DECISION = Table(
    "ops",
    "admission_decision",
    (
        Field("request_id", "bigint"),
        Field("ward_id", "bigint", nullable=True),
        Field("decision", "string"),
        Field("admit_date", "date", nullable=True),
        Field("visit_id", "bigint", nullable=True),
    ),
    partitions=(_id_range_partition("request_id"),),
)
BED_BOARD = Table(
    "ops",
    "bed_board",
    (
        Field("ward_id", "bigint"),
        Field("capacity", "int"),
        Field("open_stays", "bigint"),
        Field("free_beds", "bigint"),
        Field("is_full", "boolean"),
    ),
    partitions=(_id_range_partition("ward_id"),),
)
WEEKLY_DEMAND = Table(
    "ops",
    "weekly_demand",
    (
        Field("ward_id", "bigint"),
        Field("window_start", "date"),
        Field("requests", "bigint"),
        Field("emergency_requests", "bigint"),
    ),
    composite_key=("ward_id", "window_start"),
    partitions=(
        Partition(
            "month_id", "window_start", "year(window_start) * 100 + month(window_start)"
        ),
    ),
)
OUTCOME_COVERAGE = Table(
    "ops",
    "outcome_coverage",
    (
        Field("month_label", "string"),
        *(
            Field(name, "bigint")
            for name in ("visits", "with_outcome", "timely", "recovered", "readmitted")
        ),
    ),
)
UNMATCHED_ROW = Table(
    "ops",
    "unmatched_visit_or_outcome",
    (
        Field("visit_id", "bigint"),
        Field("visit_date", "date", nullable=True),
        Field("status", "string", nullable=True),
        Field("outcome_date", "date", nullable=True),
    ),
    partitions=(_id_range_partition("visit_id"),),
)
DELIVERY_VERDICT = Table(
    "ops",
    "delivery_verdict",
    (
        Field("load_number", "int"),
        Field("table_name", "string"),
        Field("row_key", "string"),
        Field("verdict", "string"),
        Field("retried", "boolean"),
    ),
    composite_key=("load_number", "table_name", "row_key"),
    partitions=(Partition("load_number", "load_number", "load_number"),),
)
STAY_STATE = Table(
    "ops",
    "stay_state",
    (
        *STAY_CHANGE.fields[3:],
        Field("change_id", "bigint", nullable=True),
        Field("changed_at", "timestamp_ntz", nullable=True),
    ),
    composite_key=("allocation_id", "change_id"),
    partitions=(_STAY_RANGE_PARTITION,),
)
STAY_VERSION = Table(
    "ops",
    "stay_version",
    (
        Field("allocation_id", "bigint"),
        Field("version", "int"),
        *STAY_CHANGE.fields[4:],
        BED_ALLOCATION.derived[0],
        Field("change_id", "bigint", nullable=True),
        Field("valid_from", "timestamp_ntz", nullable=True),
        Field("valid_to", "timestamp_ntz", nullable=True),
    ),
    composite_key=("allocation_id", "version"),
    partitions=(_STAY_RANGE_PARTITION,),
)
DOCTOR_PATIENTS = Table(
    "ops",
    "doctor_patients",
    (
        Field("month_id", "int"),
        *(Field(name, "bigint") for name in ("doctor_id", "block", "bits", "visits")),
    ),
    composite_key=("month_id", "doctor_id", "block"),
    partitions=(_MONTH_PARTITION,),
)
DISEASE_COHORT = Table(
    "ops",
    "disease_cohort",
    (
        Field("month_id", "int"),
        Field("disease_code", "string"),
        Field("member", "string", allowed=("visit_id", "patient_id")),
        Field("block", "bigint"),
        Field("bits", "bigint"),
    ),
    composite_key=("month_id", "disease_code", "member", "block"),
    partitions=(_MONTH_PARTITION,),
)
UNREADABLE_ROW = Table(
    "quarantine",
    "csv_row",
    (
        Field("table_name", "string"),
        Field("row_number", "bigint"),
        Field("cells", "map<string,string>"),
    ),
)

INPUT_TABLES = (
    PATIENT,
    DOCTOR,
    DISEASE,
    MEDICINE,
    WARD,
    VISIT,
    DIAGNOSIS,
    TREATMENT,
    BED_ALLOCATION,
    OUTCOME,
)
DELIVERED_TABLES = (*INPUT_TABLES, STAY_CHANGE, ADMISSION_REQUEST)
OPERATIONAL_TABLES = (*INPUT_TABLES, ALERT_LOG)
DIMENSION_TABLES = (DIM_DATE, DIM_DISEASE, DIM_DOCTOR, DIM_WARD, DIM_OUTCOME)
WAREHOUSE_TABLES = (*DIMENSION_TABLES, FACT_TREATMENT)
DATABASE_TABLES = OPERATIONAL_TABLES + WAREHOUSE_TABLES

TABLES_BY_NAME = {table.name: table for table in DELIVERED_TABLES + DATABASE_TABLES}
