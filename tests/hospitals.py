"""Synthetic hospital data for tests. No row describes a real person, and the malformed text is intentional."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardhouse import schema
from wardhouse.schema import Table
from wardhouse.sources.tables import Hospital, table_path

Tables = Mapping[str, list[tuple]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(8,2)": pa.decimal128(8, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def make_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the declared schema. Dates, timestamps and decimals may be passed as strings."""
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    return pa.table(
        {
            field.name: pa.array([row[index] for row in string_rows], pa.string()).cast(
                _ARROW_TYPES[field.type]
            )
            for index, field in enumerate(table.fields)
        }
    )


def frame(spark: SparkSession, table: Table, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def make_hospital(spark: SparkSession, tables: Tables) -> Hospital:
    return Hospital(lambda table: frame(spark, table, tables.get(table.name, [])))


def write(folder: Path, tables: Tables) -> str:
    """Write every source table as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in (*schema.DELIVERED_TABLES, *schema.LATER_TABLES):
        pq.write_table(
            make_arrow_table(table, tables.get(table.name, [])),
            table_path(str(folder), table),
        )
    return str(folder)


def to_incremental_delivery(tables: Tables) -> Tables:
    """Convert rows of the operational tables to the records of an incremental delivery."""

    def to_record(feed: Table, table: Table, row: tuple) -> tuple:
        return (
            next(sequence),
            table.name,
            *map(dict(zip(table.columns, row, strict=True)).get, feed.columns[2:]),
        )

    sequence = itertools.count(1)
    return {
        feed.name: [
            to_record(feed, table, row)
            for table in feed_tables
            for row in tables.get(table.name, [])
        ]
        for feed, feed_tables in schema.LATER_TABLES.items()
    }


# Small enough to compute every expected value by hand.
SMALL_TABLES = {
    "patient": [
        (1, "30-44", "F", "A+", "Eastbank"),
        (2, "75+", "M", None, None),
        (3, "0-14", "O", "O-", ""),
    ],
    "doctor": [
        (1, "Airway", 5, "Chest"),
        (2, "Airway", 6, None),
        (3, "Skin", 11, "Skin"),
    ],
    "disease": [("A", "Alpha", "Airway", "Low"), ("B", "Beta", "Skin", "High")],
    "medicine": [(1, "Dear", "Tablet", "2.00"), (2, "Cheap", None, "0.50")],
    "ward": [(1, "North", "Acute", 2), (2, "South", "Acute", 1)],
    "visit": [
        (1, 1, 1, "2022-01-10", "IPD"),
        (2, 1, 1, "2022-03-05", "Emergency"),
        (3, 1, 2, "2022-03-20", "OPD"),
        (4, 2, 2, "2022-03-20", "OPD"),
        (5, 3, 2, "2022-04-01", "IPD"),
        (6, 2, 1, "2024-01-01", "OPD"),
        (7, 2, 2, "2022-05-01", "OPD"),
    ],
    "diagnosis": [
        (1, 1, "A", "Mild"),
        (2, 1, "B", "Severe"),
        (3, 2, "A", "Mild"),
        (4, 3, "A", "Mild"),
        (5, 4, "A", "Mild"),
        (6, 5, "B", "Mild"),
        (7, 6, "A", "Mild"),
    ],
    "treatment": [
        (1, 1, 1, "100", 5),
        (2, 1, 2, "50", 5),
        (3, 2, 2, "5.35", 5),
        (4, 4, 1, "10", 5),
        (5, 5, 2, "0.25", 5),
    ],
    "bed_allocation": [
        (1, 1, 1, "2022-01-10", "2022-01-25"),
        (2, 1, 1, "2022-03-05", "2022-03-19"),
        (3, 3, 2, "2022-04-01", None),
    ],
    "outcome": [
        (1, 1, "Recovered", "2022-01-25"),
        (2, 2, "Recovered", "2022-03-19"),
        (3, 3, "Readmitted", "2022-03-21"),
        (4, 4, "Improved", "2022-03-21"),
        (5, 6, "Deceased", "2024-01-02"),
    ],
}

EDGE_CASE_STRINGS = (
    "",
    " ",
    " padded ",
    "comma, inside",
    'a "quote"',
    '"',
    '""',
    "back\\slash",
    "ends in \\",
    '\\"',
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nbreaks",
    "ends in a break\n",
    "#hash",
    "null",
    "\ttab",
    "Zöe",
    "Zöe",
    "￿",
    "\U0001d4b1" * 50,
    "x" * 400,
)


def generate_dirty_tables(seed: int = 0) -> Tables:
    """Generate hospital tables that combine many data quality issues.

    Ids include zero, negatives and values beyond 53 bits, and some foreign keys are orphaned. Keys are skewed:
    one patient, doctor, ward, medicine and stay each account for a third of the referencing rows.
    Dates and timestamps have ties, and amounts reach the limits of their types.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def generate_ids(count: int) -> list[int]:
        return [
            0,
            -7,
            2**62 + 1,
            2**62 + 2,
            *rng.sample(range(1, 20 * count), count - 4),
        ]

    def random_fk(parent_keys: list, orphan_keys: tuple = (-1001, -1002)):
        return rng.choices(
            [parent_keys[0], choice(parent_keys), choice(orphan_keys)], [33, 62, 5]
        )[0]

    def maybe_outlier(default, *outliers):
        return default if rng.random() < 0.88 else choice(outliers)

    def random_text(default: str) -> str:
        return default if rng.random() < 0.7 else choice(EDGE_CASE_STRINGS)

    def random_date() -> date:
        return maybe_outlier(
            date(2021, 12, 2) + timedelta(15 * rng.randrange(53)),
            date(2023, 12, 31),
            date(2034, 2, 28),
        )

    def random_stay() -> tuple:
        admitted = random_date()
        days = choice([None, None, -3, 0, 3, 4, 7, 14, 15, 15, 15, 30, 45, 3650])
        return (
            random_fk(patients),
            random_fk(wards),
            admitted,
            None if days is None else admitted + timedelta(days),
        )

    def random_timestamp() -> datetime:
        # One of these timestamps falls in the DST gap of the test session's time zone.
        return datetime(2024, 3, 1, 2, 30) + timedelta(hours=12 * rng.randrange(25))

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        duplicated_rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        )
        rng.shuffle(duplicated_rows)
        return duplicated_rows

    def random_visit_type() -> str:
        return maybe_outlier(choice(schema.VISIT_TYPES), "opd", "IPD ", "", "y" * 4000)

    def random_dosage() -> Decimal | int | str:
        return maybe_outlier(rng.randrange(1, 9) * Decimal("5.35"), 0, -2, "999999.99")

    def random_request() -> tuple:
        values = (
            random_fk(patients),
            random_fk(doctors),
            random_fk(wards),
            random_visit_type(),
        )
        return tuple(None if rng.random() < 0.04 else value for value in values)

    prices = ["0.50", "0", "-3.33", "99999999.99", "0.01", "7", "1.25", "30"]
    patients, doctors, wards, medicines, visits, stays = map(
        generate_ids, (40, 9, 12, 8, 400, 150)
    )
    codes = ["A1", "", "a1", "B,2", "￿", "\U0001d4b1", "LONGER-THAN-TEN", "C3"]
    return {
        "patient": [
            (
                key,
                random_text(choice(["0-14", "75+"])),
                maybe_outlier(choice("MFO"), "", "male"),
                maybe_outlier("A+", None, "o positive"),
                city,
            )
            for key, city in zip(
                patients, ["Eastbank", *EDGE_CASE_STRINGS, *[None] * 17], strict=True
            )
        ],
        "doctor": [
            (
                key,
                random_text(choice(["Airway", "Skin"])),
                years,
                maybe_outlier("Clinic", None, ""),
            )
            for key, years in zip(
                doctors, [7, -1, 0, 5, 6, 10, 11, 12, 40], strict=True
            )
        ],
        "disease": [
            (
                code,
                random_text(choice(["Alpha", "alpha", "Alpha "])),
                random_text(choice(["Airway", "Skin"])),
                maybe_outlier("Low", "low"),
            )
            for code in codes
        ],
        "medicine": [
            (key, random_text("Same name"), maybe_outlier("Tablet", None, ""), cost)
            for key, cost in zip(medicines, prices, strict=True)
        ],
        "ward": [
            (
                key,
                random_text("Same name"),
                choice(["Acute", "Acute", "acute"]),
                capacity,
            )
            for key, capacity in zip(
                wards, [20, 0, -2, 1, 2, 3, 5, 8, 30, 12, 4, 2**31 - 1], strict=True
            )
        ],
        "visit": [
            (
                key,
                random_fk(patients),
                random_fk(doctors),
                random_date(),
                random_visit_type(),
            )
            for key in visits
        ],
        "diagnosis": add_duplicates(
            [
                (
                    key,
                    maybe_outlier(choice(visits), None, visits[0], -1001),
                    maybe_outlier(random_fk(codes, ("A1 ", "??")), None, "C3"),
                    maybe_outlier(choice(schema.SEVERITIES), None, "mild", "z" * 21),
                )
                for key in generate_ids(700)
            ]
        ),
        "treatment": [
            (
                key,
                random_fk(visits),
                random_fk(medicines),
                random_dosage(),
                maybe_outlier(5, 0, -1),
            )
            for key in generate_ids(700)
        ],
        "bed_allocation": [(key, *random_stay()) for key in stays],
        "outcome": [
            (
                key,
                visit,
                maybe_outlier(
                    choice(schema.OUTCOME_STATUSES), "recovered", "Readmitted "
                ),
                random_date(),
            )
            for key, visit in zip(
                generate_ids(351), [*rng.sample(visits, 350), -1001], strict=True
            )
        ],
        "stay_change": add_duplicates(
            [
                (
                    key,
                    random_timestamp(),
                    choice(["insert", "update"]),
                    random_fk(stays),
                    *random_stay(),
                )
                for key in generate_ids(200)
            ]
        ),
        "admission_request": add_duplicates(
            [(key, random_timestamp(), *random_request()) for key in generate_ids(300)]
        ),
    }
