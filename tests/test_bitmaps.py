"""Counts from stored bitmaps must match an exact distinct count over the visits."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted, run_duckdb_sql
from tests.hospitals import frame
from wardhouse import schema
from wardhouse.clinical import caseloads, cohorts
from wardhouse.functions.dates import Period
from wardhouse.operators.bitmaps import build_bitmaps, size, union, bitmap_and_not
from wardhouse.sources.store import Store
from wardhouse.sources.tables import Hospital
from wardhouse.sql_text import build_sql


def test_bitmap_union_intersection_and_difference_are_exact_for_any_ids(spark):
    rng = random.Random(0)
    ids = [-(2**63), -65, -64, -1, *range(200), 2**53 + 1, 2**63 - 1]
    left_ids, right_ids = (
        {*rng.sample(ids, 150), *ids[:1], *ids[-1:]} for _ in range(2)
    )
    rows = [
        (side, member)
        for side, members in enumerate([left_ids, right_ids])
        for member in [*members, *members, None]
    ]
    bitmaps_df = build_bitmaps(
        spark.createDataFrame(rows, "side int, id long"), ["side"], "id"
    )
    blocks_df = bitmaps_df.groupBy("block").agg(
        *(union(F.col("side") == side).alias(name) for side, name in enumerate("ab"))
    )
    a, b = F.col("a"), F.col("b")
    cardinalities = blocks_df.agg(
        *map(size, [a, a.bitwiseOR(b), a.bitwiseAND(b), bitmap_and_not(a, b)])
    ).first()
    assert list(cardinalities) == [
        len(left_ids),
        len(left_ids | right_ids),
        len(left_ids & right_ids),
        len(left_ids - right_ids),
    ]
    assert bitmaps_df.count() <= 2 * len({member >> 6 for member in ids})


def test_overlapping_incremental_loads_match_exact_distinct_counts(spark, awkward_dir):
    store = Store.scratch_over(spark, awkward_dir)
    hospital = Hospital.from_folder(spark, awkward_dir)
    for bounds in (
        ("2022-09-20", None),
        (None, "2022-08-02"),
        ("2022-07-31", "2023-01-01"),
    ):
        period = Period.parse(*bounds)
        filtered_hospital = hospital.replacing(
            visit=hospital.visit.where(period.whole_months().covers("visit_date"))
        )
        with store.transaction() as transaction:
            transaction.truncate(schema.VISIT)
            caseloads.load_months(transaction, filtered_hospital.visit, period)
            cohorts.load_months(transaction, filtered_hospital, period)
    for report, name in (
        (caseloads.panels, "doctor_patient_panels"),
        (cohorts.distinct_counts, "distinct_visits"),
    ):
        assert_same_rows(
            report(store.snapshot()), run_duckdb_sql(build_sql(name), awkward_dir)
        )


def test_patient_lapses_and_rejoins_and_reload_overwrites_month(spark, small_dir):
    def load_and_collect_panels(visits: list[tuple], period: Period) -> list[tuple]:
        rows = [
            (key, patient, 1, day, "OPD") for key, (patient, day) in enumerate(visits)
        ]
        with store.transaction() as transaction:
            caseloads.load_months(transaction, frame(spark, schema.VISIT, rows), period)
        panels_df = caseloads.panels(
            store.snapshot(), Period.parse("2022-01-01", "2022-05-31"), span=2
        )
        return [row[2:] for row in collect_sorted(panels_df.where("doctor_id = 1"))]

    store = Store.scratch_over(spark, small_dir)
    visits = [
        (7, "2021-12-31"),
        (8, "2022-01-01"),
        (8, "2022-01-01"),
        (8, "2022-03-31"),
        (7, "2022-04-01"),
    ]
    monthly_counts = load_and_collect_panels(visits, Period())
    assert monthly_counts == [
        (2, 1, 2, 1, 0),
        (0, 0, 1, 0, 1),
        (1, 1, 1, 0, 0),
        (1, 1, 2, 1, 0),
        (0, 0, 1, 0, 1),
    ]
    locations_before = store.snapshot().locations(schema.DOCTOR_PATIENTS)
    assert load_and_collect_panels([], Period.parse("2022-03-05", "2022-03-05"))[
        2:
    ] == [(0, 0, 0, 0, 1), (1, 1, 1, 1, 0), (0, 0, 1, 0, 0)]
    assert list(store.snapshot().locations(schema.DOCTOR_PATIENTS)) == [
        path for path in locations_before if "=202203" not in path
    ]
