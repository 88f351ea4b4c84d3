"""Test reports for hand-computed values, threshold boundaries and sort order."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from tests.comparing import collect_sorted, collect_tuples
from tests.hospitals import SMALL_TABLES, make_hospital
from wardhouse.dashboard import panels
from wardhouse.dashboard.cube import Cube, SpecialFilter, Slice
from wardhouse.dashboard.queries import analytics_cube
from wardhouse.functions.dates import Period
from wardhouse.reports import costs, diseases, doctors, wards
from wardhouse.sources.tables import Hospital
from wardhouse.warehouse.dimensions import Dimensions
from wardhouse.warehouse.facts import StarSchema, build_scratch_warehouse

DEFAULT_FACT = {
    "day": 20220101,
    "doctor": 1,
    "ward": 1,
    "cases": 1,
    "recovered": 0,
    "readmitted": 0,
    "cost": 0,
    "days": 0,
}


def make_star(spark, *fact_overrides: dict, capacity: int = 10) -> StarSchema:
    """Build a star schema with one fact row per dict of overrides to ``DEFAULT_FACT``."""
    facts_df = spark.createDataFrame(
        [("A", *(DEFAULT_FACT | overrides).values()) for overrides in fact_overrides],
        "disease_sk string, date_id int, doctor_sk long, ward_sk long, total_cases long, recovered_cases long, "
        "readmitted_cases long, cost long, total_bed_days long",
    ).selectExpr(
        "*",
        "int(date_id div 100) AS month_id",
        "CAST(cost AS decimal(18,2)) AS avg_treatment_cost",
    )
    return StarSchema(
        facts_df,
        Dimensions.derived(
            make_hospital(
                spark, SMALL_TABLES | {"ward": [(1, "North", "Acute", capacity)]}
            )
        ),
    )


def collect_as_strings(df) -> list[str]:
    return [" ".join(map(str, row)) for row in collect_tuples(df)]


@pytest.fixture(scope="module")
def small(spark, small_dir) -> StarSchema:
    return StarSchema.stored(
        build_scratch_warehouse(Hospital.from_folder(spark, small_dir))
    )


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> StarSchema:
    return StarSchema.stored(
        build_scratch_warehouse(Hospital.from_folder(spark, sample_dir))
    )


def test_moving_average_skips_months_without_facts(small):
    assert collect_as_strings(diseases.resource_trend(small)) == [
        "2022 1 Alpha 1 15 225.00 225.00",
        "2022 1 Beta 1 15 225.00 225.00",
        "2022 3 Alpha 5 58 25.36 125.18",
        "2022 4 Beta 1 0 0.13 112.57",
    ]


def test_period_filter_applies_before_moving_average(small):
    trend_df = diseases.resource_trend(small.within(Period.parse("2022-03-20")))
    assert collect_as_strings(trend_df) == [
        "2022 3 Alpha 3 29 20.00 20.00",
        "2022 4 Beta 1 0 0.13 0.13",
    ]


def test_cost_change_uses_rounded_costs(small):
    assert collect_as_strings(costs.monthly_cost(small)) == [
        "2022 1 225.00 None",
        "2022 3 5.07 -97.75",
        "2022 4 0.13 -97.44",
    ]


def test_percent_change_from_zero_is_null(spark):
    star = make_star(spark, {"cost": 0}, {"day": 20220201, "cost": 5})
    assert collect_as_strings(costs.monthly_cost(star)) == [
        "2022 1 0.00 None",
        "2022 2 5.00 None",
    ]
    assert ("Avg Cost", 2.5, None, "flat") in collect_tuples(panels.kpis(Cube.of(star)))


def test_operational_rate_can_exceed_100_percent(spark):
    assert collect_as_strings(
        doctors.compute_doctor_performance(make_hospital(spark, SMALL_TABLES)).orderBy(
            "doctor_id"
        )
    ) == [
        "1 Airway 5 3 14.5000 4 0 133.33",
        "2 Airway 6 4 14.5000 0 2 0.00",
        "3 Skin 11 0 None 0 0 None",
    ]


def test_tied_doctors_share_rank_and_leave_gap(spark):
    recovered_by_doctor = {1: 20, 2: 20, 3: 10}
    star = make_star(
        spark,
        *(
            {"doctor": doctor_sk, "cases": 30, "recovered": count}
            for doctor_sk, count in recovered_by_doctor.items()
        ),
    )
    assert collect_tuples(
        doctors.ranking(star).select("doctor_id", "performance_rank")
    ) == [(1, 1), (2, 1), (3, 3)]


@pytest.mark.parametrize(
    ("report", "enough"), [(doctors.ranking, 30), (diseases.readmission_rates, 25)]
)
def test_reports_require_minimum_case_count(spark, report, enough):
    assert [
        report(make_star(spark, {"cases": cases})).count()
        for cases in (enough - 1, enough)
    ] == [0, 1]


def test_utilization_band_uses_unrounded_value(spark):
    bed_days_by_date = {
        20220401: 269988,
        20220601: 270000,
        20230201: 210000,
        20240201: 144999,
    }
    star = make_star(
        spark,
        *(
            {"day": date_id, "days": bed_days}
            for date_id, bed_days in bed_days_by_date.items()
        ),
        capacity=10000,
    )
    assert collect_tuples(
        wards.utilization(star).select("utilization_pct", "utilization_band")
    ) == [
        (Decimal("90.00"), "High Utilization"),
        (Decimal("90.00"), "Critical Over-Utilization"),
        (Decimal("75.00"), "High Utilization"),
        (Decimal("50.00"), "Low Utilization"),
    ]


def test_overload_streak_spans_year_boundary_but_not_missing_month(spark):
    bed_days_by_date = {
        20221101: 240,
        20221201: 310,
        20230101: 240,
        20230301: 310,
        20230401: 310,
    }
    star = make_star(
        spark,
        *(
            {"day": date_id, "days": bed_days}
            for date_id, bed_days in bed_days_by_date.items()
        ),
    )
    assert collect_as_strings(wards.find_chronic_overload(star)) == [
        "1 2022-11 2023-01 3 1 100.00"
    ]


@pytest.mark.parametrize("above", [0, 1])
def test_metric_breaches_only_when_above_target(spark, above):
    cube = Cube.of(
        make_star(
            spark,
            {
                "cases": 100,
                "readmitted": 12 + above,
                "cost": 13000 + above,
                "days": 200 + above,
            },
        )
    )
    assert panels.find_target_breaches(cube).count() == 3 * above
    assert panels.pressure(cube).first().overloaded == bool(above)


def test_stored_star_slices_filter_by_natural_key(small):
    remapped_doctor_df = small.dimensions.doctor.selectExpr(
        "doctor_sk", "doctor_id + 10 AS doctor_id"
    )
    remapped_dimensions = replace(small.dimensions, doctor=remapped_doctor_df)
    slices = {
        "doctor": Slice(doctor_id=12),
        "both": Slice(disease_code="B", doctor_id=12),
        "no ward": Slice(ward_id=SpecialFilter.UNASSIGNED),
        "unknown": Slice(doctor_id=2),
    }
    overview_df = panels.overview(
        Cube.of(replace(small, dimensions=remapped_dimensions)), slices
    ).select("slice", "total_cases")
    assert collect_sorted(overview_df) == [
        ("both", 1),
        ("doctor", 4),
        ("no ward", 1),
        ("unknown", 0),
    ]


def test_cube_rejects_invalid_date_range(spark, small_dir):
    for start, end in (("01/02/2022", "2022-03-01"), ("2022-03-02", "2022-03-01")):
        with pytest.raises(ValueError):
            analytics_cube(spark, small_dir, start, end)


@pytest.mark.parametrize(
    ("report", "key"),
    [
        (
            diseases.resource_trend,
            lambda row: (row.year_num, row.month_num, -row.total_treatment_spend),
        ),
        (
            diseases.readmission_rates,
            lambda row: (-row.readmission_rate_pct, -row.total_cases, row.disease_name),
        ),
        (doctors.ranking, lambda row: (row.performance_rank, row.doctor_id)),
        (costs.monthly_cost, lambda row: (row.year_num, row.month_num)),
        (
            wards.utilization,
            lambda row: (
                *row[:2],
                row.utilization_pct is None,
                -(row.utilization_pct or 0),
                row[2],
            ),
        ),
    ],
)
def test_report_rows_are_sorted(sample, report, key):
    rows = report(sample).collect()
    assert len(rows) > 5 and rows == sorted(rows, key=key)


@pytest.mark.parametrize(
    ("panel", "key"),
    [
        (Cube.rows, lambda row: row.month_label),
        (panels.trend, lambda row: row.month_label),
        (panels.burden, lambda row: (-row.total_cases, row.disease_code)),
        (panels.leaderboard, lambda row: (-row.recovery_rate_pct, row.doctor_id)),
        (
            panels.pressure,
            lambda row: (
                -row.bed_days_per_capacity,
                row.ward_id is not None,
                row.ward_id,
            ),
        ),
    ],
)
def test_panel_rows_are_sorted(sample, panel, key):
    rows = panel(Cube.of(sample)).collect()
    assert len(rows) > 5 and rows == sorted(rows, key=key)
