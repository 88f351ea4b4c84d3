"""Entry points for dashboard queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.dashboard import panels
from wardhouse.dashboard.cube import CELL_KEYS, UNFILTERED, Cube, SpecialFilter, Slice
from wardhouse.functions.dates import DEFAULT_CALENDAR, Period
from wardhouse.sources.tables import Hospital
from wardhouse.warehouse.facts import StarSchema


def _build_cube(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_CALENDAR
) -> Cube:
    star = StarSchema.derived(
        Hospital.from_folder(spark, data_dir),
        DEFAULT_CALENDAR.overlap(period) or DEFAULT_CALENDAR,
        together=CELL_KEYS,
    )
    return Cube.of(star, period)


def _counts(spark: SparkSession, data_dir: str) -> Cube:
    return Cube.without_costs(
        StarSchema.of_cases(Hospital.from_folder(spark, data_dir))
    )


def analytics_cube(
    spark: SparkSession,
    data_dir: str,
    start: str = str(DEFAULT_CALENDAR.start),
    end: str = str(DEFAULT_CALENDAR.end),
) -> DataFrame:
    """Return five measures by month, disease, doctor and ward. Malformed or reversed date bounds raise an error."""
    return _build_cube(spark, data_dir, Period.parse(start, end)).rows()


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case counts, outcome rates and average cost by month."""
    return panels.trend(_build_cube(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs with their latest month-over-month change."""
    return panels.kpis(_build_cube(spark, data_dir))


def disease_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case counts and the readmission rate per disease code."""
    return panels.burden(_counts(spark, data_dir))


def doctor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovery rate per doctor, with no minimum case count."""
    return panels.leaderboard(_counts(spark, data_dir))


def ward_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bed-days per bed for each ward and flag overloaded wards."""
    return panels.pressure(_counts(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available options for the disease, doctor and ward filters."""
    return panels.options(_counts(spark, data_dir))


def dashboard_top_lists(
    spark: SparkSession, data_dir: str, length: int = panels.DEFAULT_TOP_N
) -> DataFrame:
    """Return the top-N lists for wards, diseases, doctors and readmission rates."""
    return panels.top_lists(_counts(spark, data_dir), length)


def target_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months and diseases that exceed the readmission or cost target."""
    return panels.find_target_breaches(_build_cube(spark, data_dir))


def overview(
    spark: SparkSession, data_dir: str, filters: Slice = UNFILTERED
) -> DataFrame:
    """Return totals, rates, cost and overloaded wards, optionally filtered by disease, doctor and ward."""
    return panels.overview(_build_cube(spark, data_dir), {"chosen": filters}).drop(
        "slice"
    )


def cube_slice_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overview metrics for all cases, for the busiest disease, doctor and ward, and for cases without a ward."""
    cube = _build_cube(spark, data_dir).materialized()
    busiest_slice = panels.get_busiest_slice(cube)
    slices = {
        "all": UNFILTERED,
        "disease": Slice(disease_code=busiest_slice.disease_code),
        "doctor": Slice(doctor_id=busiest_slice.doctor_id),
        "ward": Slice(ward_id=busiest_slice.ward_id),
        "combined": busiest_slice,
        "no_ward": Slice(ward_id=SpecialFilter.UNASSIGNED),
    }
    return panels.overview(cube, slices)
