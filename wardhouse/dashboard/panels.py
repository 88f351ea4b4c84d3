"""Dashboard panels, each computed from a cube or a cube slice.

Sums use exact arithmetic and are cast to floating point only in the final step. No values are rounded.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.dashboard.cube import ADDITIVE_MEASURES, Cube, Slice
from wardhouse.functions.dates import month_label
from wardhouse.functions.numbers import zero_if_null, percent, sum_columns
from wardhouse.functions.text import default_if_empty
from wardhouse.operators.frames import create_literal_df, explode_cases, union_all, top
from wardhouse.reports.measures import CASE_COUNT_COLUMNS

# Target thresholds shown on the dashboard, and the default size of its top-N lists.
OVERLOAD_BED_DAYS = 20
READMISSION_TARGET_PCT = 12
COST_TARGET = 13000
DEFAULT_TOP_N = 8


def _with_rates(totals_df: DataFrame) -> DataFrame:
    """Add the recovery rate, readmission rate and average cost per case, all 0 when there are no cases."""
    total_cases = F.col("total_cases")
    return totals_df.withColumns(
        {
            "recovery_rate_pct": zero_if_null(
                percent(F.col("recovered_cases"), total_cases)
            ),
            "readmission_rate_pct": zero_if_null(
                percent(F.col("readmitted_cases"), total_cases)
            ),
            "avg_cost": zero_if_null(
                F.try_divide(
                    (F.col("spend") * 100).cast("double"),
                    total_cases.cast("double") * 100,
                )
            ),
        }
    )


def _monthly_totals(cube: Cube) -> DataFrame:
    return _with_rates(cube.totals("month_id")).withColumn("month_label", month_label())


def _disease_totals(cube: Cube) -> DataFrame:
    return cube.dimensions.label(
        _with_rates(cube.totals("disease_sk")), "disease_code", "disease_name"
    )


def _ward_totals(cube: Cube, *keys: str) -> DataFrame:
    ward_load = F.col("total_bed_days") / F.when(
        F.col("capacity") > 0, F.col("capacity")
    ).otherwise(1)
    wards_df = cube.dimensions.label(
        cube.totals(*keys, "ward_sk"), "ward_id", "ward_name", "capacity"
    )
    return wards_df.withColumns(
        {
            "bed_days_per_capacity": ward_load,
            "overloaded": ward_load > OVERLOAD_BED_DAYS,
        }
    )


def _order_by_cases() -> list[Column]:
    return [F.desc("total_cases"), F.asc("disease_code")]


def _order_by_recovery_rate() -> list[Column]:
    return [F.desc("recovery_rate_pct"), F.asc("doctor_id")]


def _order_by_ward_load() -> list[Column]:
    return [F.desc("bed_days_per_capacity"), F.asc_nulls_first("ward_id")]


def trend(cube: Cube) -> DataFrame:
    """Return case counts, average cost and outcome rates for each month that has cases."""
    return (
        _monthly_totals(cube)
        .select(
            "month_label",
            *CASE_COUNT_COLUMNS,
            "avg_cost",
            "recovery_rate_pct",
            "readmission_rate_pct",
        )
        .orderBy("month_label")
    )


def burden(cube: Cube) -> DataFrame:
    """Return case counts and the readmission rate per disease code, ordered by case count descending."""
    return (
        _disease_totals(cube)
        .select(
            "disease_code",
            "disease_name",
            "total_cases",
            "readmitted_cases",
            "readmission_rate_pct",
        )
        .orderBy(_order_by_cases())
    )


def leaderboard(cube: Cube) -> DataFrame:
    """Return the recovery rate per doctor, highest first, with no minimum case count."""
    return (
        cube.dimensions.label(
            _with_rates(cube.totals("doctor_sk")), "doctor_id", "specialization"
        )
        .select(
            "doctor_id",
            "specialization",
            "total_cases",
            "recovered_cases",
            "recovery_rate_pct",
        )
        .orderBy(_order_by_recovery_rate())
    )


def pressure(cube: Cube) -> DataFrame:
    """Return bed-days per bed for each ward, highest first. Cases without a ward form one "Unassigned" row."""
    return (
        _ward_totals(cube)
        .select(
            "ward_id",
            default_if_empty(F.col("ward_name"), "Unassigned").alias("ward_name"),
            zero_if_null("capacity").alias("capacity"),
            F.col("total_bed_days").alias("bed_days"),
            "bed_days_per_capacity",
            "overloaded",
        )
        .orderBy(_order_by_ward_load())
    )


def overview(cube: Cube, slices: Mapping[str, Slice]) -> DataFrame:
    """Compute totals, rates, cost and overloaded wards per named slice in one pass. Empty slices return zeros."""
    matching_slices = F.array(
        *(
            F.when(filters.matches(cube.dimensions), name)
            for name, filters in slices.items()
        )
    )
    tagged_df = (
        cube.cells.withColumn("slices", matching_slices)
        .withColumn("slice", F.explode("slices"))
        .dropna(subset=["slice"])
    )
    slice_names_df = create_literal_df(
        cube.cells.sparkSession, ({"slice": name} for name in slices), "slice string"
    )
    totals_df = (
        union_all(
            [_ward_totals(replace(cube, cells=tagged_df), "slice"), slice_names_df]
        )
        .groupBy("slice")
        .agg(
            *sum_columns(*ADDITIVE_MEASURES),
            F.count_if("overloaded").alias("overloaded_wards"),
        )
    )
    return _with_rates(totals_df.fillna(0, list(CASE_COUNT_COLUMNS))).select(
        "slice",
        *CASE_COUNT_COLUMNS,
        "recovery_rate_pct",
        "readmission_rate_pct",
        F.col("avg_cost").alias("avg_treatment_cost"),
        "overloaded_wards",
    )


def kpis(cube: Cube) -> DataFrame:
    """Return the four KPIs, each with its percentage change between the last two months that have data."""
    kpi_cols = {
        "Total Cases": "total_cases",
        "Recovery Rate": "recovery_rate_pct",
        "Readmission Rate": "readmission_rate_pct",
        "Avg Cost": "avg_cost",
    }
    # One row per calendar month, plus a grand total row with a null month_id.
    rollup_df = _with_rates(
        cube.totals("month_id").rollup("month_id").agg(*sum_columns(*ADDITIVE_MEASURES))
    )
    period_metrics = F.struct("month_id", *kpi_cols.values())
    is_month = F.col("month_id").isNotNull()
    summary_df = rollup_df.agg(
        F.max(F.when(~is_month, period_metrics)).alias("whole"),
        F.sort_array(F.collect_list(F.when(is_month, period_metrics)), asc=False).alias(
            "months"
        ),
    )

    def build_kpi(name: str, metric_col: str) -> Column:
        latest, previous = (F.get("months", offset)[metric_col] for offset in (0, 1))
        return F.struct(
            F.lit(name).alias("kpi"),
            zero_if_null(F.col("whole")[metric_col]).cast("double").alias("value"),
            percent(latest - previous, previous).alias("change_pct"),
        )

    change_pct = F.col("change_pct")
    return summary_df.select(
        F.inline(F.array(*(build_kpi(*entry) for entry in kpi_cols.items())))
    ).withColumn(
        "direction",
        F.when(change_pct.isNull(), "flat")
        .when(change_pct >= 0, "up")
        .otherwise("down"),
    )


def _cases_by_member(cube: Cube) -> DataFrame:
    """Return one labelled case count per disease, doctor and ward, with the other two dimensions null in each row."""
    keys = ("disease_sk", "doctor_sk", "ward_sk")
    counts_df = cube.cells.groupingSets([[key] for key in keys], *keys).agg(
        *sum_columns("total_cases")
    )
    label_cols = (
        "disease_code",
        "disease_name",
        "doctor_id",
        "specialization",
        "ward_id",
        "ward_name",
    )
    return cube.dimensions.label(counts_df, *label_cols)


def options(cube: Cube) -> DataFrame:
    """Return a filter value and display label for each disease, doctor and ward that has cases."""
    option_specs = {
        "disease": (
            "disease_code",
            F.format_string("%s - %s", "disease_code", "disease_name"),
        ),
        "doctor": (
            "doctor_id",
            F.format_string("Dr %d - %s", "doctor_id", "specialization"),
        ),
        "ward": (
            "ward_id",
            default_if_empty(F.col("ward_name"), F.format_string("Ward %d", "ward_id")),
        ),
    }
    exploded_options = explode_cases(
        (
            F.col(value_col).isNotNull(),
            F.struct(
                F.lit(name).alias("dimension"),
                F.col(value_col).cast("string").alias("value"),
                label.alias("label"),
            ),
        )
        for name, (value_col, label) in option_specs.items()
    )
    return _cases_by_member(cube).select(exploded_options)


def get_busiest_slice(cube: Cube) -> Slice:
    """Return the disease, doctor and ward with the most cases, ranked independently. Ties go to the lowest key."""

    def get_top_member(key: str) -> Column:
        return F.min(
            F.when(F.col(key).isNotNull(), F.struct(-F.col("total_cases"), key))
        )[key]

    return Slice(
        *_cases_by_member(cube)
        .agg(
            get_top_member("disease_code"),
            get_top_member("doctor_id"),
            get_top_member("ward_id"),
        )
        .first()
    )


def top_lists(cube: Cube, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top N rows of the ward, disease and doctor panels. The readmission list is ranked by case count."""
    by_disease, by_doctor, by_ward = cube.margins("disease_sk", "doctor_sk", "ward_sk")
    list_specs = {
        "wards": (
            pressure(by_ward),
            _order_by_ward_load(),
            "ward_id",
            "bed_days_per_capacity",
        ),
        "diseases": (
            burden(by_disease),
            _order_by_cases(),
            "disease_code",
            "total_cases",
        ),
        "doctors": (
            leaderboard(by_doctor),
            _order_by_recovery_rate(),
            "doctor_id",
            "recovery_rate_pct",
        ),
        "readmission": (
            burden(by_disease),
            _order_by_cases(),
            "disease_code",
            "readmission_rate_pct",
        ),
    }
    return union_all(
        top(panel_df, order_by, top_n).select(
            F.lit(name).alias("list_name"),
            "position",
            F.col(member_col).cast("string").alias("member"),
            F.col(value_col).cast("double").alias("value"),
        )
        for name, (panel_df, order_by, member_col, value_col) in list_specs.items()
    )


def find_target_breaches(
    cube: Cube,
    readmission_target: int = READMISSION_TARGET_PCT,
    cost_target: int = COST_TARGET,
) -> DataFrame:
    """Return the months and diseases that exceed a target.

    Comparisons cross-multiply instead of dividing, so a value exactly on target is not a breach.
    """
    by_month, by_disease = cube.margins("month_id", "disease_sk")
    exceeds_readmission_target = (
        F.col("readmitted_cases") * 100 > F.col("total_cases") * readmission_target
    )
    exceeds_cost_target = F.col("spend") > F.col("total_cases") * cost_target

    def build_breach(
        measure: str, subject_col: str, value_col: str, target: int
    ) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.col(subject_col).alias("subject"),
            F.col(value_col).alias("value"),
            F.lit(float(target)).alias("target"),
        )

    monthly_checks = [
        (
            exceeds_readmission_target,
            build_breach(
                "monthly_readmission_rate",
                "month_label",
                "readmission_rate_pct",
                readmission_target,
            ),
        ),
        (
            exceeds_cost_target,
            build_breach("monthly_avg_cost", "month_label", "avg_cost", cost_target),
        ),
    ]
    disease_checks = [
        (
            exceeds_readmission_target,
            build_breach(
                "disease_readmission_rate",
                "disease_code",
                "readmission_rate_pct",
                readmission_target,
            ),
        )
    ]
    return union_all(
        [
            _monthly_totals(by_month).select(explode_cases(monthly_checks)),
            _disease_totals(by_disease).select(explode_cases(disease_checks)),
        ]
    )
