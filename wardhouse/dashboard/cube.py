"""Cube of facts aggregated by month, disease, doctor and ward, and the filters used to slice it."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import DEFAULT_CALENDAR, Period, month_label
from wardhouse.functions.numbers import zero_if_null, rounded_ratio, sum_columns
from wardhouse.reports.measures import CASE_COUNT_COLUMNS
from wardhouse.session import checkpoint
from wardhouse.warehouse.dimensions import Dimensions
from wardhouse.warehouse.facts import StarSchema

# Measures that can be summed across cells. Spend is the cell's average of averages weighted by its
# case count, so dashboard costs may differ from report costs, which are weighted per fact row.
ADDITIVE_MEASURES = (*CASE_COUNT_COLUMNS, "total_bed_days", "spend")
CELL_KEYS = ("month_id", "doctor_sk", "ward_sk", "disease_sk")


class SpecialFilter(Enum):
    """Filter values that do not refer to a specific dimension member."""

    ALL = "all"
    UNASSIGNED = "unassigned"


@dataclass(frozen=True)
class Slice:
    """Up to three dimension filters combined with AND. An unknown member or ``None`` matches no rows."""

    disease_code: str | SpecialFilter | None = SpecialFilter.ALL
    doctor_id: int | SpecialFilter | None = SpecialFilter.ALL
    ward_id: int | SpecialFilter | None = SpecialFilter.ALL

    def matches(self, dimensions: Dimensions) -> Column:
        """Return a predicate that selects the cells in this slice."""
        return (
            _matches_member(
                dimensions.disease, "disease_sk", "disease_code", self.disease_code
            )
            & _matches_member(
                dimensions.doctor, "doctor_sk", "doctor_id", self.doctor_id
            )
            & _matches_member(dimensions.ward, "ward_sk", "ward_id", self.ward_id)
        )

    def holds_ward(self) -> Column:
        """Return only the ward predicate, for rows with a ``ward_id`` column such as alerts."""
        if self.ward_id is SpecialFilter.ALL:
            return F.lit(True)
        return (
            F.col("ward_id").isNull()
            if self.ward_id is SpecialFilter.UNASSIGNED
            else F.col("ward_id") == self.ward_id
        )


UNFILTERED = Slice()


def _matches_member(
    dim_df: DataFrame,
    surrogate_key: str,
    natural_key: str,
    value: str | int | SpecialFilter | None,
) -> Column:
    if value is SpecialFilter.ALL:
        return F.lit(True)
    if value is SpecialFilter.UNASSIGNED:
        return F.col(surrogate_key).isNull()
    return (
        F.col(surrogate_key)
        == dim_df.where(F.col(natural_key) == value).select(surrogate_key).scalar()
    )


@dataclass(frozen=True)
class Cube:
    """Cube cells identified by dimension keys. Panels join the dimension labels after aggregating."""

    cells: DataFrame
    dimensions: Dimensions
    period: Period = Period()

    @classmethod
    def of(cls, star: StarSchema, period: Period = DEFAULT_CALENDAR) -> Cube:
        """Build the cube for a period. A cell's ``avg_cost`` averages its fact rows without weighting by case count."""
        avg_cost = rounded_ratio(
            F.sum("avg_treatment_cost"), F.count("avg_treatment_cost")
        )
        cells = (
            star.within(period)
            .facts.groupBy(*CELL_KEYS)
            .agg(
                *sum_columns(*CASE_COUNT_COLUMNS, "total_bed_days"),
                avg_cost.alias("avg_cost"),
            )
            .withColumn("spend", zero_if_null("avg_cost") * F.col("total_cases"))
        )
        return cls(cells, star.dimensions, period)

    @classmethod
    def without_costs(cls, star: StarSchema) -> Cube:
        """Build a cube for panels without costs. All other measures are additive, so fact rows serve as cells."""
        return cls(
            star.facts.withColumn("spend", F.lit(None).cast("decimal(28,2)")),
            star.dimensions,
        )

    def rows(self) -> DataFrame:
        """Return the cells with their dimension labels, ordered by month."""
        label_cols = (
            "disease_code",
            "disease_name",
            "doctor_id",
            "specialization",
            "ward_id",
            "ward_name",
            "capacity",
        )
        labelled_df = self.dimensions.label_by_month(
            self.cells.drop("spend"), self.period, CELL_KEYS, *label_cols
        )
        return labelled_df.select(
            month_label().alias("month_label"),
            *label_cols,
            *CASE_COUNT_COLUMNS,
            "avg_cost",
            "total_bed_days",
        )

    def sliced(self, filters: Slice) -> Cube:
        return replace(self, cells=self.cells.where(filters.matches(self.dimensions)))

    def totals(self, *keys: str) -> DataFrame:
        """Sum the additive measures by ``keys``, replacing null sums with 0."""
        return self.cells.groupBy(*keys).agg(
            *(
                zero_if_null(F.sum(measure)).alias(measure)
                for measure in ADDITIVE_MEASURES
            )
        )

    def materialized(self) -> Cube:
        """Return a checkpointed cube that several panels can reuse without recomputing it."""
        return replace(self, cells=checkpoint(self.cells))

    def margins(self, *keys: str) -> list[Cube]:
        """Return one cube per key, aggregated by that key only, in a single pass over the cells."""
        totals_df = checkpoint(
            self.cells.groupingSets([[key] for key in keys], *keys).agg(
                *sum_columns(*ADDITIVE_MEASURES),
                *((F.grouping(key) == 0).alias(f"by_{key}") for key in keys),
            )
        )
        return [
            replace(
                self, cells=totals_df.where(f"by_{key}").select(key, *ADDITIVE_MEASURES)
            )
            for key in keys
        ]
