"""Calendar label filters and extension of the stored date dimension."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, Observation
from pyspark.sql import functions as F

from wardhouse.functions.dates import Period
from wardhouse.schema import DIM_DATE, FACT_TREATMENT
from wardhouse.sources.store import Store
from wardhouse.sources.tables import Hospital
from wardhouse.warehouse import facts
from wardhouse.warehouse.cases import SkewedPatients
from wardhouse.warehouse.dimensions import (
    Dimensions,
    build_date_dimension,
    get_stored_calendar,
)

log = logging.getLogger(__name__)

# Supported label formats. Each capture group is named after the date dimension column it filters on.
_LABEL_PATTERNS = (
    r"(?P<year_num>\d{4})(-Q(?P<quarter>[1-4])|-(?P<month_num>0[1-9]|1[0-2]))?",
    r"Q(?P<quarter>[1-4])",
    r"(?P<month_name>January|February|March|April|May|June|July|August|September|October|November|December)",
    r"(?P<day_of_week>Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday)",
)


def build_calendar_filter(*labels: str) -> Column:
    """Build a date filter from labels such as ``2023``, ``2023-Q2``, ``2023-03``, ``Q4``, ``May``, ``Sunday``.

    Labels matching the same pattern are combined with OR, and different patterns with AND: ``January``, ``February``,
    ``Saturday`` selects the Saturdays of both months in every year. With no labels, every date matches.
    """
    filters_by_pattern = defaultdict(list)
    for label in labels:
        match = next(
            filter(
                None,
                (re.fullmatch(pattern, label, re.ASCII) for pattern in _LABEL_PATTERNS),
            ),
            None,
        )
        if match is None:
            raise ValueError(
                f"{label!r} names no year, quarter, month or day of the week"
            )
        fields = {
            name: int(value) if value.isdigit() else value
            for name, value in match.groupdict().items()
            if value
        }
        filters_by_pattern[match.re].append(
            reduce(and_, (F.col(name) == value for name, value in fields.items()))
        )
    return reduce(
        and_,
        (reduce(or_, filters) for filters in filters_by_pattern.values()),
        F.lit(True),
    )


@dataclass(frozen=True)
class CalendarExtension:
    """Counts of the days and facts added by a calendar extension, and of the groups still skipped on any date."""

    days_added: int
    facts_added: int
    still_skipped: int


def extend_calendar(
    store: Store, hospital: Hospital, period: Period
) -> CalendarExtension:
    """Extend the stored calendar to cover ``period`` without gaps, and backfill facts for the new dates.

    Existing date, dimension and fact files are not rewritten. Dates and facts are committed atomically, so
    retrying or repeating a run creates no duplicates. Later refreshes keep the extended calendar.
    """
    with store.transaction() as transaction:
        current = get_stored_calendar(transaction)
        extended = Period(
            min(current.start, period.start or current.start),
            max(current.end, period.end or current.end),
        )
        transaction.append(
            DIM_DATE,
            build_date_dimension(store.spark, extended).where(
                ~current.covers("full_date")
            ),
        )

        dimensions = Dimensions.stored(transaction).current(hospital)
        observation = Observation()
        skipped_df = facts.build_all_keyed_cases(
            hospital, dimensions, SkewedPatients.of(hospital)
        ).where(~facts.is_loadable(current))
        is_new = facts.is_loadable(extended)
        metrics = F.count_if(is_new).alias("facts_added"), F.count_if(~is_new).alias(
            "still_skipped"
        )
        new_facts_df = (
            facts.aggregate_by_month(skipped_df)
            .observe(observation, *metrics)
            .where(is_new)
        )
        transaction.append(
            FACT_TREATMENT,
            facts.assign_fact_ids(new_facts_df, transaction.next_id(FACT_TREATMENT)),
            arranged=True,
        )
    extension = CalendarExtension(
        (current.start - extended.start).days + (extended.end - current.end).days,
        **observation.get,
    )
    log.info(
        "the calendar runs from %s to %s: %s", extended.start, extended.end, extension
    )
    return extension
