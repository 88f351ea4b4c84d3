"""Date ranges and calendar keys, independent of the session time zone and locale."""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.numbers import integer_divide

_ISO_DATE_PATTERN = re.compile(r"\d{4}-\d{2}-\d{2}", re.ASCII)


def parse_iso_date(text: str) -> date:
    """Parse a ``YYYY-MM-DD`` date, raising ``ValueError`` for any other format."""
    if not _ISO_DATE_PATTERN.fullmatch(text):
        raise ValueError(f"{text!r} is not a date of the form YYYY-MM-DD")
    return date.fromisoformat(text)


@dataclass(frozen=True)
class Period:
    """An inclusive date range. A bound of ``None`` leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def parse(cls, start: str | None = None, end: str | None = None) -> Period:
        return cls(
            *(
                None if bound is None else parse_iso_date(bound)
                for bound in (start, end)
            )
        )

    @property
    def label(self) -> str:
        return f"{self.start or 'open'}_{self.end or 'open'}"

    def overlap(self, other: Period) -> Period | None:
        """Return the intersection with ``other``, or ``None`` if disjoint. This period must have both bounds."""
        start = max(self.start, other.start or self.start)
        end = min(self.end, other.end or self.end)
        return Period(start, end) if start <= end else None

    def whole_months(self) -> Period:
        """Return the period expanded to full calendar months."""
        end = self.end and self.end.replace(
            day=calendar.monthrange(self.end.year, self.end.month)[1]
        )
        return Period(self.start and self.start.replace(day=1), end)

    def has_month(self, key: int) -> bool:
        """Return whether a yyyyMM month overlaps the period."""
        start_key, end_key = (
            int(f"{bound:%Y%m}") if bound else key for bound in (self.start, self.end)
        )
        return start_key <= key <= end_key

    def covers(self, date_col: str) -> Column:
        """Return a predicate that is true where a date column falls within the period."""
        return _between(date_col, self.start, self.end)

    def covers_key(self, key_col: str) -> Column:
        """Return a predicate that is true where a yyyyMMdd column falls within the period."""
        return _between(
            key_col,
            *(bound and int(f"{bound:%Y%m%d}") for bound in (self.start, self.end)),
        )

    def touches_month(self, key_col: str) -> Column:
        """Return a predicate that is true where a yyyyMM column overlaps the period."""
        return _between(
            key_col,
            *(bound and int(f"{bound:%Y%m}") for bound in (self.start, self.end)),
        )


def _between(column: str, lower: date | int | None, upper: date | int | None) -> Column:
    lower_condition = F.lit(True) if lower is None else F.col(column) >= lower
    return (
        lower_condition if upper is None else lower_condition & (F.col(column) <= upper)
    )


# The warehouse's date range, and the day after the operational snapshot was taken.
DEFAULT_CALENDAR = Period(date(2022, 1, 1), date(2023, 12, 31))
AS_OF_DATE = date(2024, 2, 1)


def explode_dates(period: Period) -> Column:
    """Generate one row per day of a period. The period must have both bounds."""
    return F.explode(F.sequence(F.lit(period.start), F.lit(period.end)))


def month_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMM integer key."""
    return F.year(date_col) * 100 + F.month(date_col)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return month_key(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key: Column) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    return F.make_date(
        integer_divide(key, 10000), integer_divide(key, 100) % 100, key % 100
    )


def month_start(key: Column | None = None) -> Column:
    """Return the first day of the month for a yyyyMM key (default: ``month_id``)."""
    return date_from_key((F.col("month_id") if key is None else key) * 100 + 1)


def month_label(key: Column | None = None) -> Column:
    """Format a yyyyMM key (default: ``month_id``) as a yyyy-MM string."""
    return F.date_format(month_start(key), "yyyy-MM")


def month_index(key: Column) -> Column:
    """Convert a yyyyMM key to a sequential month index that supports month arithmetic."""
    return (integer_divide(key, 100) * 12 + key % 100 - 1).cast("int")


def month_key_from_index(index: Column) -> Column:
    """Convert a month index back to a yyyyMM key. This is the inverse of ``month_index``."""
    return (integer_divide(index, 12) * 100 + index % 12 + 1).cast("int")


def year_and_month() -> list[Column]:
    """Split ``month_id`` into ``year_num`` and ``month_num`` columns."""
    return [
        F.year(month_start()).alias("year_num"),
        F.month(month_start()).alias("month_num"),
    ]


def utc_literal(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` (default: now) as a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed UTC."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
