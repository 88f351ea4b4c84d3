"""Generate, log and query long-stay alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import utc_literal
from wardhouse.functions.hospital import LONG_STAY_DAYS, stay_length
from wardhouse.functions.numbers import bucketize, zero_if_null
from wardhouse.functions.text import contains_ignore_case, default_if_empty, zero_pad
from wardhouse.operators.frames import match, union_all
from wardhouse.operators.ordered import OrderedGroups, max_of, number_rows
from wardhouse.schema import ALERT_LOG, BED_ALLOCATION
from wardhouse.session import checkpoint
from wardhouse.sources.store import Transaction
from wardhouse.sources.tables import conform_to_schema

# The alert message template, and the fallback shown in the alert directory when a message is missing.
ALERT_MESSAGE_TEMPLATE = "Patient %d has stayed %d days in ward %d. Review required."
DEFAULT_ALERT_MESSAGE = "Observation required"

# Risk tiers as (minimum days, label) pairs, and the default tier for shorter stays.
RISK_TIERS = ((10, "Critical"), (7, "High Risk"))
DEFAULT_RISK_TIER = "Stable"

STAY_ALERT_COLUMNS = (
    "allocation_id",
    "patient_id",
    "ward_id",
    "days_stayed",
    "alert_message",
)
CROSSING_COLUMNS = ("change_id", *STAY_ALERT_COLUMNS, "created_at")
DIRECTORY_COLUMNS = (
    "patient_label",
    "condition",
    "days",
    "risk",
    "alert_date",
    "ward_id",
)


def _with_alert_message(stays: DataFrame) -> DataFrame:
    return stays.withColumn(
        "alert_message",
        F.format_string(ALERT_MESSAGE_TEMPLATE, "patient_id", "days_stayed", "ward_id"),
    )


def build_long_stay_alerts(
    stays: DataFrame, threshold_days: int = LONG_STAY_DAYS
) -> DataFrame:
    """Return one alert per inserted stay longer than ``threshold_days``. Open stays have no length and never alert."""
    long_stays = stays.withColumn("days_stayed", stay_length()).where(
        F.col("days_stayed") > threshold_days
    )
    return _with_alert_message(long_stays).select(*STAY_ALERT_COLUMNS)


def build_extended_stay_alerts(
    stays: DataFrame, threshold_days: int = LONG_STAY_DAYS
) -> DataFrame:
    """Return one alert per stay longer than ``threshold_days``, unless its ``stored`` version already was."""
    was_long = F.datediff("stored.discharge_date", "stored.admit_date") > threshold_days
    return build_long_stay_alerts(
        stays.where(~was_long.eqNullSafe(True)), threshold_days
    )


def detect_threshold_crossings(
    changes: DataFrame,
    stays: DataFrame,
    threshold_days: int = LONG_STAY_DAYS,
    as_they_arrive: bool = False,
) -> DataFrame:
    """Return one alert per change that takes a stay from open or within ``threshold_days`` to over it.

    ``stays`` provides the initial state, and a stay can alert again after dropping back within the threshold.
    Changes are applied in event-time order. With ``as_they_arrive`` they are applied in id order instead,
    and a change older than the stay's current state is ignored as stale.
    """
    initial_states = conform_to_schema(stays, BED_ALLOCATION).withColumnsRenamed(
        {"last_changed_at": "changed_at", "last_change_id": "change_id"}
    )
    return detect_threshold_crossings_since(
        initial_states, changes, threshold_days, as_they_arrive
    )


def detect_threshold_crossings_since(
    initial_states: DataFrame,
    changes: DataFrame,
    threshold_days: int,
    as_they_arrive: bool,
) -> DataFrame:
    """Like ``detect_threshold_crossings``, given only each stay's ``days_stayed`` and latest ``changed_at`` and ``change_id``."""
    version = F.struct("changed_at", "change_id", "days_stayed")
    order_by = ["change_id"] if as_they_arrive else ["changed_at", "change_id"]
    timeline = OrderedGroups.of(
        changes.distinct().withColumn("days_stayed", stay_length()),
        ["allocation_id"],
        order_by,
    )
    over_threshold = timeline.before(earlier=max_of(version)).rows.where(
        F.col("days_stayed") > threshold_days
    )

    previous = F.greatest("earlier", "stored")
    was_within_threshold = previous["days_stayed"].isNull() | (
        previous["days_stayed"] <= threshold_days
    )
    crossings = over_threshold.join(
        initial_states.select("allocation_id", version.alias("stored")),
        "allocation_id",
        "left",
    ).where(previous.isNull() | ((version > previous) & was_within_threshold))
    return (
        _with_alert_message(crossings)
        .withColumnRenamed("changed_at", "created_at")
        .select(*CROSSING_COLUMNS)
    )


def log_alerts(
    transaction: Transaction, alerts: DataFrame, now: datetime | None = None
) -> None:
    """Append alerts that are not yet in the log, assigning ids in time order after the highest existing id.

    If ``alerts`` has no ``created_at`` column, it is set to ``now``, which defaults to the time of the run.
    """
    dedup_keys = ["change_id", "allocation_id"]
    defaults = {"change_id": F.lit(None).cast("bigint"), "created_at": utc_literal(now)}
    order_by = [name for name in ("created_at", *dedup_keys) if name in alerts.columns]
    new_alerts = alerts.withColumns(
        {name: value for name, value in defaults.items() if name not in alerts.columns}
    )
    if not transaction.is_blank(ALERT_LOG):
        new_alerts = checkpoint(new_alerts)
        existing_alerts = transaction.read(
            ALERT_LOG, only=new_alerts.select("allocation_id")
        )
        new_alerts = match(
            new_alerts, existing_alerts.select(*dedup_keys), dedup_keys, "anti"
        )
    numbered = number_rows(
        new_alerts, order_by, "alert_id", transaction.next_id(ALERT_LOG)
    )
    transaction.append(ALERT_LOG, numbered, arranged=order_by == ["allocation_id"])


def newest_first() -> list[Column]:
    return [F.desc("created_at"), F.desc("alert_id")]


def get_latest_alerts(alert_log: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` most recent alerts, breaking timestamp ties by highest id."""
    return alert_log.orderBy(newest_first()).limit(count)


def search_alert_directory(alerts: DataFrame, text: str = "") -> DataFrame:
    """Return the alerts that contain ``text``, with ``DIRECTORY_COLUMNS`` added.

    ``text`` is matched as a literal, case-insensitive substring of the patient label and condition joined by a space.
    """
    days = zero_if_null("days_stayed")
    entries = alerts.withColumns(
        {
            "patient_label": F.concat(F.lit("PX-"), zero_pad(F.col("patient_id"), 4)),
            "condition": default_if_empty(
                F.col("alert_message"), DEFAULT_ALERT_MESSAGE
            ),
            "days": days,
            "risk": bucketize(days, RISK_TIERS, DEFAULT_RISK_TIER),
            "alert_date": F.to_date("created_at"),
        }
    )
    return (
        entries.where(
            contains_ignore_case(F.concat_ws(" ", "patient_label", "condition"), text)
        )
        if text
        else entries
    )


def get_most_alerted_ward(alert_log: DataFrame) -> Column:
    """Return the id of the ward with the most alerts as a scalar subquery, breaking ties by lowest id."""
    return (
        alert_log.groupBy("ward_id")
        .count()
        .orderBy(F.desc("count"), "ward_id")
        .limit(1)
        .select("ward_id")
        .scalar()
    )


def count_by_risk(entries: DataFrame) -> DataFrame:
    """Count directory entries per ward and risk tier, including zeros. Grand totals have a null ``ward_id``."""
    tiers = [*(tier for _, tier in RISK_TIERS), DEFAULT_RISK_TIER]
    ward_counts = entries.groupBy("ward_id").agg(
        *(F.count_if(F.col("risk") == tier).alias(tier) for tier in tiers)
    )
    grand_totals = ward_counts.agg(
        *(zero_if_null(F.sum(tier)).alias(tier) for tier in tiers)
    )
    return union_all([ward_counts, grand_totals]).unpivot(
        "ward_id", tiers, "risk", "alerts"
    )
