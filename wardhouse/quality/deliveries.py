"""Feed delivery metrics, which indicate how long a day's live figures remain provisional."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.frames import union_all
from wardhouse.operators.ordered import OrderedGroups, max_of
from wardhouse.schema import ADMISSION_REQUEST, STAY_CHANGE
from wardhouse.sources.tables import Reader

EVENT_TIME_COLUMNS = {STAY_CHANGE: "changed_at", ADMISSION_REQUEST: "requested_at"}


def compute_lateness_metrics(read: Reader) -> DataFrame:
    """Compute the event count, redeliveries, late events and maximum lag per feed and event date.

    Feed ids are assigned in arrival order. An event's lag is how far its event time falls behind the
    latest event time among earlier arrivals.
    """
    events = (
        union_all(
            read(feed).select(
                F.lit(feed.name).alias("feed"),
                F.col(feed.id).alias("arrival"),
                F.col(time_col).alias("at"),
            )
            for feed, time_col in EVENT_TIME_COLUMNS.items()
        )
        .groupBy("feed", "arrival", "at")
        .count()
    )
    ordered_events = OrderedGroups.of(events, ["feed"], ["arrival"]).before(
        newest=max_of(F.col("at"))
    )
    lag_seconds = F.greatest((F.col("newest") - F.col("at")).cast("bigint"), F.lit(0))
    return ordered_events.rows.groupBy("feed", F.to_date("at").alias("day")).agg(
        F.count("*").alias("entries"),
        F.sum(F.col("count") - 1).alias("redeliveries"),
        F.count_if(F.col("newest") > F.col("at")).alias("late_entries"),
        F.max(lag_seconds).alias("longest_lag_seconds"),
    )
