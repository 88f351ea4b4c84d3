"""Streaming jobs for stays, alerts, admissions and the bed board.

These jobs maintain stored tables, which are also their only state. Each micro-batch runs the batch
operators, which spread a skewed stay or ward across tasks, and state is committed atomically with
the output. If only alerts are needed, the ``streaming.crossings`` module is cheaper.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardhouse.functions.hospital import LONG_STAY_DAYS
from wardhouse.operations import admissions, alerts, history, stays
from wardhouse.plans.stay_changes import DownstreamUpdates, process_changes
from wardhouse.plans.stay_intake import take_in_stays
from wardhouse.sources.store import Transaction
from wardhouse.streaming.feeds import Sink


def alert_on_inserts(
    sink: Sink, new_stays: DataFrame, limit: int = LONG_STAY_DAYS
) -> StreamingQuery:
    """Log an alert for each incoming stay that is already longer than ``limit`` days, without storing the stay."""
    return sink.start(
        "long_stay_alerts",
        alerts.build_long_stay_alerts(new_stays, limit),
        alerts.log_alerts,
    )


def take_in(sink: Sink, new_stays: DataFrame) -> StreamingQuery:
    """Ingest stays with a known patient and ward, logging alerts for long stays and allocating beds to open ones."""
    return sink.start("stay_intake", new_stays, take_in_stays)


def follow_stays(
    sink: Sink,
    changes: DataFrame,
    effects: DownstreamUpdates = DownstreamUpdates.ALERTS | DownstreamUpdates.BOARD,
) -> StreamingQuery:
    """Apply change events to the stored stays and run the downstream updates selected by ``effects``.

    Changes may be late, duplicated or out of order; one older than its stay's last applied change is
    ignored. Alerts are never retracted, so which changes trigger one depends on arrival order.
    """
    return sink.start(
        "stay_changes",
        changes,
        partial(process_changes, effects=effects, as_they_arrive=True),
    )


def keep_history(sink: Sink, changes: DataFrame) -> StreamingQuery:
    """Record every version of each stay, ordering late changes by event time. The stored stays are not modified."""
    return sink.start("stay_history", changes, history.record_changes)


def admit_on_arrival(sink: Sink, requests: DataFrame) -> StreamingQuery:
    """Decide admission requests in id order against the remaining bed capacity. Decisions are final."""

    def admit_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        stays.refresh_bed_board_if_stale(transaction)
        admissions.admit(transaction, batch_df, admissions.ARRIVAL_ORDER)

    return sink.start("admissions", requests, admit_batch)
