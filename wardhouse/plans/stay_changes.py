"""Apply a batch of stay changes from a file or a stream and propagate it to downstream tables."""

from __future__ import annotations

from enum import Flag, auto

from pyspark.sql import DataFrame

from wardhouse.operations.alerts import detect_threshold_crossings, log_alerts
from wardhouse.operations.history import record_changes
from wardhouse.operations.stays import (
    is_bed_board_current,
    get_changed_stays,
    merge_changes,
    update_bed_board,
    rebuild_bed_board,
)
from wardhouse.schema import FACT_TREATMENT, STAY_STATE
from wardhouse.session import run_concurrently
from wardhouse.sources.store import Transaction
from wardhouse.warehouse.incremental import correct_facts


class DownstreamUpdates(Flag):
    """Outputs to keep in sync with the stored stays. Facts and history are updated only if the store has them."""

    NONE = 0
    ALERTS = auto()
    BOARD = auto()
    FACTS = auto()
    HISTORY = auto()
    ALL = ALERTS | BOARD | FACTS | HISTORY


def process_changes(
    transaction: Transaction,
    changes: DataFrame,
    effects: DownstreamUpdates = DownstreamUpdates.ALL,
    as_they_arrive: bool = False,
) -> None:
    """Merge ``changes`` into the stored stays and apply the downstream updates selected by ``effects``.

    Each update compares stays before and after the merge, so it must run in the same transaction:
    once the merge is committed, replaying the same changes is a no-op.
    """
    if DownstreamUpdates.HISTORY in effects and not transaction.is_blank(STAY_STATE):
        record_changes(transaction, changes)
    previous_stays = get_changed_stays(transaction, changes)
    board_was_current = is_bed_board_current(transaction)

    def emit_alerts() -> None:
        if DownstreamUpdates.ALERTS in effects:
            log_alerts(
                transaction,
                detect_threshold_crossings(
                    changes, previous_stays, as_they_arrive=as_they_arrive
                ),
            )

    def merge_and_propagate() -> None:
        updates = merge_changes(transaction, changes, previous_stays)
        if DownstreamUpdates.BOARD in effects and board_was_current:
            update_bed_board(transaction, updates)
        elif DownstreamUpdates.BOARD in effects:
            rebuild_bed_board(transaction)
        if DownstreamUpdates.FACTS in effects and not transaction.is_blank(
            FACT_TREATMENT
        ):
            correct_facts(transaction, updates)

    run_concurrently(transaction.spark, [emit_alerts, merge_and_propagate])
