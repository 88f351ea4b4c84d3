"""Ingest a batch of new stays and propagate it to downstream tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operations.alerts import log_alerts, build_long_stay_alerts
from wardhouse.operations.stays import refresh_bed_board_if_stale, take_beds
from wardhouse.quality.gate import ACCEPTED, vet_rows
from wardhouse.schema import BED_ALLOCATION, Table
from wardhouse.session import checkpoint, run_concurrently
from wardhouse.sources.store import Transaction


def take_in_stays(transaction: Transaction, stays: DataFrame) -> None:
    """Append new stays, log long-stay alerts and allocate beds to open stays.

    Stays that reference an unknown patient or ward are quarantined instead. Stays whose id already exists are skipped.
    """

    def read_referenced_rows(table: Table) -> DataFrame:
        return transaction.read(table, only=stays.select(table.id))

    refresh_bed_board_if_stale(transaction)
    new_stays = stays.dropDuplicates(["allocation_id"]).join(
        read_referenced_rows(BED_ALLOCATION), "allocation_id", "anti"
    )
    validated_stays = checkpoint(
        vet_rows(new_stays, BED_ALLOCATION, read_referenced_rows)
    )
    is_accepted = F.col("verdict") == ACCEPTED
    accepted_stays = validated_stays.where(is_accepted)
    run_concurrently(
        transaction.spark,
        [
            partial(transaction.append, BED_ALLOCATION, accepted_stays),
            partial(
                transaction.upsert,
                BED_ALLOCATION.quarantine,
                validated_stays,
                delete_where=is_accepted,
            ),
            partial(log_alerts, transaction, build_long_stay_alerts(accepted_stays)),
            partial(take_beds, transaction, accepted_stays),
        ],
    )
