"""Apply the stay change feed and track bed occupancy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.hospital import is_open
from wardhouse.functions.numbers import sum_columns
from wardhouse.operators.frames import union_all
from wardhouse.schema import ALERT_LOG, BED_ALLOCATION, BED_BOARD, WARD
from wardhouse.session import checkpoint
from wardhouse.sources.store import Snapshot, Transaction


def _stay_struct() -> Column:
    return F.struct("patient_id", "ward_id", "admit_date", "discharge_date")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each stay's latest change by timestamp, then id, with the resulting stay in the ``new`` struct.

    Using ``max`` allows partial aggregation before the shuffle and is unaffected by duplicates or arrival order.
    """
    latest = F.max(F.struct("changed_at", "change_id", _stay_struct().alias("new")))
    return (
        changes.groupBy("allocation_id")
        .agg(latest.alias("latest"))
        .select("allocation_id", "latest.*")
    )


def apply_stay_changes(stays: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the source stays with the full change feed applied, without writing to the store."""
    latest = get_latest_changes(changes)
    unchanged = stays.select(*BED_ALLOCATION.columns).join(
        latest, "allocation_id", "anti"
    )
    return union_all([unchanged, latest.select("allocation_id", "new.*")])


def get_changed_stays(snapshot: Snapshot, changes: DataFrame) -> DataFrame:
    """Return the stored stays referenced by ``changes``."""
    return snapshot.read(BED_ALLOCATION, only=changes.select("allocation_id"))


def merge_changes(
    transaction: Transaction, changes: DataFrame, stays: DataFrame
) -> DataFrame:
    """Upsert changes into the stored ``stays`` and return the ``old`` and ``new`` state of each updated stay.

    A change replaces the whole row regardless of its type, so it can reopen a stay or insert an unknown
    one. A change that is not newer than the last one applied is ignored, which makes reruns idempotent
    and late arrivals safe.
    """
    stored = stays.select(
        "allocation_id",
        "last_changed_at",
        "last_change_id",
        _stay_struct().alias("old"),
    )
    is_newer = F.expr(
        "last_change_id IS NULL OR (changed_at, change_id) > (last_changed_at, last_change_id)"
    )
    updates = checkpoint(
        get_latest_changes(changes)
        .join(stored, "allocation_id", "left")
        .where(is_newer)
    )
    updated_stays = updates.selectExpr(
        "allocation_id",
        "new.*",
        "change_id AS last_change_id",
        "changed_at AS last_changed_at",
    )
    transaction.upsert(BED_ALLOCATION, updated_stays)
    return updates.select("allocation_id", "old", "new")


def get_current_stays(snapshot: Snapshot) -> DataFrame:
    """Return the stored stays with their length and the id of the last change applied."""
    return snapshot.read(BED_ALLOCATION).drop("last_changed_at")


def with_free_beds(wards: DataFrame) -> DataFrame:
    """Add ``free_beds`` and ``is_full`` to wards with ``open_stays``. A ward can be over capacity."""
    remaining_capacity = F.col("capacity") - F.col("open_stays")
    return wards.withColumns(
        {
            "free_beds": F.greatest(remaining_capacity, F.lit(0)),
            "is_full": remaining_capacity <= 0,
        }
    )


def compute_occupancy(wards: DataFrame, stays: DataFrame) -> DataFrame:
    """Return every ward with its open stay count and free beds. Open stays count regardless of age."""
    open_stay_counts = (
        stays.where(is_open()).groupBy("ward_id").agg(F.count("*").alias("open_stays"))
    )
    return with_free_beds(
        wards.join(open_stay_counts, "ward_id", "left").fillna({"open_stays": 0})
    )


def compute_ward_totals(snapshot: Snapshot) -> DataFrame:
    """Return the stored bed board with per-ward totals of stored stays, bed-days and logged alerts."""
    stays = snapshot.read(BED_ALLOCATION).selectExpr(
        "ward_id", "1 AS stored_stays", "days_stayed AS bed_days"
    )
    alerts = snapshot.read(ALERT_LOG).selectExpr("ward_id", "1 AS alerts")
    totals = (
        union_all([stays, alerts])
        .groupBy("ward_id")
        .agg(*sum_columns("stored_stays", "bed_days", "alerts"))
    )
    bed_board = snapshot.read(BED_BOARD).join(totals, "ward_id", "left").fillna(0)
    return bed_board.select(
        "ward_id",
        "capacity",
        "stored_stays",
        "open_stays",
        "bed_days",
        "alerts",
        "free_beds",
        "is_full",
    )


def is_bed_board_current(snapshot: Snapshot) -> bool:
    """Return whether the stored bed board reflects the latest writes to the ward and stay tables."""
    return snapshot.last_written(BED_BOARD) >= max(
        1, *map(snapshot.last_written, (WARD, BED_ALLOCATION))
    )


def rebuild_bed_board(transaction: Transaction) -> None:
    """Recompute the bed board from all stored stays."""
    transaction.replace(
        BED_BOARD,
        compute_occupancy(transaction.read(WARD), transaction.read(BED_ALLOCATION)),
    )


def refresh_bed_board_if_stale(transaction: Transaction) -> None:
    """Rebuild the bed board if a job has changed wards or stays without updating it."""
    if not is_bed_board_current(transaction):
        rebuild_bed_board(transaction)


def update_bed_board(transaction: Transaction, updates: DataFrame) -> None:
    """Update the bed board incrementally from the difference between the ``old`` and ``new`` stays."""
    deltas = (
        updates.select(f"{struct_col}.*", F.lit(delta).alias("beds"))
        for struct_col, delta in (("old", -1), ("new", 1))
    )
    _apply_bed_deltas(transaction, union_all(deltas))


def take_beds(transaction: Transaction, new_stays: DataFrame) -> None:
    """Increment the bed board's occupancy for newly inserted open stays."""
    _apply_bed_deltas(transaction, new_stays.withColumn("beds", F.lit(1)))


def _apply_bed_deltas(transaction: Transaction, stays: DataFrame) -> None:
    ward_deltas = checkpoint(
        stays.where(is_open())
        .groupBy("ward_id")
        .agg(*sum_columns("beds"))
        .where("beds <> 0")
    )
    bed_board = transaction.read(BED_BOARD, only=ward_deltas.select("ward_id")).join(
        ward_deltas, "ward_id"
    )
    transaction.upsert(
        BED_BOARD,
        with_free_beds(bed_board.withColumn("open_stays", F.expr("open_stays + beds"))),
    )
