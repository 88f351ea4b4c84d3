"""SCD Type 2 history of stays: each version with its validity interval, for auditing past alerts and bed counts.

A no-op change creates no version, but can become one if a late-arriving change lands just before it. All states
are therefore stored alongside the versions, and each load recomputes the versions of the stays with new states.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import utc_literal
from wardhouse.operators.frames import match, union_all
from wardhouse.operators.ordered import OrderedGroups, max_of, sum_of
from wardhouse.schema import BED_ALLOCATION, STAY_STATE, STAY_VERSION
from wardhouse.session import checkpoint
from wardhouse.sources.store import Snapshot, Transaction


def record_changes(transaction: Transaction, changes: DataFrame) -> None:
    """Merge changes into the history, tolerating duplicates and out-of-order arrival. Changes are not validated.

    The first load seeds the history with all stored stays. A stay stored later is added with its first change.
    """
    changed_ids = (
        None if transaction.is_blank(STAY_STATE) else changes.select("allocation_id")
    )
    stays = transaction.read(BED_ALLOCATION, only=changed_ids).withColumnsRenamed(
        {"last_change_id": "change_id", "last_changed_at": "changed_at"}
    )
    incoming_states = (
        union_all([stays, changes])
        .select(*STAY_STATE.columns)
        .dropDuplicates(list(STAY_STATE.primary_key))
    )
    existing_keys = transaction.read(STAY_STATE, only=changed_ids).select(
        *STAY_STATE.primary_key
    )
    new_states = checkpoint(
        match(incoming_states, existing_keys, STAY_STATE.primary_key, "anti")
    )
    if not new_states.isEmpty():
        transaction.append(STAY_STATE, new_states)
        states = transaction.read(STAY_STATE, only=new_states.select("allocation_id"))
        transaction.upsert(
            STAY_VERSION, build_stay_versions(states), key=["allocation_id"]
        )


def build_stay_versions(states: DataFrame) -> DataFrame:
    """Collapse each stay's consecutive identical states into versions, numbered from 1, with validity intervals.

    A state with no associated change sorts first. A stay with very many changes is spread across tasks.
    """
    state = F.struct(*BED_ALLOCATION.columns[1:]).alias("state")
    order_by = ["changed_at", "change_id"]
    timeline = OrderedGroups.of(states, ["allocation_id"], order_by).before(
        previous=max_of(F.struct(*order_by, state))
    )
    is_new_version = ~state.eqNullSafe(F.col("previous.state"))
    version_starts = timeline.before(
        earlier=sum_of(is_new_version.cast("int"))
    ).rows.where(is_new_version)
    versions = checkpoint(
        version_starts.select(*states.columns, (F.col("earlier") + 1).alias("version"))
    )
    version_ends = versions.selectExpr(
        "allocation_id", "version - 1 AS version", "changed_at AS valid_to"
    )
    return versions.withColumnRenamed("changed_at", "valid_from").join(
        version_ends, ["allocation_id", "version"], "left"
    )


def get_stays_as_of(snapshot: Snapshot, as_of: datetime) -> DataFrame:
    """Return the stay versions valid at ``as_of``, including late-arriving changes and those made exactly then."""
    as_of_ts = utc_literal(as_of)
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of_ts)
    has_ended = F.col("valid_to") <= as_of_ts
    return snapshot.read(STAY_VERSION).where(has_started & ~has_ended.eqNullSafe(True))
