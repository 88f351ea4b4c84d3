"""Stateful streaming alerts for changes that push a stay over the long-stay threshold.

The only state needed per stay is its latest change and the resulting length of stay. Spark keeps this in its
state store, so a micro-batch touches only the entries for its own stays and never reads or rewrites the stays
table, regardless of its size. Each entry costs a Python call, which takes far longer than processing one stay,
so an entry packs up to 1,024 stays into a single array.

Changes are pre-aggregated to the latest per stay within each task before reaching the stateful operator, which
emits the pre-batch state. The raw changes bypass that operator and are ordered across tasks, so a hot key with
a third of all changes does not cause a straggler.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardhouse.functions.hospital import LONG_STAY_DAYS, stay_length
from wardhouse.operations.alerts import detect_threshold_crossings_since, log_alerts
from wardhouse.operators.frames import union_all
from wardhouse.schema import BED_ALLOCATION, IDS_PER_RANGE, STAY_CHANGE
from wardhouse.session import checkpoint
from wardhouse.sources.editions import get_latest_edition, new_edition
from wardhouse.sources.store import Transaction
from wardhouse.streaming.feeds import Sink, rocksdb_state_store

# The timestamp is a string, which sorts chronologically and has no time zone. It is empty for a stay with no changes.
_STATE_SCHEMA = "moment string, change_id long, days_stayed int"
_OPEN_STAY_SENTINEL = -(2**31)
_PACKED_DTYPE = np.dtype(
    [
        ("allocation_id", "<i8"),
        ("moment", "S29"),
        ("change_id", "<i8"),
        ("days_stayed", "<i4"),
    ]
)
# Stays in an id range are assigned to its state entries round-robin, so recent stays are spread across all tasks.
_ENTRIES_PER_RANGE = 1024


def alert_on_changes(
    sink: Sink,
    changes: DataFrame,
    limit: int = LONG_STAY_DAYS,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Log an alert whenever a change takes a stay from open or at most ``limit`` days to more than ``limit`` days.

    State is seeded from the stored stays when the stream first starts, and never expires. A change that is no
    newer than the latest one seen for its stay is ignored, so duplicates have no effect. Each ``limit`` runs as
    a separate stream.
    """
    stream_name = f"stays_over_{limit}_days"

    def log_batch_alerts(transaction: Transaction, batch_df: DataFrame) -> None:
        # Materialize the batch, since recomputing it would also rerun its state updates.
        batch_df = checkpoint(batch_df)
        changes_df = batch_df.where("moment IS NULL").select(*STAY_CHANGE.columns)
        previous_df = batch_df.where("moment IS NOT NULL").withColumn(
            "changed_at", F.col("moment").try_cast("timestamp_ntz")
        )
        log_alerts(
            transaction,
            detect_threshold_crossings_since(
                previous_df, changes_df, limit, as_they_arrive=True
            ),
        )

    lengths_df = _lengths(
        changes, F.col("changed_at"), F.col("change_id"), is_seed=False
    )
    previous_lengths_df = _track_previous_lengths(
        union_all(
            [
                _initial_state_stream(sink, stream_name, limit),
                _latest_per_partition(lengths_df),
            ]
        )
    )
    with rocksdb_state_store(changes.sparkSession, state_partitions):
        return sink.start(
            stream_name,
            union_all([changes.select(*STAY_CHANGE.columns), previous_lengths_df]),
            log_batch_alerts,
        )


def _lengths(
    stays_df: DataFrame, changed_at: Column, change_id: Column, is_seed: bool
) -> DataFrame:
    """Project stays onto the state schema without nulls, since pandas would cast an id column with nulls to float."""
    return stays_df.dropna(subset=["allocation_id"]).select(
        "allocation_id",
        F.lit(is_seed).alias("is_seed"),
        F.coalesce(changed_at.cast("string"), F.lit("")).alias("moment"),
        F.coalesce(change_id, F.lit(0)).alias("change_id"),
        F.coalesce(stay_length(), F.lit(_OPEN_STAY_SENTINEL)).alias("days_stayed"),
    )


def _initial_state_stream(sink: Sink, stream_name: str, limit: int) -> DataFrame:
    """Return a single-batch stream of the stored stays that need initial state: those already long or changed."""
    seed_folder = sink.progress(stream_name) / "seed"
    if get_latest_edition(seed_folder) == seed_folder:
        seed_df = sink.store.read(BED_ALLOCATION).where(
            (stay_length() > limit) | F.col("last_change_id").isNotNull()
        )
        with new_edition(seed_folder) as edition:
            _lengths(
                seed_df, F.col("last_changed_at"), F.col("last_change_id"), True
            ).write.parquet(edition.path)
    reader = sink.store.spark.readStream.schema(
        f"allocation_id long, is_seed boolean, {_STATE_SCHEMA}"
    )
    return reader.parquet(get_latest_edition(seed_folder).path)


def _latest_per_partition(lengths_df: DataFrame) -> DataFrame:
    def deduplicate(pdf_iter: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdf_iter:
            yield pdf.sort_values(["moment", "change_id"]).drop_duplicates(
                "allocation_id", keep="last"
            )

    return lengths_df.mapInPandas(deduplicate, lengths_df.schema)


def _track_previous_lengths(lengths_df: DataFrame) -> DataFrame:
    """Keep each stay's latest length in state, and emit the previous length of every known stay that a batch changes."""

    def update_state(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = np.frombuffer(state.get[0] if state.exists else b"", _PACKED_DTYPE)
        updates = np.empty(0, _PACKED_DTYPE)
        for pdf in pdf_iter:
            stays = _pack_lengths(pdf)
            is_seed = pdf["is_seed"].to_numpy()
            previous = np.append(previous, stays[is_seed])
            updates = _latest(np.append(updates, stays[~is_seed]))
        previous = _latest(previous)
        state.update((_latest(np.append(previous, updates)).tobytes(),))
        affected = previous[
            np.isin(previous["allocation_id"], updates["allocation_id"])
        ]
        if len(affected):
            columns = {name: affected[name] for name in _PACKED_DTYPE.names}
            yield pd.DataFrame(columns | {"moment": affected["moment"].astype(str)})

    state_key = F.expr(
        f"allocation_id - pmod(allocation_id, {IDS_PER_RANGE}) + pmod(allocation_id, {_ENTRIES_PER_RANGE})"
    )
    grouped = lengths_df.withColumn("entry", state_key).groupBy("entry")
    output_schema = f"allocation_id long, {_STATE_SCHEMA}"
    return grouped.applyInPandasWithState(
        update_state,
        output_schema,
        "stays binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _pack_lengths(lengths_pdf: pd.DataFrame) -> np.ndarray:
    stays = np.empty(len(lengths_pdf), _PACKED_DTYPE)
    for name in _PACKED_DTYPE.names:
        stays[name] = lengths_pdf[name].to_numpy()
    return stays


def _latest(stays: np.ndarray) -> np.ndarray:
    """Return the latest record for each stay by timestamp, breaking ties by change id."""
    newest_first = stays[
        np.lexsort([stays[name] for name in reversed(_PACKED_DTYPE.names)])[::-1]
    ]
    return newest_first[np.unique(newest_first["allocation_id"], return_index=True)[1]]
