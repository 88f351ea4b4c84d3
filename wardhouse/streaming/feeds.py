"""Parquet file stream sources, and a sink that applies each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardhouse.schema import Table
from wardhouse.session import overridden, run_concurrently, create_scratch_folder
from wardhouse.sources.folder import Folder
from wardhouse.sources.store import Store, Transaction
from wardhouse.sources.tables import table_path

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Inbox:
    """A landing folder for incoming files, with the same layout as an input data directory."""

    folder: Folder

    def deliver(self, table: Table, rows: DataFrame) -> None:
        rows.select(*table.columns).write.parquet(
            table_path(self.folder.path, table), mode="append"
        )

    def stream(self, table: Table) -> DataFrame:
        return self.folder.spark.readStream.schema(table.ddl).parquet(
            table_path(self.folder.path, table)
        )


@dataclass(frozen=True)
class Sink:
    """A stream's target store and trigger. Without an ``interval``, the stream processes available data and stops."""

    store: Store
    interval: str | None = None

    def progress(self, name: str) -> Folder:
        """Return a stream's checkpoint location. Resetting the store switches to a fresh location."""
        return (
            self.store.root
            / "_streams"
            / f"since-v{self.store.snapshot().last_reset}"
            / name
        )

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[Transaction, DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that runs ``process_batch`` on each micro-batch in its own transaction.

        The batch id is committed with the batch's writes, which makes them idempotent. If Spark replays a
        committed batch because the job stopped before its checkpoint was updated, the batch is skipped.
        """

        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= self.store.snapshot().applied.get(name, -1):
                # Upstream stateful operators must still process the batch to commit their state.
                batch_df.write.format("noop").save(mode="append")
                return
            with self.store.transaction() as transaction:
                process_batch(transaction, batch_df)
                transaction.applied[name] = batch_id

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(process_batch_once)
        )
        return writer.option("checkpointLocation", self.progress(name).path).start()


def rocksdb_state_store(
    spark: SparkSession, num_partitions: int | None = None
) -> AbstractContextManager[None]:
    """Return a context for starting streams with unbounded state, using RocksDB with changelog checkpointing.

    The number of state partitions is fixed when a stream first starts and defaults to the shuffle partition count.
    """
    return overridden(
        spark,
        _ROCKSDB_CONF
        | (
            {"spark.sql.shuffle.partitions": str(num_partitions)}
            if num_partitions
            else {}
        ),
    )


def in_id_order(rows: DataFrame, table: Table, parts: int) -> list[DataFrame]:
    """Split rows into ``parts`` consecutive id ranges with roughly equal row counts."""
    quantiles = [part / parts for part in range(1, parts)]
    boundaries = (
        quantiles and rows.agg(F.percentile_approx(table.id, quantiles, 100)).first()[0]
    ) or [0] * len(quantiles)
    id_col = F.col(table.id)
    return [
        rows.where(
            (F.lit(low).isNull() | (id_col > low))
            & (F.lit(high).isNull() | (id_col <= high))
        )
        for low, high in pairwise([None, *boundaries, None])
    ]


def backfill(
    source_dfs: Mapping[Table, DataFrame],
    job: Callable[..., StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job by replaying whole tables in id order, split into ``num_batches`` batches.

    ``job`` takes one stream per table. It resumes from its checkpoint for each batch, as it would
    on a scheduled run.
    """
    spark = next(iter(source_dfs.values())).sparkSession
    inbox = Inbox(create_scratch_folder(spark))
    table_splits = run_concurrently(
        spark,
        [
            partial(in_id_order, df, table, num_batches)
            for table, df in source_dfs.items()
        ],
    )
    for batch_dfs in zip(*table_splits, strict=True):
        run_concurrently(
            spark,
            [
                partial(inbox.deliver, *pair)
                for pair in zip(source_dfs, batch_dfs, strict=True)
            ],
        )
        job(*map(inbox.stream, source_dfs)).awaitTermination()
