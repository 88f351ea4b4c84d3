"""Helpers for running NumPy code in Spark tasks on bounded-size batches and staging the results."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wardhouse
from wardhouse.operators.frames import select_join_keys
from wardhouse.session import overridden, create_scratch_folder, with_settings, written
from wardhouse.sources.buckets import write_bucketed
from wardhouse.sources.folder import Folder

Columns = Mapping[str, object]

# Arrays derived from this much text fit in the CPU cache.
SLICE_BYTES = 1 << 19
_TASK_BYTES = 1 << 25

_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_LOW_FOOTPRINT_SETTINGS = {
    **_SMALL_BATCH_SETTINGS,
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@cache
def ship_library(context: SparkContext) -> None:
    """Distribute this library to the executors once per application, so they do not need it installed."""
    package_dir = Path(wardhouse.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(SparkSession.active())
    name = f"{Path(folder.path).name}.zip"
    folder.publish_bytes(name, archive.getvalue())
    context.addPyFile((folder / name).absolute())


def map_partitions(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``work``, which yields columns matching the ``ddl`` schema."""
    ship_library(df.sparkSession.sparkContext)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, schema=schema)
        _release_memory()

    return df.mapInArrow(process_partition, ddl)


def map_groups(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    work: Callable[..., Columns],
    ddl: str,
) -> DataFrame:
    """Group one DataFrame, or cogroup two, by ``keys`` and call ``work`` per group with an Arrow table from each.

    Each group is loaded into memory, so choose keys that keep group sizes bounded.
    """
    ship_library(dfs[0].sparkSession.sparkContext)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_group(*tables: pa.Table) -> pa.Table:
        result = pa.Table.from_pydict(work(*tables), schema=schema)
        pa.default_memory_pool().release_unused()
        return result

    grouped, *other_grouped = (df.groupBy(*keys) for df in dfs)
    if other_grouped:
        return grouped.cogroup(*other_grouped).applyInArrow(
            lambda left, right: process_group(left, right), ddl
        )
    return grouped.applyInArrow(lambda table: process_group(table), ddl)


def _release_memory() -> None:
    """Release unused memory. Workers are reused across tasks, so both allocators would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(
    df: DataFrame, work: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``work`` to each Arrow batch independently."""
    return map_partitions(df, lambda batches: map(work, batches), ddl)


def map_texts(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``work`` to batches holding about ``SLICE_BYTES`` of ``column``. Values are never split."""
    return map_partitions(
        df, lambda batches: map(work, slice_batches(batches, column)), ddl
    )


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the unmodified rows whose ``text`` satisfies ``predicate``. Only text is sent to Python, with no shuffle.

    The result carries its own setting for small Arrow batches; the caller's session config is unchanged.
    """
    ship_library(docs.sparkSession.sparkContext)

    def evaluate_predicate(texts: pa.Array) -> pa.Array:
        masks = (
            predicate(chunk["text"])
            for chunk in slice_batches([pa.record_batch({"text": texts})], "text")
        )
        return pa.array(np.concatenate(list(masks)))

    return with_settings(
        docs.where(F.arrow_udf(evaluate_predicate, "boolean")(sanitize_utf8_text())),
        _SMALL_BATCH_SETTINGS,
    )


def sanitize_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced, so it can be decoded safely."""
    return F.make_valid_utf8("text").alias("text")


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice holds at most ``size`` bytes of ``column``, plus one value."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(lengths) - lengths) // size
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no key spans two batches."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        keys = combined[key].to_numpy()
        split_index = int(np.searchsorted(keys, keys[-1]))
        if split_index:
            yield combined.slice(0, split_index)
        pending = combined.slice(split_index)
    if pending is not None:
        yield pending


def low_footprint_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which jobs send small batches to Python and delete shuffle files on completion."""
    return overridden(spark, _LOW_FOOTPRINT_SETTINGS)


def stage_to_storage(df: DataFrame, parent_dir: Folder | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss, and clean up its shuffle files.

    The data is retained as long as ``parent_dir`` exists, by default until the application ends.
    """
    with low_footprint_settings(df.sparkSession):
        return written(df, parent_dir)


def stage_bucketed(
    df: DataFrame, parent_dir: Folder, buckets: int, *keys: str
) -> DataFrame:
    """Like ``stage_to_storage``, but bucket wide rows by ``keys`` so later joins or cogroups shuffle only the other side."""
    with low_footprint_settings(df.sparkSession):
        return write_bucketed(
            df, parent_dir / f"buckets-{uuid.uuid4().hex}", buckets, keys
        )


def estimate_num_tasks(spark: SparkSession, n_bytes: int) -> int:
    """Return a task count for ``n_bytes`` of text that bounds task size and uses all cores unless the input is small."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_bytes // SLICE_BYTES + 1)
    return max(parallelism, n_bytes // _TASK_BYTES + 1)


def semi_join_docs(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids_df``.

    Texts are shuffled only if there are too many ids to broadcast and the table is not bucketed by id.
    """
    return _join_on_doc_id(docs, ids_df, "semi")


def anti_join_docs(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``semi_join_docs`` excludes."""
    return _join_on_doc_id(docs, ids_df, "anti")


def join_item_lists(
    texts: DataFrame, items: DataFrame, parent_dir: Folder
) -> DataFrame:
    """Inner join each text to a sorted list of its distinct ``items``. Texts bucketed by id are not shuffled."""
    (item_column,), distinct_items = items.drop("doc_id").columns, items.distinct()
    # Staging drops the lists' partitioning, so Spark cannot reshuffle the texts to match it.
    item_lists = stage_to_storage(
        distinct_items.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(item_column)).alias(item_column)
        ),
        parent_dir,
    )
    return texts.join(item_lists.hint("shuffle_hash"), "doc_id")


def _join_on_doc_id(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    join_keys = select_join_keys(ids_df, ids_df["doc_id"].alias("chosen_id"))
    return docs.join(join_keys, docs["doc_id"] == join_keys["chosen_id"], how)
