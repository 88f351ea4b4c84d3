"""Helpers for Spark session configuration, shared temporary storage and concurrent job submission."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources.folder import Folder

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SCANNED_BYTES = "spark.sql.files.maxPartitionBytes"
SMALL_TASK_BYTES = 16 << 20
# A broadcast hash table takes several times the shuffle size of its rows, and a load builds many concurrently.
MAX_MEASURED_BYTES = 1 << 20

# Settings the jobs were tuned with. They do not affect results.
TUNING_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_session_lock = threading.RLock()
# Maps (session, setting name) to the original value followed by the active overrides.
_setting_stacks: dict[tuple[SparkSession, str], list[str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's tuning defaults; ``settings`` take precedence."""
    builder = SparkSession.builder.appName("wardhouse").config(
        map={**TUNING_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streams started inside the block keep the overrides after it exits.

    Overrides in different threads do not block each other. The most recent value applies until its own block exits.
    """
    with _session_lock:
        for name, value in settings.items():
            _setting_stacks.setdefault(
                (spark, name), [spark.conf.get(name, None)]
            ).append(value)
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _session_lock:
            for name, value in settings.items():
                stack = _setting_stacks.pop((spark, name))
                del stack[-1 - stack[::-1].index(value)]
                if stack[-1] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, stack[-1])
                if stack[1:]:
                    _setting_stacks[spark, name] = stack


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit)


def measured_broadcasts(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that allows broadcast joins only from hints or AQE runtime statistics.

    The AQE threshold is the session's threshold, capped at ``MAX_MEASURED_BYTES``. Static estimates are based on
    compressed file sizes, and an id column can take 100 times as much memory on the driver.
    """
    static_key = "spark.sql.autoBroadcastJoinThreshold"
    aqe_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    with _session_lock:
        threshold = spark.conf.get(aqe_key, None) or spark.conf.get(static_key)
    return overridden(
        spark,
        {
            aqe_key: str(min(_parse_byte_size(threshold), MAX_MEASURED_BYTES)),
            static_key: "-1",
        },
    )


def small_task_settings(spark: SparkSession, *names: str) -> dict[str, str]:
    """Return the named partition size settings capped at ``SMALL_TASK_BYTES``, for tasks that sort or group all rows.

    Spark sizes partitions in compressed bytes. Narrow rows take about 30 times as much memory and would spill.
    """
    return {
        name: str(
            min(_parse_byte_size(spark.conf.get(name, None) or "64m"), SMALL_TASK_BYTES)
        )
        for name in names
    }


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session, including its temp views, and apply ``settings`` to the clone only."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a cloned session, so that ``settings`` apply whenever it is evaluated."""
    spark = df.sparkSession
    view_name = f"wardhouse_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        return clone_session(spark, settings).table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _session_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="wardhouse-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _unique_temp_path(spark: SparkSession) -> Folder:
    return Folder(spark, get_shared_folder(spark)) / f"wardhouse-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a folder in shared storage that is deleted when the application exits."""
    folder = _unique_temp_path(spark)
    folder.create_temporary()
    return folder


def temporary_folder(spark: SparkSession) -> AbstractContextManager[Folder]:
    """Return a context manager that creates a folder in shared storage and deletes it on exit."""
    return _unique_temp_path(spark).for_a_while()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, parent_folder: Folder | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back, which gives Spark accurate size statistics.

    A ``checkpoint`` inherits the size estimate of its plan. An iterative self-join would square
    that estimate on every iteration, until planning takes longer than execution.
    """
    path = (
        (parent_folder or create_scratch_folder(df.sparkSession))
        / f"rows-{uuid.uuid4().hex}"
    ).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, so that small jobs use the cores that large ones leave idle."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
