from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import hospitals
from wardhouse.session import build_session
from wardhouse.sources.folder import Folder
from wardhouse.sources.jdbc import SETTINGS_PREFIX, JdbcDatabase
from wardhouse.sources.store import Store


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        # Spread even small datasets over several partitions, as they would be on a cluster.
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Results must not depend on the time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    return hospitals.write(tmp_path_factory.mktemp("small"), hospitals.SMALL_TABLES)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return hospitals.write(
        tmp_path_factory.mktemp("awkward"), hospitals.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return hospitals.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def output(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def database(spark):
    """Yield an empty in-memory Derby database embedded in the test JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    settings = {
        "url": f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true",
        "numPartitions": "4",
    }
    for name, value in settings.items():
        spark.conf.set(SETTINGS_PREFIX + name, value)
    yield JdbcDatabase.from_settings(spark)
    for name in settings:
        spark.conf.unset(SETTINGS_PREFIX + name)
