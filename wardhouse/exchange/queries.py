"""Entry points for inventory and export queries over the input tables and their derived tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.exchange import inventory
from wardhouse.schema import INPUT_TABLES
from wardhouse.session import create_scratch_folder, written
from wardhouse.sources.databases import CatalogDatabases
from wardhouse.sources.store import Store
from wardhouse.sources.tables import Hospital, read_as_delivered
from wardhouse.sources.visit_buckets import bucket_by_visit


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, position, data type, nullability and key type of every column in the input tables."""
    return inventory.list_columns(
        spark, partial(read_as_delivered, spark, data_dir), INPUT_TABLES
    )
