"""Query entry points for the scheduled jobs. Each runs a job in a scratch store and returns the stored output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.exchange.inventory import get_row_counts
from wardhouse.functions.dates import AS_OF_DATE, Period
from wardhouse.session import create_scratch_folder
from wardhouse.sources.store import Store
from wardhouse.sources.tables import Hospital
from wardhouse.warehouse.facts import StarSchema, build_scratch_warehouse
