"""Registry of standalone queries by name. Each takes a SparkSession and a directory of source tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardhouse.clinical import queries as clinical
from wardhouse.dashboard import queries as dashboard
from wardhouse.exchange import queries as exchange
from wardhouse.flow import queries as flow
from wardhouse.models import queries as models
from wardhouse.operations import queries as operations
from wardhouse.plans import queries as plans
from wardhouse.quality import queries as quality
from wardhouse.reports import queries as reports
from wardhouse.streaming import queries as streaming
from wardhouse.warehouse import queries as warehouse

_QUERY_MODULES = (
    plans,
    operations,
    warehouse,
    reports,
    dashboard,
    quality,
    exchange,
    flow,
    clinical,
    models,
    streaming,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
