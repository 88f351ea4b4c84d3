"""String helpers for labels and free-text search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def default_if_empty(text: Column, default: Column | str) -> Column:
    """Replace null or empty ``text`` with ``default``. Whitespace-only strings are not considered empty."""
    return F.when(text != "", text).otherwise(default)


def zero_pad(value: Column, width: int) -> Column:
    """Left-pad a value with zeros to at least ``width`` characters. Unlike plain ``lpad``, this never truncates."""
    text = value.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Return whether ``text`` contains the literal ``substring``, ignoring case."""
    return F.lower(text).contains(F.lower(F.lit(substring)))


def sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal, for clauses that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
