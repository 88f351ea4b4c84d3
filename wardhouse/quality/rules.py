"""Full-table validation of the constraints declared in the schema. Each check returns its violations."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.bitmaps import bit_mask, build_bitmaps, block_index
from wardhouse.operators.frames import is_small, join_side, explode_cases, union_all
from wardhouse.schema import Field, Table
from wardhouse.session import (
    SCANNED_BYTES,
    SHUFFLED_BYTES,
    checkpoint,
    run_concurrently,
    small_task_settings,
    with_settings,
)
from wardhouse.sources.tables import Reader

# Returns a field's violation condition, or None if the rule does not apply to that field.
Rule = Callable[[Field], Column | None]


def is_missing(field: Field) -> Column | None:
    """Flag nulls in a required field. Empty strings do not count as missing."""
    return None if field.nullable else F.col(field.name).isNull()


def is_outside_domain(field: Field) -> Column | None:
    """Flag values outside the allowed set or below the minimum. Case and whitespace must match exactly; nulls pass."""
    if field.allowed:
        return ~F.col(field.name).isin(*field.allowed)
    return None if field.minimum is None else F.col(field.name) < field.minimum


def is_too_long(field: Field) -> Column | None:
    """Flag strings over the maximum length, measured in code points rather than bytes. Nulls pass."""
    return None if field.max_length is None else F.length(field.name) > field.max_length


def _build_violation_conditions(table: Table, rule: Rule) -> dict[Field, Column]:
    return {
        field: condition
        for field in table.fields
        if (condition := rule(field)) is not None
    }


def violates_rule(table: Table, rule: Rule) -> Column:
    """Return a condition that is true if any column of a row violates ``rule``."""
    return reduce(
        operator.or_, _build_violation_conditions(table, rule).values(), F.lit(False)
    )


def _format_violations(df: DataFrame, table: Table, *detail_cols: Column) -> DataFrame:
    row_key = F.col(table.id).cast("string").alias("row_key")
    return df.select(F.lit(table.name).alias("table_name"), row_key, *detail_cols)


def _find_violations(
    read: Reader,
    tables: Sequence[Table],
    rule: Rule,
    build_details: Callable[[Field], list[Column]],
) -> DataFrame:
    """Return one row per invalid value. Each table is scanned once and filtered to invalid rows before exploding."""
    reports = []
    for table in tables:
        if conditions := _build_violation_conditions(table, rule):
            violations = explode_cases(
                (
                    condition,
                    F.struct(
                        F.lit(field.name).alias("column_name"), *build_details(field)
                    ),
                )
                for field, condition in conditions.items()
            )
            reports.append(
                _format_violations(
                    read(table).where(violates_rule(table, rule)), table, violations
                )
            )
    return union_all(reports).distinct()


def missing_values(read: Reader, tables: Sequence[Table]) -> DataFrame:
    """Return one row per null in a required column."""
    return _find_violations(read, tables, is_missing, lambda field: [])


def values_outside_domain(read: Reader, tables: Sequence[Table]) -> DataFrame:
    """Return one row per value outside its allowed set or below its minimum, including the invalid value."""

    def build_details(field: Field) -> list[Column]:
        return [F.col(field.name).cast("string").alias("bad_value")]

    return _find_violations(read, tables, is_outside_domain, build_details)


def overlong_text(read: Reader, tables: Sequence[Table]) -> DataFrame:
    """Return one row per string over its length limit, including the actual and maximum lengths."""

    def build_details(field: Field) -> list[Column]:
        return [
            F.length(field.name).alias("actual_length"),
            F.lit(field.max_length).alias("max_length"),
        ]

    return _find_violations(read, tables, is_too_long, build_details)


def read_parent_keys(read: Reader, field: Field) -> DataFrame:
    """Read the parent table's primary keys, aliased to the foreign key's column name."""
    return read(field.parent).select(F.col(field.parent.id).alias(field.name))


def _find_orphan_rows(read: Reader, table: Table, field: Field) -> DataFrame:
    """Return the rows whose non-null foreign key has no match in the parent table.

    Numeric parent keys are looked up in a bitmap with a hash join, so each task holds at most its partition of
    the bitmap and the rows are not sorted. A small bitmap is broadcast, which also avoids shuffling the rows.
    """
    child_rows = read(table).dropna(subset=[field.name])
    parent_keys = read_parent_keys(read, field)
    if field.type == "string":
        return child_rows.join(join_side(parent_keys), field.name, "anti")
    bitmap = checkpoint(build_bitmaps(parent_keys, [], field.name))
    has_parent = (block_index(field.name) == F.col("block")) & (
        bit_mask(field.name).bitwiseAND(F.col("bits")) != 0
    )
    return child_rows.join(
        bitmap.hint("broadcast" if is_small(bitmap) else "shuffle_hash"),
        has_parent,
        "anti",
    )


def orphans(read: Reader, tables: Sequence[Table]) -> DataFrame:
    """Return one row per orphaned foreign key. Nulls pass, and a parent row counts as a match even if it is invalid."""

    def report_orphans(table: Table, field: Field) -> DataFrame:
        return _format_violations(
            _find_orphan_rows(read, table, field),
            table,
            F.lit(field.name).alias("column_name"),
            F.lit(field.parent.name).alias("parent_table"),
            F.col(field.name).cast("string").alias("missing_value"),
        )

    checks = [
        partial(report_orphans, table, field)
        for table in tables
        for field in table.foreign_keys
    ]
    return union_all(run_concurrently(read(tables[0]).sparkSession, checks)).distinct()


def has_repeats(df: DataFrame, key_cols: Sequence[str]) -> bool:
    """Return whether any non-null key is duplicated.

    A bigint id is encoded as one bit of a 64-bit word. Nearby ids are then combined map-side before
    the shuffle, so the check costs little more than scanning the column.
    """
    keys = df.select(*key_cols).dropna()
    if [data_type for _, data_type in keys.dtypes] == ["bigint"]:
        seen_bits = F.bit_or(F.expr(f"shiftleft(1L, int(`{key_cols[0]}` & 63))"))
        groups = keys.groupBy(F.shiftright(key_cols[0], 6)).agg(
            (F.count("*") > F.bit_count(seen_bits)).alias("repeats")
        )
    else:
        groups = keys.groupBy(*key_cols).agg((F.count("*") > 1).alias("repeats"))
    return bool(groups.agg(F.bool_or("repeats")).first()[0])


def repeated_keys(read: Reader, tables: Sequence[Table]) -> DataFrame:
    """Return one row per duplicated key value. ``distinct_rows`` is 1 for an exact redelivery.

    Full rows are compared only for feeds and for keys found to contain duplicates.
    """

    def find_duplicates(table: Table, key_cols: tuple[str, ...]) -> DataFrame:
        df = read(table).dropna(subset=key_cols)
        return (
            df.where(F.lit(table.feed or has_repeats(df, key_cols)))
            .groupBy(*table.columns)
            .count()
            .groupBy(*key_cols)
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
            .where(F.col("row_count") > 1)
            .select(
                F.lit(table.name).alias("table_name"),
                F.lit(",".join(key_cols)).alias("key_name"),
                F.concat_ws(",", *key_cols).alias("key_value"),
                "row_count",
                "distinct_rows",
            )
        )

    checks = [
        partial(find_duplicates, table, key_cols)
        for table in tables
        for key_cols in table.unique_keys
    ]
    return union_all(run_concurrently(read(tables[0]).sparkSession, checks))


def build_scorecard(read: Reader, tables: Sequence[Table]) -> DataFrame:
    """Summarize all checks as violation counts per table, rule type and column."""
    checks = {
        "required": missing_values,
        "domain": values_outside_domain,
        "length": overlong_text,
        "reference": orphans,
        "duplicate": repeated_keys,
    }
    violations = union_all(
        check(read, tables)
        .withColumnRenamed("key_name", "column_name")
        .withColumn("rule", F.lit(rule_name))
        for rule_name, check in checks.items()
    )
    counts = violations.groupBy("table_name", "rule", "column_name").agg(
        F.count("*").alias("violations")
    )
    return with_settings(
        counts, small_task_settings(counts.sparkSession, SCANNED_BYTES, SHUFFLED_BYTES)
    )
