"""Referential integrity check of the stored fact table's five foreign keys against their dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.numbers import zero_if_null
from wardhouse.operators.frames import select_join_keys, create_literal_df, union_all
from wardhouse.schema import FACT_TREATMENT
from wardhouse.session import written
from wardhouse.sources.editions import new_edition
from wardhouse.sources.folder import Folder
from wardhouse.sources.tables import Reader

_REFERENCE_KEY_COLUMNS = ["column_name", "key"]


def check_references(read: Reader, output: Folder) -> DataFrame:
    """Count null, matched and orphaned facts per foreign key, and write out the orphaned references.

    Each orphaned reference is written to a new version of ``output`` as ``fact_id``, ``column_name`` and
    ``missing_key``. Facts are aggregated by key before the dimension join and are rescanned only if a key
    is missing. No table is modified.
    """
    foreign_keys = FACT_TREATMENT.foreign_keys
    fact_keys = read(FACT_TREATMENT).unpivot(
        ["fact_id", "total_cases"],
        [key.name for key in foreign_keys],
        *_REFERENCE_KEY_COLUMNS,
    )
    dimension_keys = union_all(
        read(key.parent)
        .select(F.lit(key.name), F.col(key.parent.id).cast("long"), F.lit(True))
        .toDF(*_REFERENCE_KEY_COLUMNS, "found")
        for key in foreign_keys
    )
    key_counts = fact_keys.groupBy(*_REFERENCE_KEY_COLUMNS).agg(
        F.count("*").alias("facts"), F.sum("total_cases").alias("cases")
    )
    key_counts = written(
        key_counts.join(dimension_keys.distinct(), _REFERENCE_KEY_COLUMNS, "left")
    )
    is_missing = F.col("key").isNotNull() & F.col("found").isNull()

    orphaned_refs = fact_keys.join(
        select_join_keys(key_counts.where(is_missing), *_REFERENCE_KEY_COLUMNS),
        _REFERENCE_KEY_COLUMNS,
        "semi",
    )
    with new_edition(output) as version_dir:
        orphaned_refs.select(
            "fact_id", "column_name", F.col("key").alias("missing_key")
        ).write.parquet(version_dir.path)

    def sum_where(column: str, condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col(column))))

    declared_refs = (
        {"column_name": key.name, "parent_table": key.parent.name}
        for key in foreign_keys
    )
    return (
        union_all(
            [
                key_counts,
                create_literal_df(
                    output.spark,
                    declared_refs,
                    "column_name string, parent_table string",
                ),
            ]
        )
        .groupBy("column_name")
        .agg(
            F.max("parent_table").alias("parent_table"),
            sum_where("facts", F.col("key").isNull()).alias("null_facts"),
            sum_where("facts", F.col("found")).alias("matched_facts"),
            sum_where("facts", is_missing).alias("orphan_facts"),
            F.count_if(is_missing).alias("missing_keys"),
            sum_where("cases", is_missing).alias("orphan_cases"),
        )
    )
