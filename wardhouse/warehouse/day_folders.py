"""Split monthly fact partitions into daily ones, so that a small batch rewrites only the days it affects.

A full load writes one partition per month to keep the file count low. The first batch that affects only a few days
of a month splits it into daily partitions, which remain until the next full load. A batch that affects many
days does not split the month, since it would rewrite much of it either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import month_key
from wardhouse.functions.numbers import integer_divide
from wardhouse.operators.frames import create_literal_df
from wardhouse.schema import FACT_TREATMENT, WHOLE_MONTH
from wardhouse.sources.store import Transaction

MAX_DAYS_TO_SPLIT = 10


def split_month_partitions(transaction: Transaction, visits_df: DataFrame) -> Column:
    """Split the months in which ``visits_df`` affects only a few days.

    Returns an expression that maps a ``date_id`` in the visits' months to its ``day_folder`` partition value.
    """
    days_per_month = dict(
        visits_df.groupBy(month_key("visit_date"))
        .agg(F.size(F.collect_set("visit_date")))
        .collect()
    )
    partitions = [
        spec
        for spec in transaction.locations(FACT_TREATMENT).values()
        if spec["month_id"] in days_per_month
    ]
    unsplit_months = {
        spec["month_id"] for spec in partitions if spec["day_folder"] == WHOLE_MONTH
    }
    split_months = {
        spec["month_id"] for spec in partitions if spec["day_folder"] != WHOLE_MONTH
    }
    split_months |= {
        month
        for month, num_days in days_per_month.items()
        if 0 < num_days <= MAX_DAYS_TO_SPLIT
    }
    if months_to_split := unsplit_months & split_months:
        _split_months_by_day(transaction, months_to_split)
    return F.when(
        integer_divide(F.col("date_id"), 100).isin(sorted(split_months)),
        _day_of_month(),
    ).otherwise(WHOLE_MONTH)


def _split_months_by_day(transaction: Transaction, months: set[int]) -> None:
    date_keys = (
        {"date_id": month * 100 + day, "day_folder": WHOLE_MONTH}
        for month in months
        for day in range(1, 32)
    )
    facts_df = transaction.read(
        FACT_TREATMENT,
        only=create_literal_df(
            transaction.spark, date_keys, "date_id int, day_folder int"
        ),
    )
    daily_df = facts_df.withColumn("day_folder", _day_of_month())
    transaction.replace_partitions(
        FACT_TREATMENT,
        daily_df,
        lambda month, day: month in months and day == WHOLE_MONTH,
    )


def _day_of_month() -> Column:
    return F.pmod("date_id", F.lit(100))
