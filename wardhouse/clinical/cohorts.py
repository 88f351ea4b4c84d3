"""Exact sets of visits and patients per disease and month, stored as mergeable bitmaps.

The warehouse cannot count distinct visits or patients, because a visit can have several diagnoses and a patient can
appear in many months. Bitmaps give exact counts for any union or intersection of diseases and months without
rescanning the visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import (
    DEFAULT_CALENDAR,
    Period,
    month_key,
    month_start,
    year_and_month,
)
from wardhouse.functions.numbers import rounded_percent
from wardhouse.operators.bitmaps import build_bitmaps, size, union, bitmap_and_not
from wardhouse.schema import DISEASE, DISEASE_COHORT
from wardhouse.sources.store import Snapshot, Transaction
from wardhouse.sources.tables import Hospital

_COUNT_NAMES_BY_ID = {"visit_id": "visits", "patient_id": "patients"}


def load_months(
    transaction: Transaction, hospital: Hospital, months: Period = Period()
) -> None:
    """Write or overwrite the partition for every month that overlaps ``months``, keeping unknown disease codes."""
    visits_df = hospital.visit.where(months.whole_months().covers("visit_date"))
    diagnosed_df = visits_df.join(
        hospital.diagnosis.dropna(subset=["disease_code"]), "visit_id"
    )
    keys = [month_key("visit_date").alias("month_id"), "disease_code"]
    members_df = diagnosed_df.select(*keys, *_COUNT_NAMES_BY_ID).unpivot(
        ["month_id", "disease_code"], list(_COUNT_NAMES_BY_ID), "member", "id"
    )
    bitmaps_df = build_bitmaps(members_df, ["month_id", "disease_code", "member"], "id")
    transaction.replace_partitions(DISEASE_COHORT, bitmaps_df, months.has_month)


def distinct_counts(snapshot: Snapshot, period: Period = DEFAULT_CALENDAR) -> DataFrame:
    """Count distinct visits and patients by month, quarter, year and whole period, per category and overall.

    A null grouping column marks a subtotal. Unknown diseases are excluded, and the period is expanded to whole months.
    """
    date_levels = ["year_num", "quarter", "month_num"]
    bitmaps_df = snapshot.read(DISEASE_COHORT).where(period.touches_month("month_id"))
    enriched_df = bitmaps_df.join(snapshot.read(DISEASE), "disease_code").select(
        *year_and_month(),
        F.quarter(month_start()).alias("quarter"),
        "category",
        "member",
        "block",
        "bits",
    )
    bitmap_keys = ["member", "block"]
    grouping_sets = [
        date_levels[:depth] + category_keys + bitmap_keys
        for depth in range(len(date_levels) + 1)
        for category_keys in (["category"], [])
    ]
    merged_df = enriched_df.groupingSets(
        grouping_sets, *date_levels, "category", *bitmap_keys
    ).agg(union().alias("bits"))
    count_exprs = (
        size(F.when(F.col("member") == member, F.col("bits"))).alias(name)
        for member, name in _COUNT_NAMES_BY_ID.items()
    )
    return merged_df.groupBy(*date_levels, "category").agg(*count_exprs)


def compute_retention(snapshot: Snapshot, earlier: Period, later: Period) -> DataFrame:
    """Compute patient retention per known disease between two periods, each expanded to whole months.

    Returns the patient count in each period, and how many patients returned, did not return or are new.
    """
    in_earlier, in_later = (
        period.touches_month("month_id") for period in (earlier, later)
    )
    bitmaps_df = snapshot.read(DISEASE_COHORT).where(
        (F.col("member") == "patient_id") & (in_earlier | in_later)
    )
    matched_df = bitmaps_df.join(snapshot.read(DISEASE), "disease_code", "semi")
    merged_df = matched_df.groupBy("disease_code", "block").agg(
        union(in_earlier).alias("then"), union(in_later).alias("now")
    )
    earlier_bits = F.col("then")
    later_bits = F.col("now")
    segments: dict[str, Column] = {
        "earlier_patients": earlier_bits,
        "later_patients": later_bits,
        "returned": earlier_bits.bitwiseAND(later_bits),
        "not_returned": bitmap_and_not(earlier_bits, later_bits),
        "new_patients": bitmap_and_not(later_bits, earlier_bits),
    }
    counts_df = merged_df.groupBy("disease_code").agg(
        *(size(bits).alias(name) for name, bits in segments.items())
    )
    return counts_df.withColumn(
        "returned_pct", rounded_percent(F.col("returned"), F.col("earlier_patients"))
    )
