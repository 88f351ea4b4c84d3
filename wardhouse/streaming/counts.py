"""Streaming aggregations for admission demand, outcome coverage and the warehouse fact table.

None of these sets a watermark, because late rows must always be counted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardhouse.functions.dates import month_key, month_label
from wardhouse.functions.hospital import is_readmitted, is_recovered
from wardhouse.functions.numbers import sum_columns
from wardhouse.operators.frames import union_all
from wardhouse.schema import OUTCOME_COVERAGE, UNMATCHED_ROW, WEEKLY_DEMAND
from wardhouse.session import checkpoint, run_concurrently
from wardhouse.sources.store import Transaction
from wardhouse.streaming.feeds import Sink, rocksdb_state_store
from wardhouse.warehouse.incremental import add_visits

# An outcome recorded within this many days of its visit is on time.
TIMELY_DAYS = 30


def track_demand(
    sink: Sink, requests: DataFrame, state_partitions: int | None = None
) -> StreamingQuery:
    """Count requests per ward over a 7-day window that slides daily. Late requests update their windows."""
    windowed_counts_df = (
        requests.where(F.col("ward_id").isNotNull())
        .select(
            "request_id",
            "requested_at",
            "ward_id",
            (F.col("visit_type") == "Emergency").alias("urgent"),
        )
        .dropDuplicates(["request_id"])
        .groupBy("ward_id", F.window("requested_at", "7 days", "1 day"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if("urgent").alias("emergency_requests"),
        )
        .withColumn("window_start", F.to_date("window.start"))
    )

    def upsert_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.upsert(WEEKLY_DEMAND, checkpoint(batch_df))

    with rocksdb_state_store(requests.sparkSession, state_partitions):
        return sink.start(
            "weekly_demand", windowed_counts_df, upsert_batch, mode="update"
        )


def track_outcomes(
    sink: Sink, visits: DataFrame, outcomes: DataFrame
) -> StreamingQuery:
    """Count visits per month and how many have an outcome so far. Either side may arrive first.

    Without a watermark, a stream-stream join would keep every row in state indefinitely. A visit has at
    most one outcome, so only unmatched rows are buffered, in a separate table.
    """
    arrivals = union_all([visits.withColumn("visits", F.lit(1)), outcomes]).select(
        *UNMATCHED_ROW.columns, "visits"
    )
    return sink.start("outcome_coverage", arrivals, _match_outcomes)


def _match_outcomes(transaction: Transaction, arrivals: DataFrame) -> None:
    buffered_df = transaction.read(
        UNMATCHED_ROW, only=arrivals.select("visit_id")
    ).withColumn("waited", F.lit(True))
    combined_df = union_all([arrivals, buffered_df])
    visits = combined_df.dropna(subset=["visit_date"]).select(
        "visit_id", "visit_date", "visits", "waited"
    )
    outcomes = combined_df.dropna(subset=["outcome_date"]).selectExpr(
        "visit_id", "status", "outcome_date", "waited AS early"
    )
    joined_df = checkpoint(visits.join(outcomes, "visit_id", "full"))

    is_matched = F.col("visit_date").isNotNull() & F.col("outcome_date").isNotNull()
    monthly_deltas_df = (
        joined_df.dropna(subset=["visit_date"])
        .groupBy(month_key("visit_date").alias("month_id"))
        .agg(
            F.count("visits").alias("visits"),
            F.count_if(is_matched).alias("with_outcome"),
            F.count_if(
                F.datediff("outcome_date", "visit_date").between(0, TIMELY_DAYS)
            ).alias("timely"),
            F.count_if(is_recovered()).alias("recovered"),
            F.count_if(is_readmitted()).alias("readmitted"),
        )
        .withColumn("month_label", month_label())
    )
    by_month = union_all(
        [monthly_deltas_df, transaction.read(OUTCOME_COVERAGE)]
    ).groupBy("month_label")
    buffer_updates_df = joined_df.where(~is_matched | F.col("waited") | F.col("early"))
    run_concurrently(
        transaction.spark,
        [
            partial(
                transaction.replace,
                OUTCOME_COVERAGE,
                by_month.agg(*sum_columns(*OUTCOME_COVERAGE.columns[1:])),
            ),
            partial(
                transaction.upsert,
                UNMATCHED_ROW,
                buffer_updates_df,
                delete_where=is_matched,
            ),
        ],
    )


def refresh_facts(sink: Sink, visits: DataFrame) -> StreamingQuery:
    """Store incoming visits, which must not already exist, and update the fact table incrementally.

    The store must already contain their diagnoses, prescriptions, outcomes and stays.
    """
    return sink.start("fact_refresh", visits, add_visits)
