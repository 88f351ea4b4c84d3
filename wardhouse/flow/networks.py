"""Graph analysis of patient transfers between wards and handovers between doctors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.numbers import zero_if_null, sum_columns
from wardhouse.operators.frames import match, union_all
from wardhouse.operators.graph import connected_components, page_rank
from wardhouse.operators.ordered import OrderedGroups, max_of
from wardhouse.session import checkpoint

# Approximate number of discharges per salt bucket when self-joining on patient and day.
_DISCHARGES_PER_BLOCK = 16


def _ward_movements(wards_df: DataFrame, stays_df: DataFrame) -> DataFrame:
    """Return distinct admission (``out`` = 0) and discharge (``out`` = 1) events per patient, ward and day.

    Wards with only one patient are filtered out because they cannot form a link.
    """
    multi_patient_wards_df = (
        stays_df.groupBy("ward_id")
        .agg((F.min("patient_id") < F.max("patient_id")).alias("shared"))
        .where("shared")
    )
    eligible_stays_df = match(
        stays_df,
        multi_patient_wards_df.join(wards_df, "ward_id", "semi"),
        ["ward_id"],
        "semi",
    )
    exploded_dates = F.posexplode(F.array("admit_date", "discharge_date")).alias(
        "out", "day"
    )
    return (
        eligible_stays_df.select("patient_id", "ward_id", exploded_dates)
        .dropna()
        .distinct()
    )


def find_transfers(movements_df: DataFrame) -> DataFrame:
    """Pair each ward a patient ``left`` with each ward they ``entered`` on the same day.

    The join is salted to spread skewed patient-days across tasks.
    """
    num_buckets = F.ceil(F.sum("out") / _DISCHARGES_PER_BLOCK).alias("blocks")
    patient_days_df = movements_df.groupBy("patient_id", "day").agg(
        num_buckets, F.min("out").alias("only_out")
    )
    candidates_df = checkpoint(
        match(
            movements_df,
            patient_days_df.where("blocks > 0 AND only_out = 0"),
            ["patient_id", "day"],
        )
    )
    join_keys = ["patient_id", "day", "block"]
    num_partitions = int(
        movements_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def build_join_side(out_flag: int, ward_alias: str, salt: Column) -> DataFrame:
        salted_df = candidates_df.where(F.col("out") == out_flag).withColumn(
            "block", salt
        )
        return salted_df.select(
            *join_keys, F.col("ward_id").alias(ward_alias)
        ).repartition(num_partitions, *join_keys)

    discharges_df = build_join_side(1, "left", F.pmod(F.xxhash64("ward_id"), "blocks"))
    return discharges_df.join(
        build_join_side(
            0, "entered", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        ),
        join_keys,
    )


def transfer_links(wards_df: DataFrame, stays_df: DataFrame) -> DataFrame:
    """Return the ward pairs (``src`` < ``dst``) between which at least two patients were transferred.

    A transfer is a discharge from one ward and an admission to another on the same day. A placeholder
    id shared by many people has many of both each day, which causes a join explosion. The patient
    with the most such pairs is therefore excluded from the self-join. The result is still exact because
    a link needs a second patient: the other patients' pairs are looked up in the skewed patient's dates.
    """
    movements_df = checkpoint(_ward_movements(wards_df, stays_df))
    daily_pair_count = (F.sum("out") * F.sum(1 - F.col("out"))).alias("pairs")
    pair_counts_df = (
        movements_df.groupBy("patient_id", "day")
        .agg(daily_pair_count)
        .where("pairs > 0")
    )
    skewed_patient_id = (
        pair_counts_df.groupBy("patient_id")
        .agg(*sum_columns("pairs"))
        .agg(F.max_by("patient_id", "pairs"))
        .first()[0]
    )
    is_skewed_patient = F.col("patient_id") == skewed_patient_id

    candidates_df = (
        find_transfers(movements_df.where(~is_skewed_patient))
        .where(F.col("left") != F.col("entered"))
        .groupBy(
            F.least("left", "entered").alias("src"),
            F.greatest("left", "entered").alias("dst"),
        )
        .agg((F.min("patient_id") != F.max("patient_id")).alias("shared"))
    )
    # Collect the skewed patient's discharge and admission dates per ward; each array has at most one entry per day.
    skewed_dates_df = (
        movements_df.where(is_skewed_patient)
        .groupBy("ward_id")
        .agg(
            *(
                F.collect_list(F.when(F.col("out") == out_flag, F.col("day")))
                for out_flag in (1, 0)
            )
        )
    )
    has_skewed_patient_transfer = F.arrays_overlap(
        "src_out", "dst_in"
    ) | F.arrays_overlap("dst_out", "src_in")
    for endpoint in ("src", "dst"):
        candidates_df = match(
            candidates_df,
            skewed_dates_df.toDF(endpoint, f"{endpoint}_out", f"{endpoint}_in"),
            [endpoint],
            "left",
        )
    return candidates_df.where(F.col("shared") | has_skewed_patient_transfer).select(
        "src", "dst"
    )


def ward_networks(wards_df: DataFrame, stays_df: DataFrame) -> DataFrame:
    """Assign each ward to its connected component in the transfer graph, identified by the lowest ward id."""
    components_df = connected_components(
        transfer_links(wards_df, stays_df)
    ).withColumnRenamed("node", "ward_id")
    members_df = wards_df.join(components_df, "ward_id", "left").withColumn(
        "network_id", F.coalesce("component", "ward_id")
    )
    network_sizes_df = members_df.groupBy("network_id").agg(
        F.count("*").alias("network_wards"), F.sum("capacity").alias("network_capacity")
    )
    return match(
        members_df.select("ward_id", "network_id"), network_sizes_df, ["network_id"]
    )


def count_handovers(doctors_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Count how often a patient's visit to doctor ``src`` is directly followed by one to a different doctor ``dst``."""
    valid_visits_df = visits_df.join(doctors_df, "doctor_id", "semi").select(
        "patient_id", "visit_date", "visit_id", "doctor_id"
    )
    visit_history = OrderedGroups.of(
        valid_visits_df, ["patient_id"], ["visit_date", "visit_id"]
    )
    return (
        visit_history.before(
            previous=max_of(F.struct("visit_date", "visit_id", "doctor_id"))
        )
        .rows.select(
            F.col("previous.doctor_id").alias("src"), F.col("doctor_id").alias("dst")
        )
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )


def referral_rank(doctors_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Return each doctor's handover counts and PageRank score in the handover graph, accurate to within 1%."""
    edges_df = checkpoint(count_handovers(doctors_df, visits_df))
    scores_df = page_rank(doctors_df.select(F.col("doctor_id").alias("node")), edges_df)
    inbound_df = edges_df.select(
        F.col("dst").alias("node"), F.col("weight").alias("received")
    )
    outbound_df = edges_df.select(
        F.col("src").alias("node"), F.col("weight").alias("sent")
    )
    return (
        union_all([scores_df, inbound_df, outbound_df])
        .groupBy(F.col("node").alias("doctor_id"))
        .agg(
            zero_if_null(F.sum("received")).alias("handovers_in"),
            zero_if_null(F.sum("sent")).alias("handovers_out"),
            F.max("score").alias("score"),
        )
    )
