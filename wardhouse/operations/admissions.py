"""Process admission requests against each ward's free beds.

The results match processing the requests sequentially. They are computed with running totals
instead of a loop, so a skewed ward that receives most of the requests is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.hospital import is_open
from wardhouse.operations.stays import (
    is_bed_board_current,
    compute_occupancy,
    take_beds,
)
from wardhouse.operators.frames import match, union_all
from wardhouse.operators.ordered import (
    OrderedGroups,
    max_of,
    min_of,
    number_rows,
    sum_of,
)
from wardhouse.quality.gate import ACCEPTED, vet_rows
from wardhouse.schema import (
    ADMISSION_DECISION,
    ADMISSION_REQUEST,
    BED_ALLOCATION,
    BED_BOARD,
    DOCTOR,
    PATIENT,
    VISIT,
    WARD,
)
from wardhouse.session import checkpoint, run_concurrently
from wardhouse.sources.store import Transaction
from wardhouse.sources.tables import Hospital

EVENT_TIME_ORDER = ("requested_at", "request_id")
ARRIVAL_ORDER = ("request_id",)


def _validate_requests(requests: DataFrame, hospital: Hospital) -> DataFrame:
    """Deduplicate requests and set ``valid`` to 1 if the patient, doctor, ward and visit type are known, else 0."""
    validated = vet_rows(requests.distinct(), ADMISSION_REQUEST, hospital.read)
    is_valid = F.col("verdict") == ACCEPTED
    # A rejected visit type can be pages of pasted text, so set it to null to keep it out of the sort.
    return validated.withColumns(
        {
            "valid": is_valid.cast("int"),
            "visit_type": F.when(is_valid, F.col("visit_type")),
        }
    )


def _admission_decision(has_capacity: Column) -> Column:
    return (
        F.when(F.col("valid") == 0, "invalid")
        .when(has_capacity, "admitted")
        .otherwise("ward_full")
    )


def decide_admissions(
    requests: DataFrame,
    hospital: Hospital,
    order_by: Sequence[str] = EVENT_TIME_ORDER,
    bed_board: DataFrame | None = None,
) -> DataFrame:
    """Add a ``decision`` to each request. A ward admits valid requests in ``order_by`` order until it is full.

    Assumes no discharges during the batch. Every admission takes a bed, even if the patient already has one.
    Free beds are read from ``bed_board`` if given, and otherwise computed from the stays.
    """
    queue = OrderedGroups.of(
        _validate_requests(requests, hospital), ["ward_id"], order_by
    ).before(ahead=sum_of(F.col("valid")))
    wards = (
        compute_occupancy(hospital.ward, hospital.bed_allocation)
        if bed_board is None
        else bed_board
    )
    has_capacity = F.col("ahead") < F.col("free_beds")
    return match(queue.rows, wards, ["ward_id"], "left").select(
        *ADMISSION_REQUEST.columns, _admission_decision(has_capacity).alias("decision")
    )


def admit(
    transaction: Transaction,
    requests: DataFrame,
    order_by: Sequence[str] = EVENT_TIME_ORDER,
) -> None:
    """Decide requests that have no stored decision, and append a visit and an open stay for each admission.

    If the bed board is up to date, it is used and updated incrementally, which avoids scanning the stays.
    """
    use_bed_board = is_bed_board_current(transaction)

    def decide_new_requests() -> DataFrame:
        referenced_tables = (
            ADMISSION_DECISION,
            PATIENT,
            DOCTOR,
            WARD,
            *([BED_BOARD] if use_bed_board else []),
        )
        # A key lookup triggers extra Spark jobs, so use it only for tables where it can prune directories.
        lookup_keys = {
            table: table.id
            for table in referenced_tables
            if len(transaction.locations(table)) > 1
        }
        tables = Hospital(transaction.read).replacing(
            **transaction.look_up(requests, lookup_keys)
        )
        new_requests = requests.join(
            tables.read(ADMISSION_DECISION), "request_id", "anti"
        )
        return checkpoint(
            decide_admissions(
                new_requests,
                tables,
                order_by,
                tables.read(BED_BOARD) if use_bed_board else None,
            )
        )

    next_id_getters = [
        partial(transaction.next_id, table) for table in (VISIT, BED_ALLOCATION)
    ]
    decisions, first_visit_id, first_allocation_id = run_concurrently(
        transaction.spark, [decide_new_requests, *next_id_getters]
    )
    is_admitted = F.col("decision") == "admitted"
    admissions = number_rows(
        decisions.where(is_admitted), order_by, "serial", start=0
    ).withColumns(
        {
            "visit_id": F.col("serial") + first_visit_id,
            "allocation_id": F.col("serial") + first_allocation_id,
            "visit_date": F.to_date("requested_at"),
            "admit_date": F.to_date("requested_at"),
            "discharge_date": F.lit(None).cast("date"),
        }
    )
    writes = [
        partial(transaction.append, VISIT, admissions, arranged=True),
        partial(transaction.append, BED_ALLOCATION, admissions),
        partial(
            transaction.append,
            ADMISSION_DECISION,
            union_all([admissions, decisions.where(~is_admitted)]),
        ),
    ]
    if use_bed_board:
        writes.append(partial(take_beds, transaction, admissions))
    run_concurrently(transaction.spark, writes)


def decide_admissions_with_discharges(
    requests: DataFrame, changes: DataFrame, hospital: Hospital
) -> DataFrame:
    """Decide requests in event-time order, releasing each open stay's bed at its first discharge.

    Rejected requests are not queued. A ward's rejection count at any point therefore equals the largest
    amount by which cumulative demand has exceeded cumulative bed supply so far. This is computed as a
    running minimum of supply minus demand, which gives the occupancy before each request.
    """
    discharges = (
        changes.where(~is_open())
        .groupBy("allocation_id")
        .agg(F.min("changed_at").alias("at"))
        .join(hospital.bed_allocation.where(is_open()), "allocation_id")
        .select("ward_id", "at", "allocation_id", F.lit(1).alias("frees"))
    )
    request_events = _validate_requests(requests, hospital).select(
        "ward_id", F.col("requested_at").alias("at"), "request_id", "valid"
    )
    wards = compute_occupancy(hospital.ward, hospital.bed_allocation).select(
        "ward_id", "capacity", "open_stays"
    )
    events = match(union_all([discharges, request_events]), wards, ["ward_id"], "left")

    bed_supply = F.greatest(
        F.col("capacity") - F.col("open_stays") + F.col("freed"), F.lit(0)
    )
    # Discharges have a null request id, so they sort before requests with the same timestamp.
    running_totals = (
        OrderedGroups.of(events, ["ward_id"], ["at", "request_id", "allocation_id"])
        .before(freed=sum_of(F.col("frees")), asked=sum_of(F.col("valid")))
        .before(tightest=min_of(bed_supply - F.col("asked") - F.col("valid")))
    )
    admitted_count = F.col("asked") + F.least("tightest", F.lit(0))
    occupied_beds = F.col("open_stays") - F.col("freed") + admitted_count
    return running_totals.rows.where(F.col("request_id").isNotNull()).select(
        "request_id",
        "ward_id",
        _admission_decision(occupied_beds < F.col("capacity")).alias("decision"),
        F.when(F.col("valid") == 1, occupied_beds).alias("occupied_before"),
    )


def route_overflow(requests: DataFrame, hospital: Hospital) -> DataFrame:
    """Propose a bed in another ward of the same type for each request rejected by a full ward.

    Only beds still free after every ward has admitted its own requests are offered, so no ward is
    overbooked and no patient is displaced. Emergencies go first, then the oldest requests, and the wards
    with the most free beds fill first. A request is unassigned only if its ward type has no bed left.
    """
    decisions = checkpoint(decide_admissions(requests, hospital))
    admitted = decisions.where("decision = 'admitted'").select("ward_id")
    wards = compute_occupancy(
        hospital.ward, union_all([hospital.bed_allocation, admitted])
    )

    # Within each ward type, number the free beds and the rejected requests from 0; request n gets bed n.
    available_wards = OrderedGroups.of(
        wards.where(~F.col("is_full")), ["ward_type"], [F.desc("free_beds"), "ward_id"]
    )
    bed_ranges = available_wards.before(bed=sum_of(F.col("free_beds"))).rows.select(
        "ward_type",
        "bed",
        F.struct((F.col("bed") + F.col("free_beds")).alias("end"), "ward_id").alias(
            "offer"
        ),
    )
    rejected = decisions.where("decision = 'ward_full'").join(
        hospital.ward.select("ward_id", "ward_type"), "ward_id"
    )
    queue = OrderedGroups.of(
        rejected, ["ward_type"], [F.col("visit_type") != "Emergency", *EVENT_TIME_ORDER]
    )
    ranked_requests = queue.before(bed=sum_of(F.lit(1))).rows

    merged = OrderedGroups.of(
        union_all([bed_ranges, ranked_requests]), ["ward_type"], ["bed", "request_id"]
    )
    assignments = merged.before(host=max_of(F.col("offer"))).rows.where(
        F.col("request_id").isNotNull()
    )
    has_bed = F.col("bed") < F.col("host.end")
    return assignments.select(
        "request_id",
        "requested_at",
        "patient_id",
        "visit_type",
        F.col("ward_id").alias("requested_ward_id"),
        "ward_type",
        (F.col("bed") + 1).alias("queue_position"),
        F.when(has_bed, F.col("host.ward_id")).alias("proposed_ward_id"),
        F.when(has_bed, "rerouted").otherwise("no_bed").alias("routing"),
    )
