"""Boundary-case query tests on small inputs, with manually calculated expected results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import hospitals
from tests.comparing import collect_sorted
from tests.hospitals import SMALL_TABLES, frame
from wardhouse.catalog import QUERIES
from wardhouse.flow import networks
from wardhouse.schema import BED_ALLOCATION, WARD
from wardhouse.sources.tables import table_path


def day(offset: int | None) -> date | None:
    """Return the date `offset` days after the calendar start (2022-01-01), or None if `offset` is None."""
    return None if offset is None else date(2022, 1, 1) + timedelta(offset)


def make_stays(*rows: tuple) -> list[tuple]:
    """Build stay rows with IDs starting at 1 from (patient, ward, start offset, end offset) tuples."""
    return [
        (key, patient, ward, day(start), day(end))
        for key, (patient, ward, start, end) in enumerate(rows, 1)
    ]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the small dataset with table overrides and collects its sorted rows."""
    return lambda query_name, *args, **table_overrides: collect_sorted(
        QUERIES[query_name](
            spark, hospitals.write(tmp_path, SMALL_TABLES | table_overrides), *args
        )
    )


def test_cost_drivers_include_increase_from_negative_to_zero_spend(answer):
    visits = [
        (1, 1, 1, "2022-01-31", "OPD"),
        (2, 1, 1, "2022-02-01", "OPD"),
        (3, 1, 1, "2023-12-31", "OPD"),
    ]
    treatments = [
        (1, 1, 1, "-50", 1),
        (2, 1, 2, "10", 1),
        (3, 2, 2, "30", 1),
        (4, 3, 1, "-1", 1),
    ]
    assert answer("cost_change_drivers", visit=visits, treatment=treatments) == [
        ("2022-02", 1, 1, "Dear", 0, -100, 100),
        ("2022-02", 2, 2, "Cheap", 15, 5, 10),
    ]


def test_readmission_status_counts_only_non_transfer_stays_after_outcome(answer):
    visits = [(key, key, 1, day(0), "IPD") for key in range(1, 7)]
    outcomes = [
        (key, key, "Readmitted" if key <= 2 else "Recovered", day(10))
        for key in range(1, 7)
    ]
    stays = make_stays(
        (1, 1, 11, 11),
        (2, 1, 40, None),
        (3, 1, 41, 42),
        (4, 1, 5, 6),
        (5, 1, 10, 12),
        (6, 1, 0, 15),
        (6, 2, 15, 20),
    )
    assert answer(
        "readmission_status_check", visit=visits, outcome=outcomes, bed_allocation=stays
    ) == [
        ("Readmitted", 2, 2, 100.0),
        ("Recovered", 4, 0, 0.0),
    ]


def test_column_inventory_reflects_file_schema(spark, tmp_path):
    data_dir = hospitals.write(tmp_path, SMALL_TABLES)
    wards = pa.table(
        {
            "capacity": [2**40],
            "floor": ["top"],
            "ward_id": [1],
            "ward_type": ["A"],
            "ward_name": ["N"],
        }
    )
    pq.write_table(wards, table_path(data_dir, WARD))
    assert collect_sorted(
        QUERIES["column_inventory"](spark, data_dir)
        .where("table_name = 'ward'")
        .drop("table_name")
    ) == [
        ("capacity", 1, "bigint", False, "", 5),
        ("floor", 2, "string", True, "", 5),
        ("ward_id", 3, "bigint", False, "PRI", 5),
        ("ward_name", 5, "string", False, "", 5),
        ("ward_type", 4, "string", False, "", 5),
    ]


def test_type_bounds_check_covers_all_six_measures(answer):
    medicines = [(1, "Dear", None, "1000000.00"), (2, "Free", None, "0")]
    assert answer("check_type_bounds", medicine=medicines) == [
        ("avg_recovery_days", "decimal(6,2)", 15, 0),
        ("avg_treatment_cost", "decimal(10,2)", 100_000_000, 2),
        ("readmitted_cases", "int", 2, 0),
        ("recovered_cases", "int", 2, 0),
        ("total_bed_days", "int", 29, 0),
        ("total_cases", "int", 2, 0),
    ]


def test_readmission_window_is_1_to_30_days_after_discharge(answer):
    stays = make_stays(
        (1, 1, 0, 5), (1, 2, 5, 6), (1, 1, 36, None), (1, 2, 36, 30), (2, 1, 7, 7)
    )
    assert answer("readmissions_within_30_days", bed_allocation=stays) == [
        (1, 1, day(5), 3, 31, False),
        (2, 1, day(6), 3, 30, True),
        (5, 2, day(7), None, None, False),
    ]


def test_new_episode_starts_when_gap_since_latest_end_exceeds_30_days(answer):
    stays = make_stays((1, 1, 0, 50), (1, 2, 3, 4), (1, 1, 80, None), (1, 1, 111, 100))
    assert answer("care_episodes", bed_allocation=stays) == [
        (1, 1, day(0), day(80), 3, 2, 51),
        (1, 2, day(111), day(111), 1, 1, 0),
    ]


def test_visit_matches_latest_stay_and_in_bed_includes_discharge_date(answer):
    visits = [
        (key, 1, 1, day(offset), "OPD") for key, offset in enumerate((0, 1, 9, 10), 1)
    ]
    stays = make_stays((1, 1, 1, None), (1, 1, 5, 20), (1, 2, 5, 9))
    assert answer("visit_current_stay", visit=visits, bed_allocation=stays) == [
        (1, 0, None, None, False),
        (2, 1, 1, 1, True),
        (3, 3, 3, 2, True),
        (4, 3, 3, 2, False),
    ]


def test_census_occupancy_excludes_discharge_date(answer):
    stays = make_stays(
        (1, 1, -9, 1),
        (1, 1, 1, 1),
        (2, 1, 2, 0),
        (2, 1, 2, None),
        (3, 1, 2, 3),
        (3, 1, 2, 3),
        (3, 99, 0, None),
    )
    census = answer(
        "ward_daily_census",
        bed_allocation=stays,
        ward=[(1, "North", "Acute", 2), (2, "Shut", "Acute", 0)],
    )
    assert census[:4] == [
        (1, day(0), 1, 0, 1, 50.0),
        (1, day(1), 0, 1, 2, 0.0),
        (1, day(2), 3, 4, 0, 150.0),
        (1, day(3), 1, 0, 2, 50.0),
    ]
    assert (len(census), census[-1]) == (1460, (2, day(729), 0, 0, 0, None))


def test_ward_link_requires_two_patients_transferred_in_either_direction(answer):
    transfers = [
        (1, 1, 2),
        (2, 2, 1),
        (3, 2, 3),
        (4, 2, 3),
        (5, 3, 4),
        (5, 4, 3),
        (6, 4, 99),
        (7, 4, 99),
    ]
    stays = make_stays(
        *(
            stay
            for i, (patient, src, dst) in enumerate(transfers)
            for stay in (
                (patient, src, 9 * i, 9 * i + 1),
                (patient, dst, 9 * i + 1, None),
            )
        )
    )
    wards = [(key, "Name", "Acute", 10**key) for key in range(1, 5)]
    assert answer("ward_transfer_networks", bed_allocation=stays, ward=wards) == [
        (1, 1, 3, 1110),
        (2, 1, 3, 1110),
        (3, 1, 3, 1110),
        (4, 4, 1, 10_000),
    ]


def test_skewed_patient_keys_produce_exact_links_and_spread_pairs_across_partitions(
    spark,
):
    wards_by_patient = {1: range(0, 300), 2: range(60, 330), 3: range(120, 360)}
    stay_specs = [
        (patient, ward + 1000 * leg, leg, 1 + leg)
        for patient, ward_ids in wards_by_patient.items()
        for ward in ward_ids
        for leg in (0, 1)
    ]
    wards_df = frame(spark, WARD, [(key, "Name", "Acute", 1) for key in range(1400)])
    stays_df = frame(spark, BED_ALLOCATION, make_stays(*stay_specs))
    expected = {
        (src, dst + 1000)
        for shared in (range(60, 300), range(120, 330))
        for src, dst in product(shared, shared)
    }
    assert collect_sorted(networks.transfer_links(wards_df, stays_df)) == sorted(
        expected
    )

    partition_counts_df = (
        networks.find_transfers(networks._ward_movements(wards_df, stays_df))
        .groupBy("patient_id", F.spark_partition_id())
        .count()
    )
    skew_df = partition_counts_df.groupBy("patient_id").agg(
        F.max("count") / F.sum("count"), F.sum("count")
    )
    assert [
        (patient, max_share < 0.7, pair_count)
        for patient, max_share, pair_count in collect_sorted(skew_df)
    ] == [
        (1, True, 240**2),
        (2, True, 270**2),
        (3, True, 210**2),
    ]


def test_handovers_are_ordered_by_date_and_skip_unknown_doctors(answer):
    visits = [
        (key, 1, doctor, day(offset), "OPD")
        for key, (doctor, offset) in enumerate(
            [(1, 9), (1, 0), (1, 1), (99, 2), (2, 3)]
        )
    ]
    ranks = answer("doctor_referral_rank", visit=visits)
    assert [row[:3] for row in ranks] == [(1, 1, 1), (2, 1, 1), (3, 0, 0)]
    assert [row[3] for row in ranks] == pytest.approx(
        [20 / 43, 20 / 43, 3 / 43], rel=0.01
    )


def test_visit_is_counted_once_per_disease_category(answer):
    diseases = [*SMALL_TABLES["disease"], ("C", "Gamma", "Airway", "Low")]
    diagnoses = [
        *SMALL_TABLES["diagnosis"],
        (8, 1, "C", "Mild"),
        (9, 1, "A", "Severe"),
        (10, 7, "a", "Mild"),
    ]
    assert answer(
        "outcomes_by_demographics", disease=diseases, diagnosis=diagnoses
    ) == [
        ("Airway", "30-44", "F", 3, 1, 2, 1, 0, 100 / 3),
        ("Airway", "75+", "M", 1, 1, 0, 0, 0, 0.0),
        ("Skin", "0-14", "O", 1, 1, 0, 0, 0, 0.0),
        ("Skin", "30-44", "F", 1, 1, 1, 0, 0, 0.0),
    ]


def test_lift_is_ratio_of_observed_to_expected_cooccurrence(answer):
    diagnoses = [
        *SMALL_TABLES["diagnosis"],
        (8, 3, "B", None),
        (9, 3, "B", "Mild"),
        (10, 7, "?", "Mild"),
        (11, 99, "A", "Mild"),
    ]
    assert answer("comorbidity_pairs", diagnosis=diagnoses) == [
        ("A", "B", 2, 1, 2 * 6 / (5 * 3))
    ]


def test_overlapping_stays_include_duplicates_but_not_transfers(answer):
    stays = make_stays(
        (1, 1, 0, 5),
        (1, 2, 5, 9),
        (1, 2, 5, 9),
        (2, 1, 0, None),
        (2, 1, 1, 1),
        (2, 2, 1, 0),
    )
    assert answer("overlapping_stays", bed_allocation=stays) == [
        (3, 1, 2, day(5), 1, 0),
        (5, 2, 1, day(1), 1, 1),
        (6, 2, 2, day(1), 1, 1),
    ]


def test_stay_reconciliation_matches_inpatient_visit_types_case_sensitively(answer):
    visits = [
        (1, 1, 1, day(0), "IPD"),
        (2, 1, 1, day(0), "Emergency"),
        (3, 2, 1, day(0), "ipd"),
        (4, 3, 1, day(0), "IPD"),
    ]
    stays = make_stays((1, 1, 0, 1), (2, 1, 0, None), (3, 1, 0, None))
    assert answer(
        "inpatient_stay_reconciliation", visit=visits, bed_allocation=stays
    ) == [
        (1, day(0), 2, 1, "visit_without_stay"),
        (2, day(0), 0, 1, "stay_without_visit"),
    ]


def test_open_stay_is_overdue_at_15_days(answer):
    stays = make_stays(
        (1, 1, 6, None), (1, 1, 5, None), (2, 1, 5, None), (2, 2, 5, 6), (3, 1, 0, 19)
    )
    assert answer("overdue_open_stays", day(20), bed_allocation=stays) == [
        (2, 1, 1, day(5), 15, True),
        (3, 2, 1, day(5), 15, False),
    ]


def test_duplicate_treatments_reference_lowest_id(answer):
    treatments = [
        (5, 1, 1, "3", 2),
        (2, 1, 1, "3", 2),
        (9, 1, 1, "3", 2),
        (3, 1, 1, "3", 1),
        (6, 1, 99, "3", 2),
        (7, 1, 99, "3", 2),
    ]
    assert answer("double_entered_treatments", treatment=treatments) == [
        (5, 2, 1, 1, 6),
        (7, 6, 1, 99, None),
        (9, 2, 1, 1, 6),
    ]


def test_duplicate_encounters_include_open_stays(answer):
    visits = [
        (4, 1, 1, day(0), "OPD"),
        (3, 1, 1, day(0), "OPD"),
        (5, 1, 1, day(0), "opd"),
    ]
    stays = make_stays((2, 1, 0, None), (2, 1, 0, None), (2, 1, 0, 1))
    assert answer("double_entered_encounters", visit=visits, bed_allocation=stays) == [
        ("bed_allocation", 2, 1, 2),
        ("visit", 4, 3, 1),
    ]


def test_dosage_of_exactly_five_times_median_is_not_an_outlier(answer):
    dosages = [
        (1, "1"),
        (1, "1"),
        (1, "2"),
        (1, "3"),
        (1, "12.50"),
        (1, "12.51"),
        (1, "0"),
        (99, "-1"),
    ]
    assert answer(
        "dosage_outliers",
        treatment=[(key, 1, *fields, 1) for key, fields in enumerate(dosages)],
    ) == [
        (5, 1, Decimal("12.51"), Decimal("2.5"), "too_high"),
        (6, 1, 0, Decimal("2.5"), "not_positive"),
        (7, 99, -1, None, "not_positive"),
    ]


def test_event_order_check_allows_same_day_events(answer):
    visits = [(key, 1, 1, day(key), "OPD") for key in (1, 2, 3, 5)]
    outcomes = [
        (7, 1, "Improved", day(0)),
        (8, 2, "Deceased", day(3)),
        (9, 5, "Deceased", day(5)),
    ]
    assert answer(
        "check_event_order",
        visit=visits,
        outcome=outcomes,
        bed_allocation=make_stays((2, 1, 4, 4), (2, 1, 4, 1)),
    ) == [
        ("bed_allocation", 2, 2, "discharge_before_admission", 3),
        ("outcome", 7, 1, "outcome_before_visit", 1),
        ("visit", 5, 1, "visit_after_death", 2),
    ]


def test_feed_record_is_late_only_after_strictly_newer_record(answer):
    event_times = [
        (1, "02-02 00:00:30"),
        (2, "02-01 23:59:00"),
        (3, "02-02 00:00:30"),
        (3, "02-02 00:00:30"),
    ]
    assert answer(
        "feed_delivery_quality",
        admission_request=[
            (key, f"2024-{ts}", 1, 1, 1, "IPD") for key, ts in event_times
        ],
    ) == [
        ("admission_request", date(2024, 2, 1), 1, 0, 1, 90),
        ("admission_request", date(2024, 2, 2), 2, 1, 0, 0),
    ]


def test_scorecard_counts_row_once_per_violated_rule(answer):
    patients = [*SMALL_TABLES["patient"], (4, "75+", "male", None, "x" * 50)]
    diagnoses = [*SMALL_TABLES["diagnosis"], (8, 1, "A", None), (9, 99, "A", "Mild")]
    assert answer("rule_scorecard", patient=patients, diagnosis=diagnoses) == [
        ("diagnosis", "duplicate", "visit_id,disease_code", 1),
        ("diagnosis", "reference", "visit_id", 1),
        ("diagnosis", "required", "severity", 1),
        ("patient", "domain", "gender", 1),
        ("patient", "length", "gender", 1),
    ]
