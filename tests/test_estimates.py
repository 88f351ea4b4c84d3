"""Compare sketch-based estimates and iterative scores with exact results."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.comparing import collect_sorted, run_duckdb_sql, collect_tuples
from tests.hospitals import frame
from tests.test_operators import exact_pagerank
from wardhouse.clinical import queries as clinical
from wardhouse.flow.networks import transfer_links
from wardhouse.flow.queries import doctor_referral_rank
from wardhouse.schema import BED_ALLOCATION, WARD
from wardhouse.sql_text import build_sql


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_percentiles_close(estimates: list, values: list) -> None:
    assert estimates == sorted(estimates)
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        assert min(values) <= estimate <= max(values)
        assert (
            sum(value < estimate for value in values)
            <= (quantile + 0.005) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (quantile - 0.005) * len(values) - 1
        )


def test_distinct_patients(spark, data_dir):
    expected = {
        row[:2]: row[2]
        for row in collect_tuples(
            run_duckdb_sql(build_sql("exact_distinct_patients"), data_dir)
        )
    }
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(clinical.approx_distinct_patients(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.03)


def test_stay_percentiles(spark, data_dir):
    lengths = {
        row[:3]: row[3]
        for row in collect_tuples(run_duckdb_sql(build_sql("stay_lengths"), data_dir))
    }
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(clinical.approx_stay_percentiles(spark, data_dir))
    }
    assert actual.keys() == lengths.keys()
    for group, (stay_count, long_stay_count, *estimates) in actual.items():
        assert (stay_count, long_stay_count) == (
            len(lengths[group]),
            sum(days > 14 for days in lengths[group]),
        )
        assert set(estimates) <= set(lengths[group])
        assert_percentiles_close(estimates, lengths[group])


def test_cost_percentiles(spark, data_dir):
    costs = dict(
        collect_tuples(run_duckdb_sql(build_sql("monthly_visit_costs"), data_dir))
    )
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(clinical.approx_cost_percentiles(spark, data_dir))
    }
    assert actual.keys() == costs.keys()
    for month, (visit_count, *estimates) in actual.items():
        assert visit_count == len(costs[month])
        assert_percentiles_close(estimates, costs[month])


def test_referral_rank(spark, data_dir):
    edges = collect_tuples(run_duckdb_sql(build_sql("handovers"), data_dir))
    doctors = [
        key
        for (key,) in collect_sorted(
            run_duckdb_sql("SELECT doctor_id FROM doctor", data_dir)
        )
    ]
    received, sent = Counter(), Counter()
    for source, target, weight in edges:
        sent[source] += weight
        received[target] += weight
    actual = collect_sorted(doctor_referral_rank(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (doctor, received[doctor], sent[doctor]) for doctor in doctors
    ]
    assert {row[0]: row[3] for row in actual} == pytest.approx(
        exact_pagerank(doctors, edges), rel=0.01
    )


def test_placeholder_patient_counts_toward_links_but_cannot_create_them_alone(spark):
    placeholder_stays = [(0, ward, "2022-01-01", "2022-01-02") for ward in (1, 2, 3)]
    placeholder_stays += [(0, ward, "2022-01-02", None) for ward in (4, 5, 6)]
    transfers = {1: (4, 1), 2: (1, 2), 3: (5, 6), 4: (6, 5), 5: (3, 6)}
    other_stays = [
        (patient, ward, "2023-01-01", "2023-01-09")
        for patient, (ward, _) in transfers.items()
    ]
    other_stays += [
        (patient, ward, "2023-01-09", None) for patient, (_, ward) in transfers.items()
    ]
    stays_df = frame(
        spark,
        BED_ALLOCATION,
        [(key, *stay) for key, stay in enumerate(placeholder_stays + other_stays * 2)],
    )
    wards_df = frame(spark, WARD, [(ward, "Name", "Type", 1) for ward in range(1, 7)])
    assert collect_sorted(transfer_links(wards_df, stays_df)) == [
        (1, 4),
        (3, 6),
        (5, 6),
    ]
