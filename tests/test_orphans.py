"""Foreign key checks must find orphans without sorting a table or storing each parent ID individually."""

from __future__ import annotations

import pytest

from tests.comparing import collect_sorted
from tests.hospitals import SMALL_TABLES, write
from tests.plans import get_executed_plan
from wardhouse.operators import frames
from wardhouse.quality import queries
from wardhouse.session import clone_session

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
KNOWN = [-(2**63), -64, -1, 0, 1, 3, 63, 2**63 - 1]
MISSING = [-(2**63) + 1, -65, -2, 31, 64, 127, 2**32, 2**63 - 2]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    patients = [(patient_id, "75+", "F", None, None) for patient_id in KNOWN]
    visits = [
        (visit_id, patient_id, 1, "2022-01-10", "OPD")
        for visit_id, patient_id in enumerate([*KNOWN, *MISSING, None])
    ]
    return write(
        tmp_path_factory.mktemp("orphans"),
        SMALL_TABLES | {"patient": patients, "visit": visits},
    )


@pytest.mark.parametrize("most_rows", [2, frames.MOST_BROADCAST_ROWS])
def test_foreign_key_check_is_exact_for_boundary_ids_without_sort(
    spark, data_dir, monkeypatch, most_rows
):
    monkeypatch.setattr(frames, "MOST_BROADCAST_ROWS", most_rows)
    orphans_df = queries.check_foreign_keys(
        clone_session(spark, NO_BROADCAST_CONF), data_dir
    )
    assert "Sort" not in get_executed_plan(orphans_df)
    assert collect_sorted(orphans_df.selectExpr("bigint(missing_value)")) == [
        (patient_id,) for patient_id in MISSING
    ]


def test_scorecard_counts_orphans_without_sort(spark, data_dir):
    scorecard_df = queries.rule_scorecard(
        clone_session(spark, NO_BROADCAST_CONF), data_dir
    )
    assert "Sort" not in get_executed_plan(scorecard_df)
    assert collect_sorted(scorecard_df) == [
        ("visit", "reference", "patient_id", 8),
        ("visit", "required", "patient_id", 1),
    ]
