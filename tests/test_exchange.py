from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from tests.comparing import collect_tuples
from wardhouse.exchange import inventory
from wardhouse.operations.alerts import log_alerts, build_long_stay_alerts
from wardhouse.schema import (
    ALERT_LOG,
    BED_ALLOCATION,
    DIAGNOSIS,
    MEDICINE,
    OPERATIONAL_TABLES,
    PATIENT,
    UNREADABLE_ROW,
)
from wardhouse.sources.editions import get_latest_edition, new_edition
from wardhouse.sources.store import Store

# This timestamp falls in the daylight saving time gap of the tests' time zone.
SAMPLE_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


@pytest.fixture(scope="module")
def source(spark, awkward_dir):
    store = Store.scratch_over(spark, awkward_dir)
    with store.transaction() as transaction:
        log_alerts(
            transaction,
            build_long_stay_alerts(transaction.read(BED_ALLOCATION)),
            SAMPLE_TIMESTAMP,
        )
    return store.snapshot()


def text_of(directory) -> str:
    return "".join(
        path.read_bytes().decode()
        for path in sorted(Path(directory.path).glob("part-*"))
    )


def test_only_completed_edition_becomes_latest(output):
    for text in ("first", "second"):
        with new_edition(output) as edition:
            edition.publish_text("report", text)
    with pytest.raises(InterruptedError), new_edition(output) as edition:
        edition.publish_text("report", "unfinished")
        raise InterruptedError
    assert get_latest_edition(output).read_text("report") == "second"


def test_table_search_is_literal_and_blank_term_matches_all(source):
    def search_table_names(term: str) -> list[str]:
        return sorted(
            row.table_name for row in inventory.search_tables(source, term).collect()
        )

    assert search_table_names(" MEDICINE_id ") == ["medicine", "treatment"]
    assert search_table_names("%") == []
    assert search_table_names("  ") == sorted(
        table.name for table in OPERATIONAL_TABLES
    )
