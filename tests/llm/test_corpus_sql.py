from __future__ import annotations

import duckdb
import pytest

from tests.comparing import assert_same_rows
from wardhouse.llm import queries
from wardhouse.sql_text import build_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
        queries.ranked_search,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(build_sql(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, sample_dir), expected)
