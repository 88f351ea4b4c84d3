"""Reference SQL for the queries, written for DuckDB and used to compute expected results in tests.

Each package keeps its statements in a ``sql`` folder. They write every join explicitly, without
the optimizations that make the Spark jobs scale. A statement declares its dependencies in a
``-- uses:`` line. A ``{name}`` placeholder inlines another statement as a subquery, which then reads
any table that the enclosing statement has redefined.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBQUERY_PATTERN = re.compile(r"\{(\w+)\}")


@cache
def _statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = _USES_PATTERN.search(_statements()[name])
    dependencies = [
        dep
        for direct_dep in (uses_match[1].split(", ") if uses_match else [])
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def build_sql(name: str) -> str:
    """Build a single query over the input tables from the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return _SUBQUERY_PATTERN.sub(
        lambda match: f"({build_sql(match[1])})", f"WITH {ctes}\nSELECT * FROM {name}"
    )
