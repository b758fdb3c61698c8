"""Reference SQL for the reports, used to test them.

Each ``.sql`` file in ``plans/sql`` states, in DuckDB SQL over the raw tables
(registered as views under their table names), what the report of the same
name returns.  DuckDB divides decimals as doubles, so the files round exact
integer cents with integer arithmetic instead.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLES = _load()
