"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``NAME.sql`` file computes the result of the job of the same name directly
from the raw tables, registered as views under their table names.  A file may
start with lines ``-- with typed tables``, ``-- with realtime tables`` and
``-- with history tables`` (in that order); it then builds on the common table
expressions of ``_typed_tables.sql``, ``_realtime_tables.sql`` and
``_history_tables.sql``, which derive the typed timetable tables, the parsed and
matched realtime reports and the matched observations independently of the
Spark code.  The tests
compare every job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDES = {"-- with typed tables": "_typed_tables.sql", "-- with realtime tables": "_realtime_tables.sql",
             "-- with history tables": "_history_tables.sql"}


def _expand(text: str) -> str:
    used = []
    lines = text.splitlines()
    while lines and lines[0].strip() in _PRELUDES:
        used.append((_HERE / _PRELUDES[lines.pop(0).strip()]).read_text().rstrip())
    if not used:
        return text
    return "WITH\n" + ",\n".join(used) + "\n" + "\n".join(lines)


def reference_sql() -> dict[str, str]:
    """Query name to self-contained DuckDB SQL."""
    return {p.stem: _expand(p.read_text()) for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")}
