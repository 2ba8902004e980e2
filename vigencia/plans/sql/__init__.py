"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the job it states and reads the twelve tables as views of
the same names; those in ``monthly/`` read the monthly report as a relation named
``monthly_report``. The period report itself has no SQL here: hand-derived cases
test it.
"""

from __future__ import annotations

from importlib import resources


def _files(package: str) -> dict[str, str]:
    return {p.name[:-4]: p.read_text() for p in resources.files(package).iterdir() if p.name.endswith(".sql")}


def table_sql() -> dict[str, str]:
    """Statements over the twelve tables."""
    out = _files(__name__)
    current = f"SELECT DISTINCT * FROM (\n{out['current_population']}\n) c"
    return out | {
    }


def monthly_sql() -> dict[str, str]:
    """Statements over the monthly report."""
    return _files(f"{__name__}.monthly")
