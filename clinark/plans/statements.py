"""Plain-SQL statements of what the warehouse jobs compute, for tests.

The files in ``sql/`` restate the jobs in DuckDB's dialect over the raw
extracts (registered as views named after the tables).  ``warehouse.sql``
defines the warehouse tables as common table expressions; every other file
is the final SELECT of the job with the same name.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_SHARED = "warehouse"


def statement_names() -> list[str]:
    """Jobs that have a plain-SQL statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem != _SHARED)


def statement(name: str) -> str:
    """The complete statement for job ``name``: shared definitions plus its SELECT."""
    shared = (_SQL_DIR / f"{_SHARED}.sql").read_text()
    body = (_SQL_DIR / f"{name}.sql").read_text()
    lines = [line for line in shared.splitlines() if not line.lstrip().startswith("--")]
    ctes = "\n".join(lines)
    if body.lstrip().upper().startswith("WITH "):
        body = body.lstrip()[5:]
        return f"WITH {ctes},\n{body}"
    return f"WITH {ctes}\n{body}"
