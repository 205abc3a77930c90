"""Reference SQL for the arrivals jobs, for DuckDB over the raw tables.

Each statement reads the landing tables registered as views under their
names (``arrivals``, ``label_files``, ``city_demographics``,
``city_temperatures``, ``airport_codes``) and states, in plain SQL, the
rows a job must return.  The test suite compares every job with its
statement; the SQL lives in ``plans/sql`` beside the jobs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

#: Shared building blocks substituted into statements as ``{name}``.
_BLOCKS = (
    "lookup_entries",
    "silver_arrivals",
    "gold_arrivals",
    "silver_temperatures",
    "bronze_temperatures",
    "bronze_quality_gate",
    "silver_quality_gate",
    "gold_quality_gate",
)


@cache
def statement(name: str) -> str:
    """The SQL of ``plans/sql/<name>.sql`` with shared blocks expanded."""
    text = (_SQL_DIR / f"{name}.sql").read_text()
    for block in _BLOCKS:
        marker = "{" + block + "}"
        if marker in text and block != name:
            text = text.replace(marker, _strip_comments(statement(block)))
    return text


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    """Names of all statements."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
