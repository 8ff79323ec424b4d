"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each ``sql/<name>.sql`` file computes what one job returns from the input tables,
registered as views under their own names.  Reports start from the layers they report
on: ``newest_events`` (deduplicated), ``staged`` and ``enriched``.  A file may include
shared CTE blocks with ``{{block}}``; ``reference_sql`` expands them.  The
tests run these queries in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The SQL text of ``sql/<name>.sql`` with its included blocks expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    while True:
        expanded = _INCLUDE.sub(lambda m: (SQL_DIR / f"{m.group(1)}.sql").read_text(), text)
        if expanded == text:
            return text
        text = expanded


def available() -> list[str]:
    """Names of the reference SQL files."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
