"""Reference SQL of the jobs, for checking them with an independent engine.

Each ``sql/<name>.sql`` states in plain SQL (DuckDB dialect) what the job of
the same name returns for its default parameters, over the raw tables
registered as views under their table names.  Shared pieces are separate
files, included with ``{{piece}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The SQL of ``name`` with its included pieces inlined."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    """Names of the jobs that have reference SQL (shared pieces excluded)."""
    pieces = {"typed_scans", "typed_waybills", "directory", "latest_waybills", "deduped_scans", "params"}
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in pieces)
