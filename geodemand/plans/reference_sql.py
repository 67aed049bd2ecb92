"""Reference SQL for deterministic reports, used to test the Spark jobs.

Each ``sql/<query>.sql`` file states, in DuckDB SQL over the input tables
registered as views under their names, what the query of that name returns.
Bodies that use the kept orders start from the shared prefix
``sql/_kept_orders.sql``, which defines the ``kept`` and ``timed`` relations.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
PREFIX = "_kept_orders"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    if re.search(r"\b(kept|timed)\b", body):
        body = (SQL_DIR / f"{PREFIX}.sql").read_text() + body
    return body


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in names()}
