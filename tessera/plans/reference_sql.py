"""DuckDB statements that state what a job returns, kept beside the jobs.

Each ``sql/<name>.sql`` file reads the input tables as views under their own
names. A line ``@other`` inside a statement stands for the statement of
``sql/other.sql`` (shared steps such as the scored test reviews). The
statements serve as independent checks of the Spark plans: the tests run
both and compare the results.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The statement of ``name`` with shared steps expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return re.sub(r"@(\w+)", lambda m: reference_sql(m.group(1)), body).strip()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
