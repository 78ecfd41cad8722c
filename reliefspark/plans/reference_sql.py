"""Independent SQL statements of what some reports return.

Each ``sql/<report>.sql`` file states a report's result over the operational
tables registered as views under their own names, for the default scope
(incidents 21 and 22; states MO, KY, TX). The test suite runs them in DuckDB
and compares with the DataFrame plans.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The statement for ``name``; ``{{other}}`` inside it is replaced by the
    statement of another report, so a chart's SQL can build on its report."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m.group(1)).strip().rstrip(";"), text)


def all_reference_sql() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
