"""DuckDB SQL stating what each query returns, over the staging tables as views.

These are independent statements of the queries' results, used to test the
Spark jobs; they cover the queries whose output does not depend on how
surrogate keys are assigned.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def duckdb_sql(name: str) -> str:
    """The SQL stored as ``<name>.sql`` beside this module."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
