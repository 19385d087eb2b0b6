"""Reference SQL of the marts, for DuckDB over the same tables.

Each ``sql/<query>.sql`` states in plain SQL what the query of that name
returns, with the source tables registered as views under their own names.
The tests run both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
