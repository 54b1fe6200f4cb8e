"""DuckDB statements stating what some reports return, one ``sql/<report>.sql`` file each.

They read views named like the stored tables and serve as independent checks
of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def oracle_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
