"""DuckDB statements of what queries return, kept beside the plans.

Each ``sql/<query>.sql`` file is a self-contained DuckDB query over the
raw tables registered as views under their table names. They state the
expected result independently of Spark and serve as differential tests.
``{c_sales}`` in a statement stands for the cleansed order lines, which
``sql/shared`` states once.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The DuckDB statement for query ``name``."""
    statement = (SQL_DIR / f"{name}.sql").read_text()
    return statement.replace("{c_sales}", (SQL_DIR / "shared" / "c_sales.sql").read_text())


def available() -> list[str]:
    """Names of all queries with a DuckDB statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
