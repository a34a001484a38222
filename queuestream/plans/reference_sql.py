"""SQL that states, over the same tables, what some jobs return.

Each file in ``sql/`` is named for the job whose result it describes and reads
the tables as views under their own names (DuckDB dialect).  Tests run it
next to the Spark job and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL text of one job."""
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    """Job name -> SQL, for every job that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
