"""Named jobs. Each ``*_job(spark, folder, ...)`` reads the tables of ``folder`` and returns a
DataFrame; parameters carry defaults. Expected SQL that states what a job returns lives beside it
as ``<job name>.sql`` (DuckDB dialect, over views named after the tables)."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def expected_sql(name: str) -> str:
    """The expected SQL text for job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
