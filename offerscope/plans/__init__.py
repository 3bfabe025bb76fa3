"""Jobs over a folder of tables: each function takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding ``offer_history.parquet`` and the other tables. Report
functions are lazy; ``*_run`` jobs and the ingest and streaming jobs also write tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """The DuckDB statement that restates query ``name`` over tables registered as views."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
