"""Reference SQL for DuckDB, stating what each deterministic job returns.

Each ``sql/<job>.sql`` file is written independently of the Spark job, in
the plain logical shape of the question (OR joins, NOT IN, EXCEPT,
recursive walks), over the raw tables registered as views under their
names.  Tests compare every job with its file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(job: str) -> str:
    return (SQL_DIR / f"{job}.sql").read_text()


def jobs_with_reference_sql() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
