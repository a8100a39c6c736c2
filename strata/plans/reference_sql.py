"""Reference SQL (DuckDB dialect) stating what each query returns.

The ``sql`` folder holds one file per query with its final SELECT, plus a shared file
defining the silver tables as common table expressions over the raw extracts.  The
extracts are registered as views under their table names, and so are the stored gold
tables for the statements that read them.  Tests run the composed statement in DuckDB
and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = ("silver_tables",)


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    return compose(_read(name))


def compose(body: str) -> str:
    """Prefix a final SELECT with the shared silver definitions."""
    ctes = ",\n".join(_read(s) for s in SHARED)
    body = body.strip()
    if body[:4].upper() == "WITH":
        # The query's own common table expressions follow the shared ones.
        return f"WITH\n{ctes},\n{body[4:].lstrip()}"
    return f"WITH\n{ctes}\n{body}"


def reference_queries() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)
