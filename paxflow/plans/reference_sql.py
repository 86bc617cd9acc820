"""Reference SQL for the named queries, as a second statement of their results.

Each query with a reference has its own ``<query>.sql`` file in this folder,
written for DuckDB over the input tables registered as views under their
names. The steps most queries share (code corrections, typing, dimensions, the
indicator panel and the enriched table) are written once, as common table
expressions, in ``enriched_routes.sql``; :func:`reference_statement` puts the
two together into one statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent
SHARED = "enriched_routes"

# Streaming queries whose kept table must equal a batch query's result.
SAME_AS_BATCH = {
}


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    own = [p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED]
    return sorted(own + list(SAME_AS_BATCH))


def reference_statement(name: str) -> str:
    """One complete DuckDB statement returning the rows of query ``name``."""
    shared = (SQL_DIR / f"{SHARED}.sql").read_text().strip()
    body = (SQL_DIR / f"{SAME_AS_BATCH.get(name, name)}.sql").read_text().strip()
    return f"WITH RECURSIVE\n{shared},\nquery_result AS (\n{body}\n)\nSELECT * FROM query_result"


def reference_statements() -> dict[str, str]:
    """Statement per query name."""
    return {name: reference_statement(name) for name in reference_names()}
