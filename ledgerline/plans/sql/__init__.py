"""Reference SQL for DuckDB, one statement per query, named after the query it states.

Each statement computes a query's result directly from the source tables,
registered as views under their names. Tests compare the Spark jobs with it.
"""

from __future__ import annotations

from ledgerline.plans.sql import corebank


def reference_sql() -> dict[str, str]:
    return dict(sorted(corebank.QUERIES.items()))
