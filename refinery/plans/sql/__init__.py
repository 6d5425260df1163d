"""DuckDB expected-result SQL, one file per query, stating what the query returns.

Each file reads the input tables under their own names and is used by the test
suite to check the Spark jobs on real tables.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The expected-result SQL for query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all queries that have expected-result SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
