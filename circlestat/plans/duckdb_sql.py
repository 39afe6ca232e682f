"""DuckDB SQL that states the result of a query independently of the Spark plan.

Each ``sql/<query>.sql`` file runs over views named after the tables (``friend_lists``,
``business_reviews`` and so on) and uses the default parameters of its query.  The
tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql(name: str) -> str:
    """The SQL text for query ``name``."""
    return resources.files("circlestat.plans").joinpath("sql", f"{name}.sql").read_text()


def queries_with_sql() -> list[str]:
    """Names of the queries that have a DuckDB SQL file."""
    folder = resources.files("circlestat.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
