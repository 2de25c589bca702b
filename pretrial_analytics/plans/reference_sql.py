"""Reference SQL of every query, for checking the Spark jobs.

``sql/shared_views.sql`` writes the whole analysis as plain SQL views over
the ten source tables (DuckDB dialect); ``sql/<query>.sql`` holds each
query's final statement, optionally preceded by more views. The SQL is an
independent statement of what each query returns, written row-at-a-time
in the most direct way, so it can be compared with the distributed plans
on small data.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("pretrial_analytics.plans") / "sql"
_SHARED = "shared_views"


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in _SQL.iterdir()
        if p.name.endswith(".sql") and p.name != f"{_SHARED}.sql"
    )


def shared_views() -> str:
    """The common views, to be followed by a statement that reads them."""
    return (_SQL / f"{_SHARED}.sql").read_text().rstrip()


def reference_sql(name: str) -> str:
    """The complete reference statement of query ``name``."""
    shared = shared_views()
    own = (_SQL / f"{name}.sql").read_text().strip()
    joiner = "\n" if own.upper().startswith("SELECT") else ",\n"
    return f"{shared}{joiner}{own}\n"
