"""DuckDB statements that state, independently of Spark, what a job returns.

Each ``oracle_sql/<job>.sql`` runs over the raw tables registered as views
under their own names. They are used to test the Spark jobs on small data.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have an oracle statement."""
    folder = resources.files("handsetiq.plans") / "oracle_sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def oracle_sql(name: str) -> str:
    """The oracle statement of one job."""
    return (resources.files("handsetiq.plans") / "oracle_sql" / f"{name}.sql").read_text(encoding="utf-8")
