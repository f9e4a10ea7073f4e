"""Reference SQL (DuckDB dialect) stating what some jobs return, for tests.

Each ``<name>.sql`` file beside the job modules computes the result of the job
of the same name over the input tables registered as views under their names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL}`` for every reference SQL file shipped with the jobs."""
    folder = resources.files("centrifuge.jobs") / "sql"
    if not folder.is_dir():
        return {}
    return {entry.name[:-4]: entry.read_text() for entry in folder.iterdir() if entry.name.endswith(".sql")}
