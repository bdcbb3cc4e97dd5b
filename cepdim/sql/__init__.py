"""Reference SQL for queries whose result plain SQL can state.

Each ``<name>.sql`` file computes the same rows as the job of that name, over
the tables registered as views under their own names.  The SQL is written for
DuckDB and serves as an independent statement of each result in the tests.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
