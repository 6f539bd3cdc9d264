"""DuckDB SQL statements of what each catalogue query returns.

``catalogue_base.sql`` defines the shared tables as a list of common table
expressions; every other file is the final ``SELECT`` of one query. The
statements are an independent second implementation used to check the Spark
jobs on small data.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(
        p.name.removesuffix(".sql")
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name != "catalogue_base.sql"
    )


def statement(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    base = "\n".join(
        line for line in _read("catalogue_base.sql").splitlines() if not line.startswith("--")
    )
    return f"WITH {base}\n{_read(name + '.sql')}"
