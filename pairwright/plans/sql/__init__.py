"""Reference implementations of the jobs in plain DuckDB SQL.

The statements are independent of the Spark code and are not designed to scale; the tests compare
the two. They reference the input tables and each other's results by name.
"""

from __future__ import annotations

import re
from importlib.resources import files


def statement_names() -> list[str]:
    """List the names of all SQL statements, covering both jobs and shared intermediate steps."""
    entries = files(__name__).iterdir()
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in entries
        if entry.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained query with its dependencies inlined as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _resolve_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_ctes(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if source in statement_names():
            ctes |= _resolve_ctes(source)
    return ctes | {name: sql}
