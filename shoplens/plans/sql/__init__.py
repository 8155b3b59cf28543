"""DuckDB SQL stating what each query returns, one ``<query>.sql`` file per query.

The SQL runs over views named after the shop tables and serves as an
independent statement of each query's result in the test suite.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of query name to its SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
