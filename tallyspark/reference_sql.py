"""Reference SQL kept beside the operators: what a query returns, stated in plain SQL.

Each ``<query>.sql`` file reads the poll tables as views named after them
(``votes``, ``sessions``, ...). The test suite runs them on DuckDB and
compares the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package."""
    root = Path(__file__).parent
    return {p.stem: p.read_text() for p in sorted(root.rglob("*.sql"))}
