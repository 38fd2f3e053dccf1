"""Reference SQL (DuckDB dialect) stating what some reports return, used by the test-suite.

Each ``<report>.sql`` file reads the input tables under their own names and returns the
report's columns; ``tests/`` runs it with DuckDB and compares it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
