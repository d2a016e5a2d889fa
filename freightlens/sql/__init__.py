"""DuckDB SQL that states what a query returns, one file per query, used as a test oracle.

Each file reads the source tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    """The statement for one query."""
    return (HERE / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    """Every statement, by query name."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
