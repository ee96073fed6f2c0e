"""DuckDB statements that state what some jobs return, one ``<job>.sql`` file each.

They read the input tables registered as views under their own names and serve
as independent checks of the Spark jobs of the same name.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every statement in this folder."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
