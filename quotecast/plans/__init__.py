"""The jobs, each a function of (spark, table_root).

Some jobs have a DuckDB statement beside their module, in a ``.sql`` file
named after the job, that states the same result over the landed tables
registered as views under their table names.  The tests compare the two.
"""

from __future__ import annotations

import pathlib

_HERE = pathlib.Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Map of job name to its DuckDB statement."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
