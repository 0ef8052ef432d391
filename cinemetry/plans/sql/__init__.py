"""DuckDB SQL that states what a query returns, one ``<query>.sql`` file each.

The SQL reads the raw tables registered as views under their own names and
serves as an independent check of the Spark jobs in ``tests/``.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL for every ``.sql`` file of this package."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
