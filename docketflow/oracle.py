"""Reference SQL (DuckDB dialect) that states what some queries return.

Each ``<query>.sql`` file sits beside the code of its query and reads the
system's tables by their names.  Tests run the statements on DuckDB over the
same Parquet files and compare the results with the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_ROOT = Path(__file__).resolve().parent


def oracle_statements() -> dict[str, str]:
    """Map of query name to its reference SQL."""
    out: dict[str, str] = {}
    for path in sorted(PACKAGE_ROOT.rglob("*.sql")):
        out[path.stem] = path.read_text()
    return out
