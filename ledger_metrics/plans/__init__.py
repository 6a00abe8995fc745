"""Predefined queries: functions that take ``(spark, folder)`` and run an operator or job on a folder of tables.

Each subpackage defines its queries in ``queries.py``. An adjacent ``<query>.sql`` is a reference implementation
in DuckDB SQL, written for clarity rather than scale, that the tests compare the query against. Queries
that write data use a temporary ``Store`` under ``spark.checkpoint.dir``.
"""

import re
from pathlib import Path

_STATEMENTS = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _STATEMENTS


def plain_sql(name: str) -> str:
    """Load the named SQL statement, expanding each ``{{other}}`` reference to another statement into a subquery."""
    template = _STATEMENTS[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{plain_sql(match[1])})", template
    )
