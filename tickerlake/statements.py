"""Reference DuckDB SQL for each query, stored in `sql` directories next to the query code.

The statements are written for clarity rather than scale, and the tests compare every Spark result against them. A
statement can include another as a subquery by referencing its name in double braces.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its includes. It expects views named after the input tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])}\n)", sql)
