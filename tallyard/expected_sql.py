"""Load the DuckDB reference queries that reimplement reports independently of Spark."""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_expected_sql(name: str) -> str:
    """Load ``<name>.sql`` from this package, inlining ``other.sql`` for each ``${other}``."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_expected_sql(match[1])})", sql)
