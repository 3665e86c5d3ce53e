"""Reference DuckDB SQL that specifies each named query's result, independently of the Spark implementation.

Each statement is in the `sql` directory of its query's package, reads the tables and feeds by name and
uses the default business date. A first line `-- uses: a, b` declares dependencies on other statements.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    return name in _FILES


def read_spec(name: str) -> str:
    """Return the spec as a self-contained SELECT statement, with its dependencies included as CTEs."""
    sql = _FILES[name].read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.+)\n", sql)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{read_spec(dep)})"
        for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql[uses_match.end() :]})\n"
