"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each ``.sql`` file is stored next to the code it describes and specifies the expected result without optimizing for
scale. Tests compare the Spark jobs' output against them. A ``{{name}}`` placeholder includes another SQL file.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _files()


def load_sql_definition(name: str) -> str:
    """Return the SQL for ``name`` with all includes expanded. It queries views named after the stored tables."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: "\n" + load_sql_definition(match[1]), sql
    )
