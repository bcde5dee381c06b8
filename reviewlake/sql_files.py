"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

Each package keeps ``sql/<job>.sql`` next to its code. The queries express the business rules without regard
for scale, and the tests check the Spark jobs against them. ``${name}`` includes another file in parentheses, and
``${name(column)}`` includes an expression file with the column substituted for ``$value``.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)(?:\(([\w.]+)\))?\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the job ``name`` has a SQL definition."""
    return name in _files()


def load_sql(name: str) -> str:
    """Load the SQL statement for the job ``name`` with all includes expanded."""
    return expand_sql(_files()[name].read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Replace each placeholder in ``statement`` with the contents of the referenced file."""
    return _INCLUDE.sub(
        lambda match: f"(\n{load_sql(match[1]).replace('$value', match[2] or '')})",
        statement,
    )
