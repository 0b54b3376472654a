"""Load the DuckDB reference SQL used to validate job results on small datasets.

Each statement is stored next to its job as ``<name>.sql`` and references input tables by name.
``@other`` expands to the contents of ``other.sql`` in parentheses, and ``@other(argument)`` also
replaces ``$1`` in the included SQL with the argument.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"@(\w+)(?:\(([^()]*)\))?")
_COMMENT_LINE_PATTERN = re.compile(r"^ *--.*\n", re.MULTILINE)


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_includes(sql: str) -> str:
    """Strip comment lines from ``sql`` and recursively expand its includes."""
    sql = _COMMENT_LINE_PATTERN.sub("", sql).strip()
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({load_statement(match[1], match[2] or '')})", sql
    )


def load_statement(name: str, argument: str = "") -> str:
    return expand_includes(
        sql_files()[name].read_text(encoding="utf-8").replace("$1", argument)
    )
